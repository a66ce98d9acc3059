"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logspan.workspace import fresh_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the cluster's shared storage and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    every step sees the same rows.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
