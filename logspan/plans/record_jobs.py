"""Jobs over the table of structured log records, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspan.functions.layout import render_line
from logspan.sources.shards import assign_shards, shard_summary, write_shards
from logspan.sources.tables import read_table
from logspan.workspace import fresh_dir


def render_log_lines(spark: SparkSession, tables_dir: str, layout: str = "short") -> DataFrame:
    """record_id, line: every record formatted in the short or long layout."""
    rec = read_table(spark, tables_dir, "log_records")
    return rec.select("record_id", render_line("ts", "thread", "level", "logger", "message", layout).alias("line"))


def records_level_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, level, n, share: each level's share of a run's records (NULL level is its own group)."""
    rec = read_table(spark, tables_dir, "log_records")
    counts = rec.groupBy("run_id", "level").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("run_id")))


def sink_log_shards(spark: SparkSession, tables_dir: str, max_bytes: int = 100_000, out_dir: str | None = None) -> DataFrame:
    """Render every record, write text shards per calendar day rolled at ``max_bytes``, describe each file."""
    out_dir = out_dir or fresh_dir(spark, "record-shards")
    rec = read_table(spark, tables_dir, "log_records")
    lines = rec.select(
        "record_id",
        "ts",
        F.to_date("ts").alias("day"),
        render_line("ts", "thread", "level", "logger", "message", "short").alias("line"),
    )
    assigned = assign_shards(lines, "day", ["ts", "record_id"], max_bytes)
    assigned.write.mode("errorifexists").parquet(f"{out_dir}/_numbered")
    numbered = spark.read.parquet(f"{out_dir}/_numbered")
    write_shards(numbered, f"{out_dir}/shards", "day", ["ts", "record_id"])
    return shard_summary(numbered, "day", "ts")
