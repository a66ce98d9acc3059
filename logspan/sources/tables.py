"""Declared schemas of the tables the jobs read, and a reader that applies them.

Reading with a declared schema skips footer-based schema inference across many
files and pins the types every job relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LOG_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("thread", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("logger", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

SAVED_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("report_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

SAVED_REPORT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

INTERVAL_SETS_SCHEMA = T.StructType(
    [
        T.StructField("interval_id", T.LongType()),
        T.StructField("set_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
    ]
)

REPORT_SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("report_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("level_regex", T.StringType()),
        T.StructField("line_delimiter", T.StringType()),
        T.StructField("csv_delimiter", T.StringType()),
        T.StructField("interval_set", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

GENERATOR_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("min_len", T.IntegerType()),
        T.StructField("len_span", T.IntegerType()),
        T.StructField("min_symbol", T.IntegerType()),
        T.StructField("max_symbol", T.IntegerType()),
        T.StructField("max_count", T.LongType()),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("period_ms", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("random_key", T.LongType()),
        T.StructField("start_ts", T.TimestampNTZType()),
    ]
)

LEVEL_RANGES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)

SCHEMAS = {
    "log_lines": LOG_LINES_SCHEMA,
    "log_records": LOG_RECORDS_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
    "saved_reports": SAVED_REPORTS_SCHEMA,
    "saved_report_rows": SAVED_REPORT_ROWS_SCHEMA,
    "interval_sets": INTERVAL_SETS_SCHEMA,
    "report_settings": REPORT_SETTINGS_SCHEMA,
    "generator_runs": GENERATOR_RUNS_SCHEMA,
    "level_ranges": LEVEL_RANGES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


SMALL_SCAN_SPLITS = 8  # about 1 GB at Spark's default split size


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over up to ``SMALL_SCAN_SPLITS`` cores when its scan has fewer partitions.

    A small table stored in a few row groups would otherwise leave most cores idle
    during the regex work on its lines.  The bound is fixed, so a table above about
    1 GB is never shuffled for this, however many cores the cluster has.
    """
    wanted = min(SMALL_SCAN_SPLITS, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(wanted) if df.rdd.getNumPartitions() < wanted else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
