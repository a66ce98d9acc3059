"""Generator jobs over the generator_runs and level_ranges tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.operators import generator as g
from logspan.sources.shards import assign_shards, shard_summary, write_shards
from logspan.sources.tables import read_table
from logspan.workspace import fresh_dir


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "generator_runs"), read_table(spark, tables_dir, "level_ranges")


def load_run(spark: SparkSession, tables_dir: str, run_id: int) -> g.RunSettings:
    runs, ranges = _tables(spark, tables_dir)
    return g.load_run(spark, runs, ranges, run_id)


def validate_level_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: distinct ranges and whether they can drive level draws."""
    return g.validate_level_ranges(*_tables(spark, tables_dir))


def validate_generator_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: settings with defaults applied, and whether the run can be generated."""
    return g.validate_generator_runs(*_tables(spark, tables_dir))


def level_range_sets(spark: SparkSession, tables_dir: str) -> dict[int, tuple[tuple[float, float, str], ...]]:
    """Ranges of every run whose level ranges are valid."""
    return g.range_sets(*_tables(spark, tables_dir))


def random_messages(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """id, message: the random message bodies of a run."""
    return g.random_messages(spark, load_run(spark, tables_dir, run_id))


def inject_pattern(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """id, instance, message: bodies with the run's pattern injected at its frequency."""
    return g.inject_pattern(spark, load_run(spark, tables_dir, run_id))


def generate_logs(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """id, ts, thread, level, logger, message, line: a run's records."""
    return g.generate_logs(spark, load_run(spark, tables_dir, run_id))


def generate_log_files(
    spark: SparkSession, tables_dir: str, run_id: int = 1, max_bytes: int = 100_000, out_dir: str | None = None
) -> DataFrame:
    """Make a run's records, render them and write text shards per day rolled at ``max_bytes``.

    Returns one row per written file: day, shard_no, lines, bytes.
    """
    run = load_run(spark, tables_dir, run_id)
    out_dir = out_dir or fresh_dir(spark, f"generated-run-{run_id}")
    records = g.generate_logs(spark, run).select("id", "ts", "line", F.to_date("ts").alias("day"))
    assigned = assign_shards(records, "day", ["ts", "id"], max_bytes)
    # The numbered lines are kept once, so the files and the summary come from the same rows.
    assigned.write.mode("errorifexists").parquet(f"{out_dir}/_numbered")
    numbered = spark.read.parquet(f"{out_dir}/_numbered")
    write_shards(numbered, f"{out_dir}/shards", "day", ["ts", "id"])
    summary = shard_summary(numbered, "day", "ts")
    return summary.select("day", "shard_no", F.col("records").alias("lines"), "bytes")


def generate_log_stream(spark: SparkSession, tables_dir: str, run_id: int = 6, out_dir: str | None = None) -> DataFrame:
    """Stream a run's records at its pace until its count or duration is reached; return the records written.

    Progress is kept in out_dir/_checkpoint, so calling this again with the same
    ``out_dir`` continues the ids where the previous run stopped.
    """
    from logspan.streaming.generator_stream import run_generator_stream

    run = load_run(spark, tables_dir, run_id)
    out_dir = out_dir or fresh_dir(spark, f"generator-stream-{run_id}")
    return run_generator_stream(spark, run, out_dir, f"{out_dir}/_checkpoint")
