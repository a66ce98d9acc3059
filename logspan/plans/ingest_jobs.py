"""Loading received lines into a clean parsed table, and keeping per-day level totals up to date.

Both jobs are incremental: a re-run or a re-delivered batch changes nothing that
is already loaded.  The clean table is partitioned by log day, so readers prune
days; each stored version of the totals table is written to a new folder and
published by a small batch log, so a reader never sees a half-written table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.functions.text import shard_day
from logspan.operators.lines import parse_lines
from logspan.plans.line_jobs import level_totals_by_day_frame
from logspan.sources.tables import read_table
from logspan.workspace import fresh_dir, path_exists

CLEAN_COLUMNS = ("shard", "line_no", "day", "tod_ns", "thread", "level", "logger", "message", "received_at")
# A line is known by its place; copies that arrive again have the same one.
LINE_ID = ("shard", "line_no")


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def first_copies(lines: DataFrame) -> DataFrame:
    """One row per (shard, line_no): the copy that arrived first."""
    earliest = lines.groupBy("shard", "line_no").agg(F.min(F.struct("received_at", "line")).alias("c"))
    return earliest.select("shard", "line_no", "c.received_at", "c.line")


def classify(lines: DataFrame) -> DataFrame:
    """Parsed fields, day and a reason (NULL for a well-formed line) for each line."""
    parsed = parse_lines(lines, keep=("shard", "line_no", "received_at", "line")).withColumn("day", shard_day("shard"))
    reason = (
        F.when(F.col("level").isNull(), F.lit("bad_layout"))
        .when(F.col("tod_ns").isNull(), F.lit("bad_time"))
        .when(F.col("day").isNull(), F.lit("no_day"))
    )
    return parsed.withColumn("reason", reason)


def ingest_batch(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Merge one batch of received lines into out_dir/clean (by day) and out_dir/quarantine.

    Lines already loaded or quarantined (same shard and line_no) are skipped, so a
    re-delivered batch adds nothing.
    """
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    # Keep the classified batch once, so the checks and both outputs see the same rows.
    staged = fresh_dir(spark, "ingest-batch")
    classify(first_copies(lines)).write.parquet(staged)
    batch = spark.read.parquet(staged)
    loaded = []
    if _exists(spark, clean_path):
        # A line's day comes from its shard name, so only the batch's days of the clean
        # table can hold it: those partitions alone are read.
        days = [r[0] for r in batch.where(F.col("day").isNotNull()).select("day").distinct().collect()]
        if days:
            loaded.append(spark.read.parquet(clean_path).where(F.col("day").isin(days)).select(*LINE_ID))
    if _exists(spark, quarantine_path):
        loaded.append(spark.read.parquet(quarantine_path).select(*LINE_ID))
    if loaded:
        # Only keys are compared with the loaded tables, once for both outputs; the few found there are then left out.
        repeats = fresh_dir(spark, "ingest-repeats")
        reduce(DataFrame.union, loaded).join(batch.select(*LINE_ID), [*LINE_ID], "left_semi").write.parquet(repeats)
        batch = batch.join(spark.read.parquet(repeats), [*LINE_ID], "left_anti")
    # A day's lines are brought together, and large days split by size, so a day gets few files.
    clean = batch.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).hint("rebalance", F.col("day"))
    clean.write.mode("append").partitionBy("day").parquet(clean_path)
    batch.where(F.col("reason").isNotNull()).select("shard", "line_no", "received_at", "line", "reason").write.mode(
        "append"
    ).parquet(quarantine_path)


def ingest_log_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the log_lines table into a clean parsed table partitioned by day; return the clean rows."""
    out_dir = out_dir or fresh_dir(spark, "ingest")
    ingest_batch(spark, read_table(spark, tables_dir, "log_lines"), out_dir)
    return spark.read.parquet(f"{out_dir}/clean").select(*CLEAN_COLUMNS)


# ---- per-day level totals, merged batch by batch --------------------------------


def _batch_log(spark: SparkSession, store_dir: str) -> DataFrame | None:
    path = f"{store_dir}/_batches"
    return spark.read.parquet(path) if _exists(spark, path) else None


def stored_totals(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The latest published totals (day, level, n), or None before the first merge."""
    log = _batch_log(spark, store_dir)
    if log is None:
        return None
    return spark.read.parquet(f"{store_dir}/{_latest(log.collect())}")


def _latest(entries: list) -> str:
    """The folder of the newest published version, as the batch log names it."""
    return max(entries, key=lambda r: r["version"])["folder"]


def merge_batch(spark: SparkSession, batch_lines: DataFrame, store_dir: str, batch_id: str) -> bool:
    """Add one batch's per-day level hits to the stored totals; False when the batch was merged before."""
    delta = level_totals_by_day_frame(batch_lines).withColumn("batch_id", F.lit(batch_id))
    return bool(merge_pending(spark, delta, store_dir))


def merge_pending(spark: SparkSession, deltas: DataFrame, store_dir: str) -> list[str]:
    """Add every not yet merged batch of ``deltas`` (batch_id, day, level, n) to the stored totals.

    All pending batches go into one new version of the totals, and each batch id is
    recorded in the batch log with that version, so merging a batch again changes
    nothing.  Returns the ids merged now.
    """
    log = _batch_log(spark, store_dir)
    version, current, seen = 0, None, []
    if log is not None:
        # The batch log is one small row per merged batch.
        entries = log.collect()
        seen = [r["batch_id"] for r in entries]
        version = max(r["version"] for r in entries) + 1
        current = spark.read.parquet(f"{store_dir}/{_latest(entries)}")
    kept = fresh_dir(spark, "batch-totals")
    deltas.write.parquet(kept)
    deltas = spark.read.parquet(kept)
    pending = deltas.where(~F.col("batch_id").isin(seen)) if seen else deltas
    ids = sorted(r[0] for r in pending.select("batch_id").distinct().collect())
    if not ids:
        return []
    delta = pending.groupBy("day", "level").agg(F.sum("n").alias("n"))
    if current is not None:
        merged = (
            current.alias("c")
            .join(delta.alias("d"), ["day", "level"], "full_outer")
            .select("day", "level", (F.coalesce("c.n", F.lit(0)) + F.coalesce("d.n", F.lit(0))).cast("long").alias("n"))
        )
    else:
        merged = delta.select("day", "level", F.col("n").cast("long").alias("n"))
    # A version counts only once the log names its folder, so one left behind by a crash is ignored.
    folder = f"v={version}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(f"{store_dir}/{folder}")
    entries = spark.createDataFrame([(i, version, folder) for i in ids], "batch_id string, version long, folder string")
    entries.write.mode("append").parquet(f"{store_dir}/_batches")
    return ids


def merge_daily_level_totals(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge log_lines batches (one per UTC day of received_at) into stored per-day totals.

    One pass over the lines gives every arrival batch's per-day totals (a small
    table keyed by batch), and the batches not yet in the store are merged.
    """
    store_dir = store_dir or fresh_dir(spark, "daily-level-totals")
    lines = read_table(spark, tables_dir, "log_lines")
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    batches = lines.withColumn("batch_id", F.date_format(utc_day, "yyyy-MM-dd"))
    merge_pending(spark, level_totals_by_day_frame(batches, by=("batch_id",)), store_dir)
    return stored_totals(spark, store_dir)
