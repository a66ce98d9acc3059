"""Running reports over log lines arriving as a stream.

Each job takes a streaming DataFrame of received lines (the log_lines columns),
keeps its totals in Spark's state store, and publishes the full current result
after every micro-batch as a new version of a small Parquet table, so a reader always
finds a whole one.  Progress and state
live in the checkpoint folder, so a stopped job restarted on the same folders
neither repeats nor skips lines.  Intervals are clock times without a date, so
no line is ever too late and no watermark is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logspan.functions.text import DEFAULT_LEVEL_REGEX, ERROR_REGEX
from logspan.operators import intervals as iv
from logspan.operators import reports as rp
from logspan.operators.lines import explode_levels, line_parts
from logspan.plans.ingest_jobs import ingest_batch
from logspan.workspace import latest_version


# State partitions of a report with few groups. Each is a task and a file in every batch, with or without rows.
STATE_PARTITIONS = 8


def _publish(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_version(batch, folder, batch_id)

    return write


def _write_version(result: DataFrame, folder: str, batch_id: int) -> None:
    """Keep the result of a batch, one row per group; a batch that is repeated replaces only its own version."""
    result.repartition(1).write.mode("overwrite").parquet(f"{folder}/version={batch_id}")


@contextmanager
def _small_state(spark: SparkSession) -> Iterator[None]:
    """A stream started in here keeps its state in few partitions; the session's own setting is put back.

    A stream takes the setting when it starts; one that resumes goes on with the partitions it began with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(
    result: DataFrame, mode: str, sink, checkpoint_dir: str, name: str, available_now: bool, few_groups: bool = True
) -> StreamingQuery:
    writer = result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _small_state(result.sparkSession) if few_groups else nullcontext():
        return writer.start()


def _is_small(ivs: iv.IntervalSet) -> bool:
    # Lines are shuffled to a larger set, which takes all the partitions that the session asks for.
    return ivs.rows <= iv.MAX_BROADCAST_INTERVALS


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The latest result a running report published."""
    return spark.read.parquet(f"{folder}/version={latest_version(spark, folder)}")


def stream_level_counts(
    lines: DataFrame, result_dir: str, checkpoint_dir: str, level_regex: str = DEFAULT_LEVEL_REGEX, available_now: bool = True
) -> StreamingQuery:
    """Running hits per level; publishes level, n after each batch."""
    hits = explode_levels(line_parts(lines, level_regex, with_time=False))
    totals = hits.groupBy("level").agg(F.count(F.lit(1)).alias("n"))
    return _start(totals, "complete", _publish(result_dir), checkpoint_dir, "level_counts", available_now)


def stream_max_payload_length(
    lines: DataFrame, result_dir: str, checkpoint_dir: str, level_regex: str = DEFAULT_LEVEL_REGEX, available_now: bool = True
) -> StreamingQuery:
    """Running longest payload per level (never decreases); publishes level, max_len."""
    hits = explode_levels(line_parts(lines, level_regex, with_time=False))
    longest = hits.where(F.col("payload").isNotNull()).groupBy("level").agg(
        F.max(F.length("payload")).cast("long").alias("max_len")
    )
    return _start(longest, "complete", _publish(result_dir), checkpoint_dir, "max_payload_length", available_now)


def stream_interval_level_counts(
    lines: DataFrame,
    ivs: iv.IntervalSet,
    result_dir: str,
    checkpoint_dir: str,
    level_regex: str = DEFAULT_LEVEL_REGEX,
    available_now: bool = True,
) -> StreamingQuery:
    """Running hits per interval and level for a set validated before the stream starts."""
    counts = rp.level_counts_by_interval(lines, ivs, level_regex, payloads=False)
    return _start(counts, "complete", _publish(result_dir), checkpoint_dir, "interval_level_counts", available_now, _is_small(ivs))


def stream_error_ranking(
    lines: DataFrame,
    ivs: iv.IntervalSet,
    result_dir: str,
    checkpoint_dir: str,
    error_regex: str = ERROR_REGEX,
    available_now: bool = True,
) -> StreamingQuery:
    """Running error hits per interval, published after each batch as the full ranking rank, n, interval_label."""
    counts = rp.error_counts_by_interval(lines, ivs, error_regex, payloads=False)

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = rp.rank_by_count(batch).select("rank", "n", "interval_label")
        _write_version(ranked, result_dir, batch_id)

    return _start(counts, "complete", publish, checkpoint_dir, "error_ranking", available_now, _is_small(ivs))


def stream_ingest_log_lines(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Continuously merge arriving lines into out_dir/clean (by day) and out_dir/quarantine.

    Each micro-batch keeps the first-arriving copy of every line and skips lines
    already loaded, so re-delivered copies are dropped and a retried batch adds
    nothing twice.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch.sparkSession, batch, out_dir)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge).queryName("ingest")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
