"""The log generator as an unbounded stream.

Ids come from the ``rate-micro-batch`` source: every micro-batch is a fixed block
of consecutive ids, and the block boundaries are kept in the checkpoint, so a
restart continues with the next id, without gaps or repeats.  Record ``id`` is
built by the same expressions as the batch generator, so it equals row ``id`` of
``generate_logs`` whatever batch it falls in.  Batches are released at the run's
pace; the stream stops after max_count records, or after duration_minutes of
wall time when the run has no count.

The text shards go on from batch to batch: a batch first fills the file that the
one before left open, so a shard holds one part per batch that wrote to it.
"""

from __future__ import annotations

import json
import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logspan.operators import generator as g
from logspan.sources.shards import OpenFile, assign_shards, write_shards
from logspan.workspace import path_exists


def _left_open(spark: SparkSession, out_dir: str, batch_id: int) -> OpenFile | None:
    """The shard that a batch left open; None before the first one."""
    path = f"{out_dir}/open_shard/batch={batch_id}"
    return OpenFile(*spark.read.parquet(path).select(*OpenFile._fields).first()) if path_exists(spark, path) else None


def _write_batch_shards(records: DataFrame, out_dir: str, batch_id: int, max_bytes: int) -> None:
    """Add a batch's lines to the shards and note which one it leaves open."""
    spark = records.sparkSession
    before = _left_open(spark, out_dir, batch_id - 1)
    dated = records.select("id", "ts", "line", F.to_date("ts").alias("day"))
    assigned = assign_shards(dated, "day", ["ts", "id"], max_bytes, before)
    write_shards(assigned, f"{out_dir}/shards", "day", ["ts", "id"], batch_id)
    filled = assigned.groupBy(F.unix_date("day").alias("date"), "shard_no").agg(F.sum(F.octet_length("line") + 1).alias("held"))
    last = filled.orderBy(F.desc("date"), F.desc("shard_no")).first()
    after = OpenFile(*last) if last else before
    if last and before and after[:2] == before[:2]:
        after = after._replace(held=after.held + before.held)
    if after:
        rows = spark.createDataFrame([after], "date int, shard_no int, held long")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/open_shard/batch={batch_id}")


def start_generator_stream(spark: SparkSession, run: g.RunSettings, out_dir: str, checkpoint_dir: str, batch_seconds: int = 5, max_bytes: int = 100_000):
    """Start the stream; returns the StreamingQuery.  Records go to out_dir/records, shards to out_dir/shards."""
    batch_seconds = max(batch_seconds, math.ceil(run.period_ms / 1000))  # a slow run releases one record per period
    per_batch = max(1, math.floor(batch_seconds * 1000 / run.period_ms))
    ids = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", per_batch)
        .option("numPartitions", max(1, spark.sparkContext.defaultParallelism))
        .load()
        .select(F.col("value").alias("id"))
    )
    if run.max_count > 0:
        ids = ids.where(F.col("id") < F.lit(run.max_count))
    records = g.records_for_ids(ids, run)

    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id, replaced on a retry, so a re-run batch writes its rows once.
        batch.write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch_id}")
        kept = batch.sparkSession.read.parquet(f"{out_dir}/records/batch={batch_id}")
        _write_batch_shards(kept, out_dir, batch_id, max_bytes)

    return (
        records.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(processingTime=f"{batch_seconds} seconds")
        .queryName(f"generator_run_{run.run_id}")
        .start()
    )


def run_generator_stream(spark: SparkSession, run: g.RunSettings, out_dir: str, checkpoint_dir: str, poll_seconds: float = 1.0) -> DataFrame:
    """Run the stream until max_count records exist or duration_minutes pass; return all records written."""
    query = start_generator_stream(spark, run, out_dir, checkpoint_dir)
    deadline = time.time() + 60 * (run.duration_minutes or 0)
    try:
        while query.isActive:
            if run.max_count > 0:
                if _released(query) >= run.max_count:
                    break
            elif time.time() >= deadline:
                break
            time.sleep(poll_seconds)
    finally:
        query.stop()
    return spark.read.parquet(f"{out_dir}/records").drop("batch")


def _released(query: StreamingQuery) -> int:
    """How many ids the completed batches cover, as the stream itself reports."""
    progress = query.lastProgress
    return json.loads(progress.json)["sources"][0]["endOffset"]["offset"] if progress else 0
