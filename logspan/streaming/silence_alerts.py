"""Alerts for hosts that fall silent, from log lines arriving as a stream.

The clock is the latest arrival from any host, so a host's alert needs no line of its
own.  After each batch the last arrival of every host is stored, one row per host, in a
folder of that batch; silences that a new arrival ended are stored beside it.  Alerts
that are still open follow from the last arrivals alone.  A batch that is repeated after
a restart starts from the state before it and replaces only its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logspan.operators.host_logs import MICROS_PER_MINUTE, long_gaps
from logspan.workspace import path_exists

_HEARD = "source string, at long"
_ENDED = "source string, before long, after long"


def stream_silence_alerts(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, minutes: int = 60, available_now: bool = True
) -> StreamingQuery:
    """Keep alerts for hosts from which nothing arrived for over ``minutes``; ``read_silence_alerts`` gives them.

    ``lines`` must arrive in the order of received_at.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        times = batch.select("source", F.unix_micros("received_at").alias("at"))
        if path_exists(spark, before := f"{out_dir}/heard/batch={batch_id - 1}"):
            times = times.union(spark.read.schema(_HEARD).parquet(before))
        long_gaps(times, minutes).write.mode("overwrite").parquet(f"{out_dir}/ended/batch={batch_id}")
        times.groupBy("source").agg(F.max("at").alias("at")).write.mode("overwrite").parquet(f"{out_dir}/heard/batch={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(update).queryName("silence_alerts")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_silence_alerts(spark: SparkSession, out_dir: str, minutes: int = 60) -> DataFrame:
    """source, silent_from, alert_at, resumed_at of all alerts so far; resumed_at is NULL while a host is silent."""
    heard = spark.read.schema(f"{_HEARD}, batch long").parquet(f"{out_dir}/heard")
    latest = heard.agg(F.max("batch")).first()[0]
    last = heard.where(F.col("batch") == latest)
    clock = last.agg(F.max("at")).first()[0]
    silent = last.where(F.lit(clock) - F.col("at") > minutes * MICROS_PER_MINUTE)
    ended = spark.read.schema(f"{_ENDED}, batch long").parquet(f"{out_dir}/ended").where(F.col("batch") <= latest)
    alerts = ended.select("source", "before", "after").union(silent.select("source", "at", F.lit(None).cast("long")))
    return alerts.select(
        "source",
        F.timestamp_micros("before").alias("silent_from"),
        F.timestamp_micros(F.col("before") + minutes * MICROS_PER_MINUTE).alias("alert_at"),
        F.timestamp_micros("after").alias("resumed_at"),
    )
