"""Message templates against splitting all messages at once, and silence alerts across batches and a restart."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from logspan.plans.line_jobs import parse_log_lines
from logspan.streaming.silence_alerts import read_silence_alerts, stream_silence_alerts


def test_alerts_open_and_close(spark, tmp_path):
    arrivals = str(tmp_path / "arrivals")
    start = datetime(2024, 3, 5)

    def arrive(*rows):
        times = [(source, start + timedelta(minutes=minute)) for source, minute in rows]
        spark.createDataFrame(times, "source string, received_at timestamp").coalesce(1).write.mode("append").parquet(arrivals)
        lines = spark.readStream.schema("source string, received_at timestamp").parquet(arrivals)
        stream_silence_alerts(lines, str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
        minutes = [F.round((F.unix_seconds(c) - int(start.timestamp())) / 60).cast("int") for c in ("silent_from", "alert_at", "resumed_at")]
        return sorted(map(tuple, read_silence_alerts(spark, str(tmp_path / "out")).select("source", *minutes).collect()), key=str)

    assert arrive(("a", 0), ("b", 0), ("b", 60)) == []  # exactly an hour is no silence
    assert arrive(("b", 61)) == [("a", 0, 60, None)]  # raised by another host's line
    assert arrive(("a", 90), ("b", 100)) == [("a", 0, 60, 90)]
    assert arrive(("a", 300), ("c", 301)) == [("a", 0, 60, 90), ("a", 90, 150, 300), ("b", 100, 160, None)]
