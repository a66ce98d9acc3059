"""The original single-line cases: one long-layout line through each report, interval membership, generator draws."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from logspan.operators import generator as g
from logspan.operators import intervals as iv
from logspan.operators import reports as rp
from logspan.plans import generator_jobs as gj

# A line in the long layout, made up for the test, with a message of 20 random characters.
LINE = "08:20:13.618 [worker-3] INFO  shop.orders.Intake - q7(Zt!m2^Lw/9sBe=x0R"


def _set(spark, rows):
    df = spark.createDataFrame(
        [(i, "s", o, a, b) for i, (o, a, b) in enumerate(rows)],
        "interval_id long, set_name string, ordinal int, start_time string, end_time string",
    )
    return iv.load_interval_set(df, "s")


SECONDS = [(1, "08:20:13", "08:20:14"), (2, "08:20:14", "08:20:15.5"), (3, "08:20:17", "08:20:18")]
ERROR_SPANS = [(1, "08:20", "08:25"), (2, "08:25", "08:30"), (3, "08:30", "09:00")]


@pytest.fixture(scope="module")
def one_line(spark):
    return spark.createDataFrame([(LINE,)], "line string")


def test_interval_report_key(spark, one_line):
    got = rp.level_counts_by_interval(one_line, _set(spark, SECONDS)).collect()
    assert [(r["interval_label"] + " - " + r["level"], r["payloads"]) for r in got] == [
        ("08:20:13 - 08:20:14 - INFO", ["q7(Zt!m2^Lw/9sBe=x0R"])
    ]


def test_error_report_key(spark):
    line = spark.createDataFrame([(LINE.replace("INFO ", "ERROR"),)], "line string")
    got = rp.error_counts_by_interval(line, _set(spark, ERROR_SPANS)).collect()
    assert [(r["interval_label"], r["payloads"]) for r in got] == [("08:20 - 08:25", ["q7(Zt!m2^Lw/9sBe=x0R"])]


def test_level_total_and_length(one_line):
    assert dict(rp.level_counts(one_line).collect()) == {"INFO": 1}
    assert dict(rp.max_payload_length(one_line).collect()) == {"INFO": 20}


def test_interval_membership(spark):
    ivs = _set(spark, SECONDS)
    assert len(ivs.local) == 3
    t = spark.createDataFrame([("08:20:14.507",), ("08:20:16.250",)], "tok string")
    from logspan.functions.times import parse_time_of_day

    placed = iv.assign(t.withColumn("tod_ns", parse_time_of_day("tok")), ivs).collect()
    assert [(r["tok"], r["ordinal"]) for r in placed] == [("08:20:14.507", 2)]


def test_generator_strings(spark, sf001):
    run = dataclasses.replace(gj.load_run(spark, sf001, 1), min_len=10, len_span=10, random_key=1, max_count=200,
                              frequency=0.5)
    rows = g.inject_pattern(spark, run).orderBy("id").collect()
    msgs = [r["message"] for r in rows]
    assert all(len(m) >= 10 for m in msgs)
    assert all(a != b for a, b in zip(msgs, msgs[1:]))
    with_inst = [r for r in rows if r["instance"] is not None]
    assert with_inst and all(r["instance"] in r["message"] for r in with_inst)
    found = spark.createDataFrame([(r["message"],) for r in with_inst], "m string").select(
        F.regexp_extract("m", "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}", 0).alias("x")
    )
    assert found.where(F.col("x") == "").count() == 0
