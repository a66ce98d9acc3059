"""Split settings, time zones, word-like delimiters, interrupted merges, and reports that fail or replace others."""

import dataclasses
import datetime as dt
import os

from logspan.functions.text import fast_path
from logspan.operators import generator as g
from logspan.operators import reports as rp
from logspan.operators.lines import field_parts
from logspan.plans import generator_jobs as gj
from logspan.plans import ingest_jobs as ij
from logspan.plans import line_jobs as lj
from logspan.plans import report_jobs as rj


def test_generated_times_ignore_the_session_zone(spark, sf001):
    run = dataclasses.replace(gj.load_run(spark, sf001, 1), max_count=3, period_ms=1000, start_ts=dt.datetime(2024, 3, 31, 2, 30))
    try:
        for zone in ("UTC", "Asia/Tokyo", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r["ts"] for r in g.generate_logs(spark, run).orderBy("id").collect()]
            assert got == [dt.datetime(2024, 3, 31, 2, 30, s) for s in range(3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_word_characters_are_no_simple_delimiters():
    assert fast_path("_", "(MY_ERR)") is None
    assert fast_path("a") is None
    assert fast_path(" ") == " "


def test_merge_goes_on_after_an_unlogged_version(spark, tmp_path):
    store = str(tmp_path / "store")
    totals = lambda batch, n: spark.createDataFrame([(batch, dt.date(2024, 3, 4), "INFO", n)], "batch_id string, day date, level string, n long")
    assert ij.merge_pending(spark, totals("a", 2), store) == ["a"]
    os.makedirs(os.path.join(store, "v=1"))  # what a merge that never reached the log leaves
    assert ij.merge_pending(spark, totals("b", 3), store) == ["b"]
    assert ij.merge_pending(spark, totals("b", 3), store) == []
    assert [r["n"] for r in ij.stored_totals(spark, store).collect()] == [5]


def test_reports_from_fields(spark):
    # Made-up lines: a level word inside a message, a message of several words, a level outside the regex.
    lines = spark.createDataFrame(
        [("10:00:00.500 [t] INFO  - disk ERROR seen",), ("10:00:00.700 [t] TRACE - x",), ("no layout ERROR",)], "line string"
    )
    assert [tuple(r) for r in rp.max_payload_length(lines, from_fields=True).collect()] == [("INFO", 15)]
    parts = field_parts(lines).collect()
    assert [(r["payload"], r["levels"]) for r in parts] == [("disk ERROR seen", ["INFO"]), ("x", []), (None, [])]


def _made_up_shard(tmp_path, times):
    (tmp_path / "shards" / "h").mkdir(parents=True)
    (tmp_path / "shards" / "h" / "a.log").write_text("".join(f"{t} [t] ERROR - x{i}\n" for i, t in enumerate(times)))
    return str(tmp_path / "shards")


def test_a_failing_report_does_not_stop_the_others(spark, tmp_path):
    shards = _made_up_shard(tmp_path, ["10:00:00.500"])
    columns = "report_name string, kind string, level_regex string, line_delimiter string, csv_delimiter string, interval_set string, pattern string"
    rows = [("a_bad_level", "level_totals", "([A", " "), ("b_bad_delimiter", "max_length", "(ERROR)", "(*"), ("c_good", "level_totals", "(ERROR)", " ")]
    spark.createDataFrame([(*r, ",", None, None) for r in rows], columns).write.parquet(f"{tmp_path}/tables/report_settings.parquet")
    status = rj.configured_report_run(spark, shards, f"{tmp_path}/tables", f"{tmp_path}/out").collect()
    assert sorted(map(tuple, status)) == [("a_bad_level", "failed", None), ("b_bad_delimiter", "failed", None), ("c_good", "ok", 1)]
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == ["_status", "c_good"]
    reasons = {r["report_name"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/out/_status").collect()}
    assert "level_regex" in reasons["a_bad_level"] and "line_delimiter" in reasons["b_bad_delimiter"]


def test_strict_report_over_readable_times(spark, sf001, tmp_path):
    shards = _made_up_shard(tmp_path, ["10:00:00.500", "10:30:00"])
    strict, plain = (rj.interval_level_report(spark, shards, sf001, "interval_levels", strict=s) for s in (True, False))
    assert strict.collect() == plain.collect()


def test_a_report_replaces_the_one_before(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    first = lj.sink_report(spark, sf001, "seconds", out_dir=out).collect()
    second = lj.sink_report(spark, sf001, "hours", out_dir=out).collect()
    assert sorted(second) == sorted(lj.sink_report(spark, sf001, "hours").collect()) and sorted(first) != sorted(second)
    (tmp_path / "report" / "version=7").mkdir()  # what a run that broke off leaves
    assert sorted(lj.sink_report(spark, sf001, "seconds", out_dir=out).collect()) == sorted(first)
    assert len(list((tmp_path / "report" / "version=8").glob("part-*"))) == 1
