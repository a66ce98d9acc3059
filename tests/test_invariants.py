"""Laws that tie the reports together, on the small tables."""

import dataclasses

from pyspark.sql import functions as F

from logspan.functions.layout import parse_layout
from logspan.operators import generator as g
from logspan.operators import intervals as iv
from logspan.operators import reports as rp
from logspan.plans import generator_jobs as gj
from logspan.plans import record_jobs as rj
from logspan.sources.tables import read_table
from logspan.streaming.generator_stream import run_generator_stream
from tests.compare import spark_rows


def test_count_equals_list_size_and_totals_bound_interval_sums(spark, sf001):
    lines = read_table(spark, sf001, "log_lines")
    for name in ("seconds", "day_parts", "hours"):
        ivs = iv.load_interval_set(read_table(spark, sf001, "interval_sets"), name)
        rep = rp.level_counts_by_interval(lines, ivs)
        assert rep.where(F.col("n") != F.size("payloads")).count() == 0
        per_level = {r["level"]: r["s"] for r in rep.groupBy("level").agg(F.sum("n").alias("s")).collect()}
        totals = dict(rp.level_counts(lines).collect())
        assert all(per_level[k] <= totals[k] for k in per_level)


def test_results_ignore_partitioning(spark, sf001):
    lines = read_table(spark, sf001, "log_lines")
    ivs = iv.load_interval_set(read_table(spark, sf001, "interval_sets"), "day_parts")
    a = rp.level_counts_by_interval(lines, ivs)
    b = rp.level_counts_by_interval(lines.repartition(13, "line_no"), ivs)
    assert spark_rows(a) == spark_rows(b)


def test_parse_inverts_render(spark, odd):
    rec = read_table(spark, odd, "log_records").where(~F.coalesce(F.col("message"), F.lit("")).contains("\n"))
    for layout in ("short", "long"):
        lines = rj.render_log_lines(spark, odd, layout).join(rec.select("record_id"), "record_id", "left_semi")
        parsed = lines.dropDuplicates(["record_id"]).select("record_id", parse_layout("line").alias("p"))
        want = rec.dropDuplicates(["record_id"]).where(F.col("level").rlike(r"^\w+$"))
        joined = want.join(parsed, "record_id").select(
            (F.col("p.thread") == F.col("thread")).alias("t"),
            (F.col("p.level") == F.col("level")).alias("l"),
            (F.col("p.message") == F.coalesce("message", F.lit(""))).alias("m"),
        )
        assert joined.where(~(F.col("t") & F.col("l") & F.col("m"))).count() == 0
        assert joined.count() > 0


def test_stream_rows_equal_batch_rows(spark, sf001, tmp_path):
    run = dataclasses.replace(gj.load_run(spark, sf001, 1), max_count=250)
    streamed = run_generator_stream(spark, run, str(tmp_path / "gen"), str(tmp_path / "gen" / "_checkpoint"))
    batch = g.records_for_ids(spark.range(250), run)
    assert sorted(r["id"] for r in streamed.select("id").collect()) == list(range(250))
    assert spark_rows(streamed.select(*batch.columns)) == spark_rows(batch)


def test_generator_stream_resumes_without_gaps(spark, sf001, tmp_path):
    import time

    from logspan.streaming.generator_stream import start_generator_stream

    run = dataclasses.replace(gj.load_run(spark, sf001, 1), max_count=0, period_ms=100)
    out, ckpt = str(tmp_path / "gen"), str(tmp_path / "gen" / "_checkpoint")
    for _ in range(2):
        query = start_generator_stream(spark, run, out, ckpt, batch_seconds=1)
        deadline = time.time() + 60
        while len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0]) < 2 and time.time() < deadline:
            time.sleep(0.5)
        query.stop()
    ids = sorted(r["id"] for r in spark.read.parquet(f"{out}/records").select("id").collect())
    assert len(ids) >= 40
    assert ids == list(range(len(ids)))
