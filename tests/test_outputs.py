"""Written outputs read back exactly, generator laws, and the settings checks."""

from pyspark.sql import functions as F

from logspan.plans import generator_jobs as gj
from logspan.plans import line_jobs as lj
from logspan.plans import line_jobs_sql as sql
from logspan.plans import record_jobs as rj
from tests.compare import duck, duck_rows, spark_rows


def test_sink_report_reads_back_exactly(spark, odd):
    back = lj.sink_report(spark, odd)
    want = duck_rows(duck(odd), sql.COLLECT_PAYLOADS_SQL)
    assert spark_rows(back) == want


def test_sink_report_with_semicolon(spark, sf001):
    back = lj.sink_report(spark, sf001, separator=";")
    direct = lj.collect_payloads(spark, sf001, separator=";")
    assert spark_rows(back) == spark_rows(direct)


def test_saved_report_ranking(spark, odd):
    ranked = lj.saved_report_ranking(spark, odd).collect()
    parsed = lj.scan_report(spark, odd).where(F.col("n").isNotNull()).collect()
    assert len(ranked) == len(parsed)
    by_report = {}
    for r in ranked:
        by_report.setdefault(r["report_id"], []).append((r["rank"], r["n"]))
    for rows in by_report.values():
        rows.sort()
        assert [k for k, _ in rows] == list(range(1, len(rows) + 1))
        ns = [n for _, n in rows]
        assert ns == sorted(ns, reverse=True)


def test_sink_log_shards_laws(spark, odd):
    files = rj.sink_log_shards(spark, odd, max_bytes=2_000).collect()
    total = spark.read.parquet(f"{odd}/log_records.parquet").count()
    assert sum(f["records"] for f in files) == total
    per_day = {}
    for f in files:
        per_day.setdefault(f["day"], []).append(f["shard_no"])
    for numbers in per_day.values():
        assert sorted(numbers) == list(range(len(numbers)))


def test_generated_files_laws(spark, sf001):
    files = gj.generate_log_files(spark, sf001, run_id=1, max_bytes=50_000).collect()
    assert sum(f["lines"] for f in files) == 5000
    assert all(f["bytes"] > 0 for f in files)


def test_generator_rows_ignore_partitioning(spark, sf001):
    a = gj.generate_logs(spark, sf001, run_id=1)
    b = gj.generate_logs(spark, sf001, run_id=1).repartition(7)
    assert spark_rows(a) == spark_rows(b)
    rows = a.collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["id"])] == list(range(5000))
    shares = {}
    for r in rows:
        shares[r["level"]] = shares.get(r["level"], 0) + 1
    # Ranges ERROR 0-0.01, WARN 0.01-0.2, DEBUG 0.2-0.3, INFO 0.3-1, within 4.5 standard errors.
    for level, p in {"ERROR": 0.01, "WARN": 0.19, "DEBUG": 0.1, "INFO": 0.7}.items():
        se = (p * (1 - p) / 5000) ** 0.5
        assert abs(shares.get(level, 0) / 5000 - p) <= 4.5 * se


def test_injected_instances_match_pattern(spark, sf001):
    inj = gj.inject_pattern(spark, sf001, run_id=1)
    rows = inj.where(F.col("instance").isNotNull()).select(
        F.col("instance").rlike(r"^([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}\z").alias("ok"),
        F.instr("message", F.col("instance")).alias("pos"),
    ).collect()
    assert rows and all(r["ok"] and r["pos"] > 0 for r in rows)
    share = len(rows) / 5000
    se = (0.07 * 0.93 / 5000) ** 0.5
    assert abs(share - 0.07) <= 4.5 * se


def test_random_message_lengths(spark, sf001):
    lens = [r[0] for r in gj.random_messages(spark, sf001, run_id=1).select(F.length("message")).collect()]
    assert all(x % 2 == 0 and 12 <= x <= 60 for x in lens)


def test_settings_checks(spark, sf001):
    lr = {r["run_id"]: (r["valid"], r["reason"]) for r in gj.validate_level_ranges(spark, sf001).collect()}
    assert lr[1] == (True, None)
    assert lr[2] == (False, "no_ranges")
    assert lr[4][1] in ("bad_level", "nested")
    assert lr[6] == (True, None)
    assert lr[7][0] is False
    runs = {r["run_id"]: r for r in gj.validate_generator_runs(spark, sf001).collect()}
    assert runs[1]["valid"] and runs[2]["reason"] == "level_ranges"
    assert runs[3]["reason"] == "frequency" and runs[3]["min_len"] == 10
    assert runs[4]["reason"] == "symbols"
    assert runs[7]["reason"] == "len_span"


def test_ingest_rerun_adds_nothing(spark, odd, tmp_path):
    from logspan.plans import ingest_jobs as ij
    from logspan.sources.tables import read_table

    out = str(tmp_path / "ingest")
    lines = read_table(spark, odd, "log_lines")
    ij.ingest_batch(spark, lines, out)
    first = spark.read.parquet(f"{out}/clean").count(), spark.read.parquet(f"{out}/quarantine").count()
    ij.ingest_batch(spark, lines, out)
    again = spark.read.parquet(f"{out}/clean").count(), spark.read.parquet(f"{out}/quarantine").count()
    assert first == again
    keys = lines.select("shard", "line_no").distinct().count()
    assert first[0] + first[1] == keys


def test_merge_is_idempotent(spark, sf001, tmp_path):
    from logspan.plans import ingest_jobs as ij
    from logspan.sources.tables import read_table

    store = str(tmp_path / "totals")
    lines = read_table(spark, sf001, "log_lines")
    assert ij.merge_batch(spark, lines, store, "all")
    before = spark_rows(ij.stored_totals(spark, store))
    assert not ij.merge_batch(spark, lines, store, "all")
    assert spark_rows(ij.stored_totals(spark, store)) == before


def test_merge_in_steps_equals_one_merge(spark, odd, tmp_path):
    from logspan.plans import ingest_jobs as ij
    from logspan.plans.line_jobs import level_totals_by_day_frame
    from logspan.sources.tables import read_table

    lines = read_table(spark, odd, "log_lines")
    day = F.date_format(F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")), "yyyy-MM-dd")
    deltas = level_totals_by_day_frame(lines.withColumn("batch_id", day), by=("batch_id",))
    ids = sorted(r[0] for r in deltas.select("batch_id").distinct().collect())
    store = str(tmp_path / "steps")
    first = ij.merge_pending(spark, deltas.where(F.col("batch_id").isin(ids[: len(ids) // 2])), store)
    rest = ij.merge_pending(spark, deltas, store)
    assert sorted(first + rest) == ids and not set(first) & set(rest)
    assert ij.merge_pending(spark, deltas, store) == []
    want = duck_rows(duck(odd), sql.LEVEL_TOTALS_BY_DAY_SQL)
    assert spark_rows(ij.stored_totals(spark, store)) == want
