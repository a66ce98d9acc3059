"""Plan shape: no Python in report plans, one split per line, a broadcast interval lookup, a pruned scan."""

from logspan.operators import intervals as iv
from logspan.operators import reports as rp
from logspan.sources.tables import read_table


def _plans(df):
    qe = df._jdf.queryExecution()
    return qe.optimizedPlan().toString(), qe.executedPlan().toString()


def _report(spark, tables_dir, delimiter):
    ivs = iv.load_interval_set(read_table(spark, tables_dir, "interval_sets"), "seconds")
    return rp.level_counts_by_interval(read_table(spark, tables_dir, "log_lines"), ivs, delimiter=delimiter)


def test_fast_path_plan(spark, sf001):
    optimized, physical = _plans(_report(spark, sf001, " "))
    assert "BroadcastHashJoin" in physical
    assert "PythonUDF" not in optimized and "EvalPython" not in physical
    assert optimized.count("regexp_extract_all(") == 1
    assert "ReadSchema: struct<line:string>" in physical or "struct<line:string>" in physical


def test_token_path_splits_once(spark, sf001):
    optimized, physical = _plans(_report(spark, sf001, " +"))
    assert optimized.count("split(") == 1
    assert "EvalPython" not in physical


def test_counts_use_partial_aggregation(spark, sf001):
    _, physical = _plans(rp.level_counts(read_table(spark, sf001, "log_lines")))
    assert physical.count("HashAggregate") >= 2


def test_a_line_is_searched_once_for_its_fields_and_once_for_its_message(spark, sf001):
    from logspan.operators.lines import parse_lines
    from logspan.plans.ingest_jobs import classify

    lines = read_table(spark, sf001, "log_lines")
    for df in (parse_lines(lines), classify(lines)):
        optimized, _ = _plans(df)
        assert optimized.count("regexp_extract(line") == 2 and "RLIKE(line" not in optimized


def test_level_search_passes_over_other_characters(spark, sf001):
    optimized, _ = _plans(rp.level_counts(read_table(spark, sf001, "log_lines"), "(ERROR)|(WARN)"))
    assert "(?=[AENORW])(" in optimized
