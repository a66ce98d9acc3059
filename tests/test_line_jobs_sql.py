"""Line jobs against independent DuckDB statements, on the small tables and on the table with odd rows."""

import pytest

from logspan.operators.intervals import IntervalSetError
from logspan.plans import line_jobs as lj
from logspan.plans import line_jobs_sql as sql
from logspan.plans import generator_jobs as gj
from logspan.plans import record_jobs as rj
from logspan.plans import record_jobs_sql as rsql
from tests.compare import assert_same, duck

CASES = [
    ("level_counts", lj.level_counts, sql.LEVEL_COUNTS_SQL),
    ("max_payload_length", lj.max_payload_length, sql.MAX_PAYLOAD_LENGTH_SQL),
    ("level_counts_by_interval", lj.level_counts_by_interval, sql.LEVEL_COUNTS_BY_INTERVAL_SQL),
    ("level_counts_half_open_intervals", lj.level_counts_half_open_intervals, sql.LEVEL_COUNTS_HALF_OPEN_INTERVALS_SQL),
    ("minute_level_counts", lj.minute_level_counts, sql.MINUTE_LEVEL_COUNTS_SQL),
    ("error_counts_by_interval", lj.error_counts_by_interval, sql.ERROR_COUNTS_BY_INTERVAL_SQL),
    ("rank_error_intervals", lj.rank_error_intervals, sql.RANK_ERROR_INTERVALS_SQL),
    ("top_error_minutes", lj.top_error_minutes, sql.TOP_ERROR_MINUTES_SQL),
    ("collect_payloads", lj.collect_payloads, sql.COLLECT_PAYLOADS_SQL),
    ("sort_report", lj.sort_report, sql.SORT_REPORT_SQL),
    ("daily_error_counts_by_interval", lj.daily_error_counts_by_interval, sql.DAILY_ERROR_COUNTS_BY_INTERVAL_SQL),
    ("level_totals_by_day", lj.level_totals_by_day, sql.LEVEL_TOTALS_BY_DAY_SQL),
    ("level_counts_by_source", lj.level_counts_by_source, sql.LEVEL_COUNTS_BY_SOURCE_SQL),
    ("assign_interval", lj.assign_interval, sql.ASSIGN_INTERVAL_SQL),
    ("filter_in_intervals", lj.filter_in_intervals, sql.FILTER_IN_INTERVALS_SQL),
    ("interval_coverage", lj.interval_coverage, sql.INTERVAL_COVERAGE_SQL),
    ("tokenize_lines", lj.tokenize_lines, sql.TOKENIZE_LINES_SQL),
    ("extract_levels", lj.extract_levels, sql.EXTRACT_LEVELS_SQL),
    ("filter_errors", lj.filter_errors, sql.FILTER_ERRORS_SQL),
    ("extract_payload", lj.extract_payload, sql.EXTRACT_PAYLOAD_SQL),
    ("parse_time_of_day", lj.parse_time_of_day, sql.PARSE_TIME_OF_DAY_SQL),
    ("format_interval_key", lj.format_interval_key, sql.FORMAT_INTERVAL_KEY_SQL),
    ("interval_table", lj.interval_table, sql.INTERVAL_TABLE_SQL),
    ("pattern_instances", lj.pattern_instances_job, sql.PATTERN_INSTANCES_SQL),
    ("longest_pattern_instance", lj.longest_pattern_instance, sql.LONGEST_PATTERN_INSTANCE_SQL),
    ("interval_pattern_report", lj.interval_pattern_report, sql.INTERVAL_PATTERN_REPORT_SQL),
    ("error_interval_pattern_ranking", lj.error_interval_pattern_ranking, sql.ERROR_INTERVAL_PATTERN_RANKING_SQL),
    ("pattern_distribution_report", lj.pattern_distribution_report, sql.PATTERN_DISTRIBUTION_REPORT_SQL),
    ("duplicate_deliveries", lj.duplicate_deliveries, sql.DUPLICATE_DELIVERIES_SQL),
    ("shard_profile", lj.shard_profile, sql.SHARD_PROFILE_SQL),
    ("late_shards", lj.late_shards, sql.LATE_SHARDS_SQL),
    ("scan_report", lj.scan_report, sql.SCAN_REPORT_SQL),
    ("records_level_mix", rj.records_level_mix, sql.RECORDS_LEVEL_MIX_SQL),
    ("parse_log_lines", lj.parse_log_lines, sql.PARSE_LOG_LINES_SQL),
    ("level_counts_by_field", lj.level_counts_by_field, sql.LEVEL_COUNTS_BY_FIELD_SQL),
    ("message_length_by_level", lj.message_length_by_level, sql.MESSAGE_LENGTH_BY_LEVEL_SQL),
    ("multi_level_lines", lj.multi_level_lines, sql.MULTI_LEVEL_LINES_SQL),
    ("quarantine_bad_lines", lj.quarantine_bad_lines, sql.QUARANTINE_BAD_LINES_SQL),
    ("shard_line_gaps", lj.shard_line_gaps, sql.SHARD_LINE_GAPS_SQL),
    ("hourly_error_share_by_source", lj.hourly_error_share_by_source, sql.HOURLY_ERROR_SHARE_BY_SOURCE_SQL),
]


# In the table with odd rows the minutes set holds intervals without an end, so
# every job over that set must refuse to run rather than report on part of it.
REFUSED = {("minute_level_counts", "odd"), ("top_error_minutes", "odd")}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, which, name, job, statement):
    tables_dir = request.getfixturevalue(which)
    if (name, which) in REFUSED:
        with pytest.raises(IntervalSetError):
            job(spark, tables_dir)
        return
    assert_same(job(spark, tables_dir), duck(tables_dir), statement)


RECORD_CASES = [
    ("render_log_lines", rj.render_log_lines, rsql.RENDER_LOG_LINES_SQL),
    ("validate_interval_sets", lj.validate_interval_sets, rsql.VALIDATE_INTERVAL_SETS_SQL),
    ("validate_level_ranges", gj.validate_level_ranges, rsql.VALIDATE_LEVEL_RANGES_SQL),
    ("validate_generator_runs", gj.validate_generator_runs, rsql.VALIDATE_GENERATOR_RUNS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,statement", RECORD_CASES, ids=[c[0] for c in RECORD_CASES])
def test_record_jobs_match_duckdb(spark, request, which, name, job, statement):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), statement)


def _regex_delimiter_report(set_name):
    body = f"""WITH {sql.hits_cte(sql.ERRORS, ' +')}, {sql.intervals_cte(set_name)}, {sql.placed_cte()}
SELECT p.interval_label, count(*)::BIGINT AS n, list_sort(list(h.payload)) AS payloads
FROM hits h JOIN placed p USING (rid) GROUP BY p.interval_label"""
    return body


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_regex_delimiter_report(spark, request, which):
    from logspan.operators import intervals as iv
    from logspan.operators import reports as rp
    from logspan.sources.tables import read_table

    tables_dir = request.getfixturevalue(which)
    ivs = iv.load_interval_set(read_table(spark, tables_dir, "interval_sets"), "hours")
    df = rp.error_counts_by_interval(read_table(spark, tables_dir, "log_lines"), ivs, delimiter=" +")
    assert_same(df, duck(tables_dir), _regex_delimiter_report("hours"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_estimates_are_close(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    lengths = {}
    for level, payload in duck(tables_dir).execute(f"WITH {sql.hits_cte()} SELECT level, payload FROM hits WHERE payload IS NOT NULL").fetchall():
        lengths.setdefault(level, []).append(payload)
    for level, estimate in lj.approx_distinct_payloads_by_level(spark, tables_dir).collect():
        assert estimate == pytest.approx(len(set(lengths[level])), rel=0.05, abs=1)
    quantiles = {r["level"]: tuple(r)[1:] for r in lj.approx_payload_length_quantiles(spark, tables_dir).collect()}
    assert quantiles.keys() == lengths.keys()
    for level, found in quantiles.items():
        in_order = sorted(map(len, lengths[level]))
        for share, value in zip((0.5, 0.9, 0.99), found, strict=True):
            below, up_to = (sum(f(n) for n in in_order) / len(in_order) for f in (lambda n: n < value, lambda n: n <= value))
            assert below - 0.001 <= share <= up_to + 0.001
