"""DuckDB statements that state what the record and configuration jobs return."""

from __future__ import annotations

from logspan.plans.line_jobs_sql import tod

RENDER_LOG_LINES_SQL = """SELECT record_id,
       strftime(ts, '%H:%M:%S.%g') || ' [' || thread || '] '
       || CASE WHEN length(coalesce(level, '')) >= 5 THEN level ELSE rpad(coalesce(level, ''), 5, ' ') END
       || ' - ' || coalesce(message, '') AS line
FROM log_records"""

VALIDATE_INTERVAL_SETS_SQL = f"""WITH p AS (SELECT set_name, ordinal, {tod('start_time')} AS s, {tod('end_time')} AS e FROM interval_sets),
ok AS (SELECT * FROM p WHERE s IS NOT NULL AND e IS NOT NULL AND s < e)
SELECT p.set_name, p.ordinal, p.s AS start_ns, p.e AS end_ns,
       CASE WHEN p.s IS NULL THEN 'bad_start' WHEN p.e IS NULL THEN 'bad_end' WHEN p.s >= p.e THEN 'empty'
            WHEN EXISTS (SELECT 1 FROM ok o WHERE o.set_name = p.set_name AND o.ordinal < p.ordinal AND o.s < p.e AND p.s < o.e)
            THEN 'overlap' END AS problem
FROM p"""

VALIDATE_LEVEL_RANGES_SQL = """WITH r AS (SELECT DISTINCT run_id, lo, hi, level FROM level_ranges),
spans AS (SELECT DISTINCT run_id, lo, hi FROM r),
per AS (SELECT g.run_id,
               (SELECT count(*) FROM spans s WHERE s.run_id = g.run_id)::BIGINT AS ranges,
               EXISTS (SELECT 1 FROM r WHERE r.run_id = g.run_id AND upper(r.level) NOT IN ('DEBUG', 'INFO', 'WARN', 'ERROR')) AS bad_level,
               EXISTS (SELECT 1 FROM r WHERE r.run_id = g.run_id AND (r.lo IS NULL OR r.hi IS NULL OR r.lo > r.hi OR r.lo < 0 OR r.hi > 1)) AS bad_bounds,
               EXISTS (SELECT 1 FROM spans a JOIN spans b ON a.run_id = b.run_id AND (a.lo, a.hi) <> (b.lo, b.hi)
                       AND b.lo <= a.lo AND a.hi <= b.hi WHERE a.run_id = g.run_id AND a.lo IS NOT NULL AND a.hi IS NOT NULL
                       AND b.lo IS NOT NULL AND b.hi IS NOT NULL) AS nested
        FROM generator_runs g),
x AS (SELECT run_id, ranges, CASE WHEN ranges = 0 THEN 'no_ranges' WHEN bad_level THEN 'bad_level'
                                  WHEN bad_bounds THEN 'bad_bounds' WHEN nested THEN 'nested' END AS reason FROM per)
SELECT run_id, ranges, reason IS NULL AS valid, reason FROM x"""

VALIDATE_GENERATOR_RUNS_SQL = f"""WITH lr AS ({VALIDATE_LEVEL_RANGES_SQL}),
g AS (SELECT run_id, greatest(coalesce(min_len, 10), 10)::INTEGER AS min_len, coalesce(len_span, 50)::INTEGER AS len_span,
             coalesce(min_symbol, 32)::INTEGER AS min_symbol, coalesce(max_symbol, 126)::INTEGER AS max_symbol,
             coalesce(frequency, 0.05)::DOUBLE AS frequency, coalesce(period_ms, 1000)::INTEGER AS period_ms,
             coalesce(max_count, 0)::BIGINT AS max_count FROM generator_runs),
x AS (SELECT g.*, CASE WHEN frequency < 0 OR frequency > 1 THEN 'frequency' WHEN len_span < 1 THEN 'len_span'
                       WHEN min_symbol > max_symbol OR min_symbol < 32 OR max_symbol > 126 OR min_symbol > 126 OR max_symbol < 32 THEN 'symbols'
                       WHEN period_ms < 1 THEN 'period' WHEN NOT lr.valid THEN 'level_ranges' END AS reason
      FROM g JOIN lr USING (run_id))
SELECT run_id, min_len, len_span, min_symbol, max_symbol, frequency, period_ms, max_count, reason IS NULL AS valid, reason FROM x"""

