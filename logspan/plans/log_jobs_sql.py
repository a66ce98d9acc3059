"""DuckDB statements that state what the jobs over host logs, errors and saved reports return."""

from __future__ import annotations

from logspan.plans.line_jobs_sql import ERRORS, LAYOUT, NS_M, SHARD_DAY, hits_cte, layout_field, tod

_LOGS = rf"""once AS (SELECT shard, line_no, arg_min(source, received_at) AS source, arg_min(line, received_at) AS line
         FROM log_lines GROUP BY shard, line_no),
logs AS (SELECT source, {SHARD_DAY} AS day, shard, line_no, line, row_number() OVER (
           PARTITION BY source, {SHARD_DAY}
           ORDER BY coalesce(TRY_CAST(regexp_extract(shard, '\.([0-9]+)\.log$', 1) AS HUGEINT), -1), encode(shard), line_no) AS position
         FROM once WHERE {SHARD_DAY} IS NOT NULL)"""

_LOG_TIME = f"""({SHARD_DAY}::TIMESTAMP + to_microseconds({tod("string_split(line, ' ')[1]")} // 1000))"""

COMPACT_LOG_SHARDS_SQL = f"WITH {_LOGS} SELECT source, day, position, shard, line_no, line FROM logs"

ERROR_CONTEXT_SQL = f"""WITH {_LOGS}
SELECT shard, line_no, line, context FROM (
  SELECT *, coalesce(list(line) OVER (PARTITION BY source, day ORDER BY position ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []) AS context
  FROM logs)
WHERE {layout_field(3)} = 'ERROR'"""

SOURCE_SILENCES_SQL = f"""WITH t AS (SELECT DISTINCT source, {_LOG_TIME} AS moment FROM log_lines WHERE {_LOG_TIME} IS NOT NULL),
w AS (SELECT source, lag(moment) OVER (PARTITION BY source ORDER BY moment) AS before, moment FROM t)
SELECT source, before AS silent_from, moment AS silent_until, (epoch_us(moment) - epoch_us(before)) // 1000000 AS seconds
FROM w WHERE moment - before > INTERVAL 60 MINUTE"""

ERROR_BURST_MINUTES_SQL = f"""WITH {hits_cte(ERRORS)},
days AS (SELECT DISTINCT {SHARD_DAY} AS day FROM log_lines WHERE {SHARD_DAY} IS NOT NULL),
h AS (SELECT lt.rid, {SHARD_DAY} AS day, t // {NS_M} AS minute FROM lt),
c AS (SELECT h.day, h.minute, count(*) AS n FROM hits JOIN h USING (rid) WHERE h.day IS NOT NULL AND h.minute IS NOT NULL GROUP BY ALL),
grid AS (SELECT days.day, m.minute, coalesce(c.n, 0) AS n
         FROM days CROSS JOIN (SELECT DISTINCT minute FROM c) m LEFT JOIN c ON c.day = days.day AND c.minute = m.minute),
u AS (SELECT a.day, a.minute, a.n, median(b.n)::DOUBLE AS usual FROM c a JOIN grid b ON a.minute = b.minute AND a.day <> b.day GROUP BY ALL)
SELECT day, printf('%02d:%02d', minute // 60, minute % 60) AS minute, n, usual FROM u WHERE n > 3 * usual"""

ERROR_SIGNATURES_SQL = rf"""SELECT regexp_replace(rtrim({layout_field(5)}, chr(32) || chr(9) || chr(13)), '[0-9]+', '#', 'g') AS signature,
       count(*) AS n, count(DISTINCT source) AS sources, min({SHARD_DAY}) AS first_day, max({SHARD_DAY}) AS last_day
FROM log_lines WHERE regexp_matches(line, '{LAYOUT}') AND {layout_field(3)} = 'ERROR' GROUP BY signature"""

ERROR_INCIDENTS_SQL = f"""WITH once AS (
  SELECT shard, line_no, arg_min(source, received_at) AS source, arg_min(line, received_at) AS line FROM log_lines GROUP BY shard, line_no),
e AS (SELECT source, encode(shard) AS binary_shard, shard, line_no, {_LOG_TIME} AS moment FROM once WHERE {layout_field(3)} = 'ERROR' AND {_LOG_TIME} IS NOT NULL),
b AS (SELECT *, row_number() OVER w AS place, coalesce(moment - lag(moment) OVER w > INTERVAL 60 SECOND, true)::INT AS begins
      FROM e WINDOW w AS (ORDER BY moment, binary_shard, line_no)),
r AS (SELECT *, sum(begins) OVER (ORDER BY place) AS run FROM b)
SELECT min(moment) AS started, max(moment) AS ended, count(*) AS errors, count(DISTINCT source) AS sources,
       arg_min(shard, place) AS first_shard, arg_min(line_no, place) AS first_line_no
FROM r GROUP BY run"""

REPORT_DIFF_SQL = r"""WITH chain AS (
  SELECT report_name, report_id, lag(report_id) OVER (PARTITION BY report_name ORDER BY written_at, report_id) AS previous_id FROM saved_reports),
r AS (SELECT DISTINCT ON (report_id, row_no) report_id, string_split(line, ',') AS parts FROM saved_report_rows),
c AS (SELECT report_id, regexp_extract(parts[1], '(?s)^(.*) - (.*)$', 1) AS interval_label, regexp_extract(parts[1], '(?s)^(.*) - (.*)$', 2) AS level,
             sum(TRY_CAST(parts[2] AS INTEGER))::BIGINT AS n
      FROM r WHERE contains(parts[1], ' - ') AND regexp_full_match(coalesce(parts[2], ''), '-?[0-9]+') AND TRY_CAST(parts[2] AS INTEGER) IS NOT NULL
      GROUP BY ALL),
keys AS (SELECT chain.*, interval_label, level FROM chain JOIN c USING (report_id) WHERE previous_id IS NOT NULL
         UNION SELECT chain.*, interval_label, level FROM chain JOIN c ON c.report_id = chain.previous_id)
SELECT k.report_name, k.report_id, k.previous_id, k.interval_label, k.level, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS change
FROM keys k LEFT JOIN c a ON a.report_id = k.report_id AND a.interval_label = k.interval_label AND a.level = k.level
            LEFT JOIN c b ON b.report_id = k.previous_id AND b.interval_label = k.interval_label AND b.level = k.level"""
