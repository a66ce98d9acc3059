"""DuckDB statements that state what the line jobs return.

Each constant is one SELECT over views named after the tables (log_lines,
interval_sets, report_lines, log_records, ...), written independently of the
Spark plans so the two can be compared row for row.  Helpers below build the
repeated pieces (tokens, clock parsing, clock printing, interval lookup) as SQL
text.
"""

from __future__ import annotations

LEVELS = "(DEBUG)|(INFO)|(WARN)|(ERROR)"
ERRORS = "(ERROR)"
PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

NS_S = 1_000_000_000
NS_M = 60 * NS_S
NS_H = 60 * NS_M


def tokens_cte(source: str = "log_lines", delimiter: str = " ") -> str:
    """CTE ``tok``: every row of ``source`` with ``tokens`` (split, trailing empties dropped)."""
    split = f"string_split(line, '{delimiter}')" if delimiter == " " else f"string_split_regex(line, '{delimiter}')"
    last = "list_position(list_reverse(list_transform(pieces, lambda x: x <> '')), true)"
    return f"""tok AS (
  SELECT *, CASE WHEN len(pieces) <= 1 THEN pieces
                 WHEN {last} IS NULL THEN []::VARCHAR[]
                 ELSE pieces[1 : len(pieces) - {last} + 1] END AS tokens
  FROM (SELECT *, {split} AS pieces FROM {source}))"""


def tod(x: str) -> str:
    """Nanoseconds since midnight of clock text ``x``; NULL when not a valid time."""
    return f"""(CASE WHEN regexp_full_match({x}, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]{{0,9}})?)?')
  THEN ((TRY_CAST(substr({x}, 1, 2) AS BIGINT) * 60 + TRY_CAST(substr({x}, 4, 2) AS BIGINT)) * 60
        + CASE WHEN length({x}) >= 8 THEN TRY_CAST(substr({x}, 7, 2) AS BIGINT) ELSE 0 END) * {NS_S}
       + TRY_CAST(rpad(substr({x}, 10, 9), 9, '0') AS BIGINT) END)"""


def clock(x: str) -> str:
    """Shortest exact clock text of nanoseconds ``x``."""
    hh, mm, ss, fr = f"({x} // {NS_H})", f"(({x} // {NS_M}) % 60)", f"(({x} // {NS_S}) % 60)", f"({x} % {NS_S})"
    return f"""(CASE WHEN {x} % {NS_M} = 0 THEN printf('%02d:%02d', {hh}, {mm})
  WHEN {x} % {NS_S} = 0 THEN printf('%02d:%02d:%02d', {hh}, {mm}, {ss})
  WHEN {x} % 1000000 = 0 THEN printf('%02d:%02d:%02d.%03d', {hh}, {mm}, {ss}, {fr} // 1000000)
  WHEN {x} % 1000 = 0 THEN printf('%02d:%02d:%02d.%06d', {hh}, {mm}, {ss}, {fr} // 1000)
  ELSE printf('%02d:%02d:%02d.%09d', {hh}, {mm}, {ss}, {fr}) END)"""


def intervals_cte(set_name: str) -> str:
    """CTE ``iv``: ordinal, s, e, interval_label of one set."""
    return f"""iv AS (
  SELECT ordinal, s, e, {clock('s')} || ' - ' || {clock('e')} AS interval_label
  FROM (SELECT ordinal, {tod('start_time')} AS s, {tod('end_time')} AS e FROM interval_sets WHERE set_name = '{set_name}'))"""


def hits_cte(regex: str = LEVELS, delimiter: str = " ") -> str:
    """CTEs ``tok``, ``lt`` (rid, t, payload per row) and ``hits`` (one row per hit: rid, t, payload, level)."""
    return f"""{tokens_cte('log_lines', delimiter)},
lt AS (SELECT row_number() OVER () AS rid, *, {tod('tokens[1]')} AS t, tokens[-1] AS payload FROM tok),
hits AS (
  SELECT * FROM (
    SELECT rid, t, payload, source, shard,
           unnest(list_filter(list_transform(tokens, lambda x: regexp_extract(x, '{regex}', 0)), lambda x: x <> '')) AS level
    FROM lt))"""


def placed_cte(closed: str = "neither") -> str:
    """CTE ``placed``: rid, ordinal, interval_label of the lowest-ordinal interval holding each row's time."""
    lo = ">=" if closed in ("left", "both") else ">"
    hi = "<=" if closed in ("right", "both") else "<"
    return f"""placed AS (
  SELECT p.rid, p.ordinal, iv.interval_label
  FROM (SELECT lt.rid, min(iv.ordinal) AS ordinal FROM lt JOIN iv ON lt.t {lo} iv.s AND lt.t {hi} iv.e AND iv.s < iv.e
        GROUP BY lt.rid) p JOIN iv USING (ordinal))"""


def _interval_report(set_name: str, regex: str = LEVELS, closed: str = "neither", payloads: bool = True) -> str:
    lists = ", list_sort(list(h.payload)) AS payloads" if payloads else ""
    return f"""WITH {hits_cte(regex)}, {intervals_cte(set_name)}, {placed_cte(closed)}
SELECT p.interval_label, h.level, count(*)::BIGINT AS n{lists}
FROM hits h JOIN placed p USING (rid) GROUP BY p.interval_label, h.level"""


LEVEL_COUNTS_SQL = f"""WITH {hits_cte()}
SELECT level, count(*)::BIGINT AS n FROM hits GROUP BY level"""

MAX_PAYLOAD_LENGTH_SQL = f"""WITH {hits_cte()}
SELECT level, max(length(payload))::BIGINT AS max_len FROM hits WHERE payload IS NOT NULL GROUP BY level"""

LEVEL_COUNTS_BY_INTERVAL_SQL = _interval_report("seconds")

LEVEL_COUNTS_HALF_OPEN_INTERVALS_SQL = _interval_report("seconds", closed="left")

MINUTE_LEVEL_COUNTS_SQL = _interval_report("minutes", payloads=False)

ERROR_COUNTS_BY_INTERVAL_SQL = f"""WITH {hits_cte(ERRORS)}, {intervals_cte('error_spans')}, {placed_cte()}
SELECT p.interval_label, count(*)::BIGINT AS n, list_sort(list(h.payload)) AS payloads
FROM hits h JOIN placed p USING (rid) GROUP BY p.interval_label"""

RANK_ERROR_INTERVALS_SQL = f"""SELECT row_number() OVER (ORDER BY n DESC, interval_label)::BIGINT AS rank, n, interval_label, payloads
FROM ({ERROR_COUNTS_BY_INTERVAL_SQL})"""

TOP_ERROR_MINUTES_SQL = f"""WITH {hits_cte(ERRORS)}, {intervals_cte('minutes')}, {placed_cte()},
c AS (SELECT p.interval_label, count(*)::BIGINT AS n FROM hits h JOIN placed p USING (rid) GROUP BY p.interval_label)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, interval_label)::BIGINT AS rank, n, interval_label FROM c)
WHERE rank <= 10"""

COLLECT_PAYLOADS_SQL = f"""SELECT interval_label, level, len(payloads)::BIGINT AS payload_count, array_to_string(payloads, ',') AS payloads_text
FROM ({LEVEL_COUNTS_BY_INTERVAL_SQL})"""

SORT_REPORT_SQL = f"""SELECT row_number() OVER (ORDER BY interval_label, level)::BIGINT AS sort_position, interval_label, level, n
FROM ({_interval_report('hours', payloads=False)})"""

SHARD_DAY = "TRY_CAST(regexp_extract(shard, '(?:^|/)app\\.([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1) AS DATE)"

DAILY_ERROR_COUNTS_BY_INTERVAL_SQL = f"""WITH {hits_cte(ERRORS)}, {intervals_cte('hours')}, {placed_cte()}
SELECT {SHARD_DAY} AS day, p.interval_label, count(*)::BIGINT AS n
FROM hits h JOIN placed p USING (rid) WHERE {SHARD_DAY} IS NOT NULL GROUP BY ALL"""

LEVEL_TOTALS_BY_DAY_SQL = f"""WITH {hits_cte()}
SELECT {SHARD_DAY} AS day, level, count(*)::BIGINT AS n FROM hits WHERE {SHARD_DAY} IS NOT NULL GROUP BY ALL"""

LEVEL_COUNTS_BY_SOURCE_SQL = f"""WITH {hits_cte()}, c AS (SELECT source, level, count(*)::BIGINT AS n FROM hits GROUP BY ALL)
SELECT source, level, n, n / sum(n) OVER (PARTITION BY level) AS share FROM c"""

ASSIGN_INTERVAL_SQL = f"""WITH {tokens_cte()},
lt AS (SELECT row_number() OVER () AS rid, *, {tod('tokens[1]')} AS t FROM tok),
{intervals_cte('day_parts')}, {placed_cte()}
SELECT lt.shard, lt.line_no, lt.received_at, p.ordinal, p.interval_label FROM lt JOIN placed p USING (rid)"""

FILTER_IN_INTERVALS_SQL = f"""WITH {tokens_cte()},
lt AS (SELECT row_number() OVER () AS rid, *, {tod('tokens[1]')} AS t FROM tok),
{intervals_cte('day_parts')}, {placed_cte()}
SELECT lt.shard, lt.line_no, lt.received_at, lt.line FROM lt JOIN placed p USING (rid)"""

INTERVAL_COVERAGE_SQL = f"""WITH {tokens_cte()},
lt AS (SELECT row_number() OVER () AS rid, *, {tod('tokens[1]')} AS t FROM tok),
{intervals_cte('day_parts')}, {placed_cte()},
inside AS (SELECT lt.rid, iv.ordinal FROM lt JOIN iv ON lt.t > iv.s AND lt.t < iv.e AND iv.s < iv.e),
per AS (
  SELECT iv.ordinal, iv.interval_label,
         (SELECT count(*) FROM placed p WHERE p.ordinal = iv.ordinal)::BIGINT AS assigned,
         (SELECT count(*) FROM inside i JOIN placed p USING (rid) WHERE i.ordinal = iv.ordinal AND p.ordinal <> iv.ordinal)::BIGINT AS shadowed
  FROM iv)
SELECT * FROM per
UNION ALL
SELECT NULL::INTEGER, NULL::VARCHAR, ((SELECT count(*) FROM log_lines) - (SELECT count(*) FROM placed))::BIGINT, 0::BIGINT"""

TOKENIZE_LINES_SQL = f"""WITH {tokens_cte()} SELECT shard, line_no, received_at, tokens FROM tok"""

EXTRACT_LEVELS_SQL = f"""WITH {tokens_cte()},
e AS (SELECT shard, line_no, received_at, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM tok)
SELECT shard, line_no, received_at, token_no::INTEGER AS token_no, regexp_extract(token, '{LEVELS}', 0) AS level
FROM e WHERE regexp_extract(token, '{LEVELS}', 0) <> ''"""

FILTER_ERRORS_SQL = f"""WITH {tokens_cte()},
e AS (SELECT shard, line_no, received_at, tokens[-1] AS payload, unnest(tokens) AS token,
             generate_subscripts(tokens, 1) AS token_no FROM tok)
SELECT shard, line_no, received_at, token_no::INTEGER AS token_no, payload FROM e
WHERE regexp_extract(token, '{ERRORS}', 0) <> ''"""

EXTRACT_PAYLOAD_SQL = f"""WITH {tokens_cte()} SELECT shard, line_no, received_at, tokens[-1] AS payload FROM tok"""

PARSE_TIME_OF_DAY_SQL = f"""WITH {tokens_cte()}
SELECT shard, line_no, received_at, tokens[1] AS first_token, {tod('tokens[1]')} AS tod_ns FROM tok"""

FORMAT_INTERVAL_KEY_SQL = f"""SELECT set_name, ordinal, {clock('s')} || ' - ' || {clock('e')} AS interval_label
FROM (SELECT set_name, ordinal, {tod('start_time')} AS s, {tod('end_time')} AS e FROM interval_sets)
WHERE s IS NOT NULL AND e IS NOT NULL"""

INTERVAL_TABLE_SQL = f"""WITH {intervals_cte('seconds')}
SELECT ordinal, s AS start_ns, e AS end_ns, interval_label FROM iv"""

PATTERN_INSTANCES_SQL = f"""WITH {tokens_cte()},
m AS (SELECT shard, line_no, received_at, list_filter(regexp_extract_all(tokens[-1], '{PATTERN}', 0), lambda x: x <> '') AS found FROM tok)
SELECT shard, line_no, received_at, generate_subscripts(found, 1)::INTEGER AS instance_no, unnest(found) AS instance
FROM m WHERE len(found) > 0"""

_HIT_INSTANCES = f"list_filter(regexp_extract_all(payload, '{PATTERN}', 0), lambda x: x <> '')"

LONGEST_PATTERN_INSTANCE_SQL = f"""WITH {hits_cte()},
hi AS (SELECT level, payload, {_HIT_INSTANCES} AS inst FROM hits),
sized AS (SELECT level, list_max(list_transform(inst, lambda x: length(x)))::BIGINT AS il, length(payload)::BIGINT AS pl
          FROM hi WHERE len(inst) > 0),
top AS (SELECT level, max(il) AS instance_len FROM sized GROUP BY level)
SELECT s.level, t.instance_len, max(s.pl)::BIGINT AS payload_len
FROM sized s JOIN top t ON s.level = t.level AND s.il = t.instance_len GROUP BY s.level, t.instance_len"""

INTERVAL_PATTERN_REPORT_SQL = f"""WITH {hits_cte()}, {intervals_cte('error_spans')}, {placed_cte()},
hi AS (SELECT h.rid, h.level, {_HIT_INSTANCES} AS inst FROM hits h)
SELECT p.interval_label, hi.level, count(*)::BIGINT AS n, list_sort(flatten(list(hi.inst))) AS instances
FROM hi JOIN placed p USING (rid) WHERE len(hi.inst) > 0 GROUP BY p.interval_label, hi.level"""

ERROR_INTERVAL_PATTERN_RANKING_SQL = f"""WITH {hits_cte(ERRORS)}, {intervals_cte('error_spans')}, {placed_cte()},
hi AS (SELECT h.rid, {_HIT_INSTANCES} AS inst FROM hits h),
c AS (SELECT p.interval_label, count(*)::BIGINT AS n, list_sort(flatten(list(hi.inst))) AS instances
      FROM hi JOIN placed p USING (rid) WHERE len(hi.inst) > 0 GROUP BY p.interval_label)
SELECT row_number() OVER (ORDER BY n DESC, interval_label)::BIGINT AS rank, n, interval_label, instances FROM c"""

PATTERN_DISTRIBUTION_REPORT_SQL = f"""WITH {hits_cte()},
hi AS (SELECT {SHARD_DAY} AS day, level, len({_HIT_INSTANCES}) AS k FROM hits)
SELECT day, level, count(*)::BIGINT AS hits, count(*) FILTER (WHERE k > 0)::BIGINT AS matching, sum(k)::BIGINT AS instances
FROM hi WHERE day IS NOT NULL GROUP BY day, level"""

DUPLICATE_DELIVERIES_SQL = """SELECT shard, line_no, count(*)::BIGINT AS copies, count(DISTINCT received_at)::BIGINT AS distinct_arrivals,
       min(received_at) AS first_received, max(received_at) AS last_received, count(DISTINCT line) = 1 AS same_text
FROM log_lines GROUP BY shard, line_no HAVING count(*) > 1"""

SHARD_PROFILE_SQL = f"""WITH {tokens_cte()},
per_line AS (SELECT shard, line_no, count(*) AS copies, min(line) AS line, min(received_at) AS fr, max(received_at) AS lr,
                    bool_or({tod('tokens[1]')} IS NULL) AS bad
             FROM tok GROUP BY shard, line_no)
SELECT shard, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS lines, max(line_no)::BIGINT AS max_line_no,
       sum(octet_length(encode(line)) + 1)::BIGINT AS bytes, count(*) FILTER (WHERE bad)::BIGINT AS bad_time,
       min(fr) AS first_received, max(lr) AS last_received
FROM per_line GROUP BY shard"""

LATE_SHARDS_SQL = f"""WITH {tokens_cte()},
d AS (SELECT shard, (epoch_us(received_at) - (epoch_us({SHARD_DAY}::TIMESTAMP) + {tod('tokens[1]')} // 1000)) AS delay_us FROM tok)
SELECT shard, count(*)::BIGINT AS late_rows, (max(delay_us) // 1000000)::BIGINT AS max_delay_seconds
FROM d WHERE delay_us > 86400000000 GROUP BY shard"""

SCAN_REPORT_SQL = """WITH r AS (SELECT DISTINCT ON (report_id, row_no) report_id, row_no, line FROM report_lines WHERE line <> ''),
p AS (SELECT report_id, row_no, string_split(line, ',') AS parts, line FROM r)
SELECT report_id, row_no, parts[1] AS interval_label,
       CASE WHEN regexp_full_match(coalesce(parts[2], ''), '-?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER)::BIGINT END AS n,
       CASE WHEN len(parts) >= 3 THEN substr(line, length(parts[1]) + length(parts[2]) + 3) ELSE '' END AS payload_text
FROM p"""

RECORDS_LEVEL_MIX_SQL = """SELECT run_id, level, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM log_records GROUP BY run_id, level"""

LAYOUT = r"(?s)^([^ ]+) \[(.*?)\] (\w+) +(?:([^ ]+) )??- (.*)\z"


def layout_field(i: int) -> str:
    return f"CASE WHEN regexp_matches(line, '{LAYOUT}') THEN regexp_extract(line, '{LAYOUT}', {i}) END"


PARSE_LOG_LINES_SQL = f"""SELECT shard, line_no, received_at, {tod(layout_field(1))} AS tod_ns, {layout_field(2)} AS thread, {layout_field(3)} AS level,
       nullif({layout_field(4)}, '') AS logger, {layout_field(5)} AS message
FROM log_lines"""

LEVEL_COUNTS_BY_FIELD_SQL = f"""SELECT level, count(*)::BIGINT AS n FROM (SELECT {layout_field(3)} AS level FROM log_lines)
WHERE level IS NOT NULL GROUP BY level"""

MESSAGE_LENGTH_BY_LEVEL_SQL = f"""WITH {hits_cte()}, m AS (SELECT row_number() OVER () AS rid, {layout_field(5)} AS message FROM tok)
SELECT h.level, max(length(m.message))::BIGINT AS max_len FROM hits h JOIN m USING (rid)
WHERE m.message IS NOT NULL GROUP BY h.level"""

MULTI_LEVEL_LINES_SQL = f"""WITH {tokens_cte()},
x AS (SELECT shard, line_no, received_at, {layout_field(3)} AS field_level,
             list_sort(list_distinct(list_filter(list_transform(tokens, lambda x: regexp_extract(x, '{LEVELS}', 0)), lambda x: x <> ''))) AS hit_levels
      FROM tok)
SELECT * FROM x WHERE hit_levels <> CASE WHEN field_level IS NULL THEN []::VARCHAR[] ELSE [field_level] END"""

QUARANTINE_BAD_LINES_SQL = f"""WITH {tokens_cte()},
r AS (SELECT shard, line_no, received_at, line,
        CASE WHEN rtrim(line, ' ') = '' THEN 'blank'
             WHEN {tod('tokens[1]')} IS NULL THEN 'bad_time'
             WHEN len(list_filter(list_transform(tokens, lambda x: regexp_extract(x, '{LEVELS}', 0)), lambda x: x <> '')) = 0 THEN 'no_level'
             WHEN NOT regexp_matches(line, '{LAYOUT}') THEN 'bad_layout' END AS reason
      FROM tok)
SELECT * FROM r WHERE reason IS NOT NULL"""

INGEST_LOG_LINES_SQL = f"""WITH f AS (SELECT shard, line_no, arg_min(line, received_at) AS line, min(received_at) AS received_at
           FROM log_lines GROUP BY shard, line_no),
p AS (SELECT shard, line_no, {SHARD_DAY} AS day, {tod(layout_field(1))} AS tod_ns, {layout_field(2)} AS thread, {layout_field(3)} AS level,
             nullif({layout_field(4)}, '') AS logger, {layout_field(5)} AS message, received_at FROM f)
SELECT * FROM p WHERE level IS NOT NULL AND tod_ns IS NOT NULL AND day IS NOT NULL"""

STREAM_INTERVAL_LEVEL_COUNTS_SQL = _interval_report("seconds", payloads=False)

STREAM_ERROR_RANKING_SQL = f"""SELECT rank, n, interval_label FROM ({RANK_ERROR_INTERVALS_SQL})"""

SHARD_LINE_GAPS_SQL = """WITH p AS (SELECT DISTINCT shard, line_no FROM log_lines),
w AS (SELECT shard, line_no, coalesce(lag(line_no) OVER (PARTITION BY shard ORDER BY line_no), 0) AS prev FROM p)
SELECT shard, prev + 1 AS gap_start, line_no - 1 AS gap_end, line_no - prev - 1 AS missing FROM w WHERE line_no - prev > 1"""

HOURLY_ERROR_SHARE_BY_SOURCE_SQL = f"""WITH {tokens_cte()},
t AS (SELECT source, ({tod('tokens[1]')} // {NS_H})::INTEGER AS hour,
             len(list_filter(list_transform(tokens, lambda x: regexp_extract(x, '{ERRORS}', 0)), lambda x: x <> '')) AS errors
      FROM tok)
SELECT source, hour, count(*)::BIGINT AS lines, sum(errors)::BIGINT AS error_hits, sum(errors) / count(*) AS error_share
FROM t WHERE hour IS NOT NULL GROUP BY source, hour"""
