"""Edge cases of line splitting, time parsing, intervals and the reports, on small hand-made lines."""

import pytest
from pyspark.sql import functions as F

from logspan.functions.layout import parse_layout, render_line
from logspan.functions.text import payload, tokenize
from logspan.functions.times import format_time_of_day, parse_time_of_day
from logspan.operators import intervals as iv
from logspan.operators import reports as rp

# Made-up log lines covering boundaries, layouts, stray level words and odd payloads.
EDGE_LINES = [
    "11:44:27.000 [t] INFO  a.B - on-start",
    "11:44:27.001 [t] INFO  a.B - inside",
    "11:44:27.999 [t] INFO  a.B - on-end",
    "11:44:28.100 [t] WARN  - short-layout",
    "11:44:28.200 [t] INFO  a.B - xxERRORxx",
    "11:44:28.300 [t] DEBUG a.B - WARNthenERROR",
    "11:44:28.400 [t] ERROR a.B - three word message",
    '11:44:29.100 [t] ERROR a.B - a,"b\\',
    "11:44:29.200 [t] ERROR a.B - 2",
    "11:44:29.300 [t] WARN  a.B - padded  ",
    "11:44:29.400 [t] TRACE a.B - unseen",
    "11:44:29.500 [t] INFO  a.B - <ae1B7kcg3Z9wbf0>",
    "11:44:32.134 [t] DEBUG a.B - outside",
]

SECONDS = [
    ("s", 1, "11:44:27", "11:44:27.999"),
    ("s", 2, "11:44:28", "11:44:28.999"),
    ("s", 3, "11:44:29", "11:44:29.999"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(x,) for x in EDGE_LINES], "line string")


@pytest.fixture(scope="module")
def seconds(spark):
    rows = [(i, name, o, a, b) for i, (name, o, a, b) in enumerate(SECONDS)]
    sets = spark.createDataFrame(rows, "interval_id long, set_name string, ordinal int, start_time string, end_time string")
    return iv.load_interval_set(sets, "s")


def test_level_counts_by_interval(lines, seconds):
    got = {
        (r["interval_label"], r["level"]): (r["n"], r["payloads"])
        for r in rp.level_counts_by_interval(lines, seconds).collect()
    }
    assert got == {
        ("11:44:27 - 11:44:27.999", "INFO"): (1, ["inside"]),
        ("11:44:28 - 11:44:28.999", "DEBUG"): (1, ["WARNthenERROR"]),
        ("11:44:28 - 11:44:28.999", "ERROR"): (2, ["message", "xxERRORxx"]),
        ("11:44:28 - 11:44:28.999", "INFO"): (1, ["xxERRORxx"]),
        ("11:44:28 - 11:44:28.999", "WARN"): (2, ["WARNthenERROR", "short-layout"]),
        ("11:44:29 - 11:44:29.999", "ERROR"): (2, ["2", 'a,"b\\']),
        ("11:44:29 - 11:44:29.999", "INFO"): (1, ["<ae1B7kcg3Z9wbf0>"]),
        ("11:44:29 - 11:44:29.999", "WARN"): (1, ["padded"]),
    }


def test_error_ranking_counts_every_error_token(lines, seconds):
    ranked = rp.rank_by_count(rp.error_counts_by_interval(lines, seconds)).collect()
    got = [(r["rank"], r["n"], r["interval_label"], r["payloads"]) for r in ranked]
    assert got == [
        (1, 3, "11:44:28 - 11:44:28.999", ["WARNthenERROR", "message", "xxERRORxx"]),
        (2, 2, "11:44:29 - 11:44:29.999", ["2", 'a,"b\\']),
    ]


def test_half_open_keeps_start_instant(lines, seconds):
    got = {(r["interval_label"], r["level"]): r["n"] for r in rp.level_counts_by_interval(lines, seconds, closed="left").collect()}
    assert got[("11:44:27 - 11:44:27.999", "INFO")] == 2
    both = {(r["interval_label"], r["level"]): r["n"] for r in rp.level_counts_by_interval(lines, seconds, closed="both").collect()}
    assert both[("11:44:27 - 11:44:27.999", "INFO")] == 3


def test_tokens(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("   ",), (" a",), ("x\t\r",)], "line string")
    got = [r[0] for r in df.select(tokenize("line")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["x\t\r"]]
    pays = [r[0] for r in df.select(payload(tokenize("line"))).collect()]
    assert pays == ["b", "", None, "a", "x\t\r"]


def test_regex_delimiter_drops_only_trailing_empties(spark):
    df = spark.createDataFrame([("xaaa",), ("aa",)], "line string")
    assert [r[0] for r in df.select(tokenize("line", "aa")).collect()] == [["x", "a"], []]


@pytest.mark.parametrize(
    "text,ns",
    [
        ("11:44:27.040", 42267040000000),
        ("11:45", 42300000000000),
        ("11:44:27.123456789", 42267123456789),
        ("24:00:00", None),
        ("9:00:00", None),
        ("", None),
        ("11:61:00.000", None),
        ("11:44:27.1234567891", None),
        ("11:45\n", None),
    ],
)
def test_parse_time_of_day(spark, text, ns):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_time_of_day("t")).collect()[0][0] == ns


@pytest.mark.parametrize(
    "text,label",
    [("11:45:00", "11:45"), ("11:44:27.5", "11:44:27.500"), ("11:44:27.1234", "11:44:27.123400"),
     ("14:03:28.123456789", "14:03:28.123456789"), ("00:00", "00:00"), ("23:59:59.999", "23:59:59.999")],
)
def test_format_time_of_day(spark, text, label):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(format_time_of_day(parse_time_of_day("t"))).collect()[0][0] == label


def test_overnight_interval_holds_nothing(spark):
    sets = spark.createDataFrame(
        [(1, "o", 1, "23:00", "01:00"), (2, "o", 2, "22:00", "23:00")],
        "interval_id long, set_name string, ordinal int, start_time string, end_time string",
    )
    ivs = iv.load_interval_set(sets, "o")
    lines = spark.createDataFrame([(x,) for x in ["23:30:00.000 [t] INFO  - a", "00:30:00.000 [t] INFO  - b",
                                                   "22:30:00.000 [t] INFO  - c"]], "line string")
    got = rp.level_counts_by_interval(lines, ivs).collect()
    assert [(r["interval_label"], r["n"]) for r in got] == [("22:00 - 23:00", 1)]


def test_broken_set_fails(spark):
    sets = spark.createDataFrame(
        [(1, "b", 1, "12:00", "13:00"), (2, "b", 2, "24:00:00", "24:30")],
        "interval_id long, set_name string, ordinal int, start_time string, end_time string",
    )
    with pytest.raises(iv.IntervalSetError, match="1 interval"):
        iv.load_interval_set(sets, "b")
    with pytest.raises(iv.IntervalSetError, match="no intervals"):
        iv.load_interval_set(sets, "missing")


def test_overlap_lowest_ordinal_wins(spark):
    sets = spark.createDataFrame(
        [(1, "d", 1, "06:00", "09:30"), (2, "d", 2, "09:00", "17:00"), (3, "d", 3, "00:00", "06:00")],
        "interval_id long, set_name string, ordinal int, start_time string, end_time string",
    )
    ivs = iv.load_interval_set(sets, "d")
    t = spark.createDataFrame([(x,) for x in ["09:15", "09:30", "06:00", "05:59:59.999999999", "17:00"]], "tok string")
    placed = iv.assign(t.withColumn("tod_ns", parse_time_of_day("tok")), ivs)
    got = {r["tok"]: r["ordinal"] for r in placed.collect()}
    assert got == {"09:15": 1, "09:30": 2, "05:59:59.999999999": 3}


def test_layout_parse_and_render_round_trip(spark):
    recs = spark.createDataFrame(
        [("2024-03-05 11:44:27.040999", "main", "WARN", None, "x y  "), ("2024-03-05 01:02:03", "t 1", "Critical", "a.B", "")],
        "ts string, thread string, level string, logger string, message string",
    ).withColumn("ts", F.to_timestamp_ntz("ts"))
    long = recs.select(render_line("ts", "thread", "level", "logger", "message", "long").alias("line"))
    rows = long.select("line", parse_layout("line").alias("p")).collect()
    assert rows[0]["line"] == "11:44:27.040 [main] WARN  - x y  "
    assert rows[1]["line"] == "01:02:03.000 [t 1] Critical a.B - "
    assert (rows[0]["p"]["thread"], rows[0]["p"]["level"], rows[0]["p"]["logger"], rows[0]["p"]["message"]) == (
        "main", "WARN", None, "x y  ")
    assert (rows[1]["p"]["level"], rows[1]["p"]["logger"], rows[1]["p"]["message"]) == ("Critical", "a.B", "")


def test_code_point_lengths(spark):
    df = spark.createDataFrame([("10:00:00.000 [t] INFO  - a\U0001F600",), ("10:00:00.000 [t] INFO  - é",)], "line string")
    assert dict(rp.max_payload_length(df).collect()) == {"INFO": 2}


def _brute(rows, t, closed):
    def inside(a, b):
        lo = a <= t if closed in ("left", "both") else a < t
        hi = t <= b if closed in ("right", "both") else t < b
        return a < b and lo and hi

    hits = [o for o, a, b, _ in rows if inside(a, b)]
    return min(hits) if hits else None


@pytest.mark.parametrize("closed", ["neither", "left", "right", "both"])
def test_winning_segments_match_brute_force(closed):
    import random

    rnd = random.Random(7)
    for _ in range(200):
        rows = []
        for o in rnd.sample(range(1, 30), rnd.randint(1, 8)):
            a, b = rnd.randint(0, 20), rnd.randint(0, 20)
            rows.append((o, a, b, f"{a}-{b}"))
        segs = iv.winning_segments(rows, closed)
        for t2 in range(-2, 46):
            t = t2 / 2
            found = [o for lo, hi, point, o, _ in segs if (t == lo if point else lo < t < hi)]
            assert len(found) <= 1
            assert (found[0] if found else None) == _brute(rows, t, closed)


@pytest.mark.parametrize("closed", ["neither", "left", "both"])
def test_coverage_small_and_large_paths_agree(spark, closed):
    sets = spark.createDataFrame(
        [(1, "d", 1, "06:00", "09:30"), (2, "d", 2, "09:00", "17:00"), (3, "d", 3, "00:00", "06:00"),
         (4, "d", 4, "08:00", "10:00"), (5, "d", 5, "12:00", "11:00")],
        "interval_id long, set_name string, ordinal int, start_time string, end_time string",
    )
    small = iv.load_interval_set(sets, "d")
    large = iv.IntervalSet(small.name, small.table, small.rows, None)
    toks = ["06:00", "09:00", "09:15", "09:30", "10:00", "05:00", "17:00", "17:30", "08:30", "bad", "00:00"]
    t = spark.createDataFrame([(x,) for x in toks * 3], "tok string").withColumn("tod_ns", parse_time_of_day("tok"))
    def rows(ivs):
        return sorted((tuple(r) for r in iv.coverage(t, ivs, closed=closed).collect()), key=lambda r: (r[0] is None, r[0] or 0))

    a, b = rows(small), rows(large)
    assert a == b
    assert sum(r[2] for r in a) == len(toks) * 3


def test_layout_parse_with_nul_and_odd_threads(spark):
    # Made-up lines: a NUL inside the message, a thread holding '] ', and a line without the layout.
    rows = [
        "10:00:00.000 [t] INFO  a.B - x\u0000y",
        "10:00:00.000 [a] b] WARN  - m",
        "10:00:00.000 [t] INFO  a.B - tail  ",
        "not a log line",
    ]
    df = spark.createDataFrame([(x,) for x in rows], "line string")
    got = [r[0] for r in df.select(parse_layout("line").alias("p")).collect()]
    assert (got[0]["level"], got[0]["logger"], got[0]["message"]) == ("INFO", "a.B", "x\u0000y")
    assert (got[1]["thread"], got[1]["level"], got[1]["logger"], got[1]["message"]) == ("a] b", "WARN", None, "m")
    assert (got[2]["message"], got[2]["tod_ns"]) == ("tail  ", 36000000000000)
    assert got[3]["level"] is None and got[3]["tod_ns"] is None
