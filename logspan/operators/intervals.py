"""Interval sets: typed lookup, validation, and point-in-interval assignment of log lines.

An interval set is an ordered list of (start, end) clock times.  A line's time t is
in an interval when start < t < end (open at both ends by default; ``closed`` can
make it 'left', 'right' or 'both').  With overlaps, the lowest ordinal wins; an
interval with start >= end holds nothing.

Assignment is a range join.  Instead of testing every line against every interval
and then keeping the lowest ordinal per line (which would need a shuffle of all
lines), the small interval table is first cut into disjoint elementary segments:
the open stretches between consecutive bounds, and the bound instants themselves.
Each segment gets its winning interval once.  Segments are then spread over fixed
one-minute bins, and every line finds its segment with a broadcast hash join on
its bin plus a range test, so a line meets at most one segment and the line side
is never shuffled.  The lookup side has at most (2 * bounds + bins) rows, which is
checked against ``MAX_BROADCAST_INTERVALS`` before it is broadcast.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspan.functions.times import format_time_of_day, parse_time_of_day

# Width of the bins used to look up segments: one minute in nanoseconds.
BIN_NS = 60 * 1_000_000_000
# Interval sets up to this size are broadcast to every task; larger ones are shuffled.
MAX_BROADCAST_INTERVALS = 200_000
# Interval sets up to this size have their winning segments computed from the validated rows.
MAX_LOCAL_INTERVALS = 20_000

CLOSED_MODES = ("neither", "left", "right", "both")


class IntervalSetError(ValueError):
    """An interval set is missing, empty, or holds a bound that is not a clock time."""


def parsed_intervals(interval_sets: DataFrame) -> DataFrame:
    """Every interval_sets row with its bounds read as nanoseconds (NULL when unreadable) and its label."""
    start_ns = parse_time_of_day(F.col("start_time"))
    end_ns = parse_time_of_day(F.col("end_time"))
    return interval_sets.select(
        "set_name",
        "ordinal",
        "start_time",
        "end_time",
        start_ns.alias("start_ns"),
        end_ns.alias("end_ns"),
    ).withColumn(
        "interval_label",
        F.when(
            F.col("start_ns").isNotNull() & F.col("end_ns").isNotNull(),
            F.concat(format_time_of_day("start_ns"), F.lit(" - "), format_time_of_day("end_ns")),
        ),
    )


def interval_labels(interval_sets: DataFrame) -> DataFrame:
    """set_name, ordinal, interval_label for every interval whose bounds both parse."""
    return parsed_intervals(interval_sets).where(F.col("interval_label").isNotNull()).select(
        "set_name", "ordinal", "interval_label"
    )


@dataclass(frozen=True)
class IntervalSet:
    """One validated interval set: its typed table (ordinal, start_ns, end_ns, interval_label) and size."""

    name: str
    table: DataFrame
    rows: int
    # (ordinal, start_ns, end_ns, interval_label) of a small set, read with its validation.
    local: tuple | None = None


def load_interval_set(interval_sets: DataFrame, set_name: str) -> IntervalSet:
    """Validate and type one named set.

    Raises IntervalSetError when the set has no rows or any bound is NULL or not a
    clock time.  The check reads only the configuration table and runs before any
    log line is read.
    """
    iv = parsed_intervals(interval_sets.where(F.col("set_name") == F.lit(set_name)))
    table = iv.select(F.col("ordinal").cast("int").alias("ordinal"), "start_ns", "end_ns", "interval_label")
    # A set is configuration: one read of at most MAX_LOCAL_INTERVALS + 1 rows validates a
    # small set and keeps its rows for the lookup; a larger one is checked by an aggregate.
    first = iv.select("ordinal", "start_time", "end_time", "start_ns", "end_ns", "interval_label").limit(
        MAX_LOCAL_INTERVALS + 1
    ).collect()
    if len(first) <= MAX_LOCAL_INTERVALS:
        bad = [r for r in first if r["start_ns"] is None or r["end_ns"] is None]
        n, n_bad, example = len(first), len(bad), (bad[0] if bad else None)
    else:
        unreadable = F.col("start_ns").isNull() | F.col("end_ns").isNull()
        stats = iv.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(unreadable).alias("bad"),
            F.max_by(F.struct("ordinal", "start_time", "end_time"), unreadable).alias("example"),
        ).collect()[0]
        n, n_bad, example = stats["n"], stats["bad"], stats["example"]
    if n == 0:
        raise IntervalSetError(f"interval set {set_name!r} has no intervals")
    if n_bad:
        raise IntervalSetError(
            f"interval set {set_name!r} has {n_bad} interval(s) with an unreadable bound, "
            f"e.g. ordinal {example['ordinal']}: start {example['start_time']!r}, end {example['end_time']!r}"
        )
    local = None
    if n <= MAX_LOCAL_INTERVALS:
        local = tuple((r["ordinal"], r["start_ns"], r["end_ns"], r["interval_label"]) for r in first)
    return IntervalSet(set_name, table, int(n), local)


def _check_closed(closed: str) -> None:
    if closed not in CLOSED_MODES:
        raise ValueError(f"closed must be one of {CLOSED_MODES}, not {closed!r}")


def _point_inside(b: Column, start: Column, end: Column, closed: str) -> Column:
    lo_ok = start <= b if closed in ("left", "both") else start < b
    hi_ok = b <= end if closed in ("right", "both") else b < end
    return lo_ok & hi_ok


def segments(intervals: DataFrame, closed: str = "neither", by: tuple[str, ...] = ()) -> DataFrame:
    """Disjoint elementary segments of the time axis, each with every interval covering it.

    Columns: ``by`` columns, seg_lo, seg_hi (bounds in ns), point (true for a single
    bound instant, false for the open stretch between two consecutive bounds),
    ordinal, interval_label, winner (true for the lowest covering ordinal).  Segments
    covered by no interval are absent.  ``by`` names columns that separate several
    sets in one table.  The input is the small interval table, so every step here
    works on configuration-sized data.
    """
    _check_closed(closed)
    keys = list(by)
    valid = intervals.where(F.col("start_ns") < F.col("end_ns"))
    bounds = (
        valid.select(*keys, F.col("start_ns").alias("b"))
        .union(valid.select(*keys, F.col("end_ns").alias("b")))
        .distinct()
    )
    # Bounds of one set are a small fixed list, so one ordered window over them is cheap.
    nxt = F.lead("b").over(Window.partitionBy(*keys).orderBy("b"))
    stretches = bounds.select(
        *keys, F.col("b").alias("seg_lo"), nxt.alias("seg_hi"), F.lit(False).alias("point")
    ).where(F.col("seg_hi").isNotNull())
    points = bounds.select(*keys, F.col("b").alias("seg_lo"), F.col("b").alias("seg_hi"), F.lit(True).alias("point"))
    segs = stretches.union(points).withColumn("bin", F.floor(F.col("seg_lo") / BIN_NS))
    iv_bins = valid.withColumn(
        "bin", F.explode(F.sequence(F.floor(F.col("start_ns") / BIN_NS), F.floor(F.col("end_ns") / BIN_NS)))
    )
    s, i = segs.alias("s"), iv_bins.alias("i")
    covers = F.when(
        F.col("s.point"), _point_inside(F.col("s.seg_lo"), F.col("i.start_ns"), F.col("i.end_ns"), closed)
    ).otherwise((F.col("i.start_ns") <= F.col("s.seg_lo")) & (F.col("s.seg_hi") <= F.col("i.end_ns")))
    cond = F.col("s.bin") == F.col("i.bin")
    for k in keys:
        cond = cond & (F.col(f"s.{k}") == F.col(f"i.{k}"))
    pairs = s.join(i, cond & covers).select(
        *[F.col(f"s.{k}") for k in keys], "s.seg_lo", "s.seg_hi", "s.point", "i.ordinal", "i.interval_label"
    )
    first = F.min("ordinal").over(Window.partitionBy(*keys, "seg_lo", "seg_hi", "point"))
    return pairs.withColumn("winner", F.col("ordinal") == first)


def validate_interval_sets(interval_sets: DataFrame) -> DataFrame:
    """set_name, ordinal, start_ns, end_ns, problem for every configured interval.

    problem is the first of: bad_start, bad_end, empty (start >= end), overlap (a
    lower ordinal of the same set shares part of its inside), else NULL.  Overlaps
    are found through the elementary segments: two open intervals overlap exactly
    when some open stretch lies inside both, so an interval overlaps an earlier one
    when it covers a stretch it does not win.
    """
    parsed = parsed_intervals(interval_sets)
    valid = parsed.where(F.col("start_ns") < F.col("end_ns"))
    segs = segments(valid, "neither", by=("set_name",))
    overlapping = (
        segs.where(~F.col("point") & ~F.col("winner")).select("set_name", "ordinal").distinct()
        .withColumn("overlap", F.lit(True))
    )
    problem = (
        F.when(F.col("start_ns").isNull(), F.lit("bad_start"))
        .when(F.col("end_ns").isNull(), F.lit("bad_end"))
        .when(F.col("start_ns") >= F.col("end_ns"), F.lit("empty"))
        .when(F.col("overlap"), F.lit("overlap"))
    )
    return parsed.join(overlapping, ["set_name", "ordinal"], "left").select(
        "set_name", "ordinal", "start_ns", "end_ns", problem.alias("problem")
    )


def winning_segments(rows, closed: str = "neither") -> list[tuple[int, int, bool, int, str]]:
    """(seg_lo, seg_hi, point, ordinal, interval_label) of every covered segment, from a small set's rows.

    One sweep over the sorted bounds with a heap of active intervals keyed by
    ordinal (expired entries are dropped when they reach the top), so the winner
    of every segment costs O(log n).
    """
    _check_closed(closed)
    valid = [r for r in rows if r[1] < r[2]]
    label = {r[0]: r[3] for r in valid}
    by_start: dict[int, list[tuple[int, int]]] = {}
    for o, a, b, _ in valid:
        by_start.setdefault(a, []).append((o, b))
    bounds = sorted({r[1] for r in valid} | {r[2] for r in valid})
    heap: list[tuple[int, int]] = []
    out = []

    def top(max_end_excluded: int) -> int | None:
        while heap and heap[0][1] <= max_end_excluded:
            heapq.heappop(heap)
        return heap[0][0] if heap else None

    for k, b in enumerate(bounds):
        while heap and heap[0][1] < b:
            heapq.heappop(heap)
        before_right = heap[0][0] if heap else None  # start < b <= end
        before_open = top(b)  # start < b < end
        starting = by_start.get(b, [])
        first_here = min((o for o, _ in starting), default=None)
        for o, e in starting:
            heapq.heappush(heap, (o, e))
        if closed == "neither":
            point = before_open
        elif closed == "right":
            point = before_right
        elif closed == "left":
            point = min((x for x in (before_open, first_here) if x is not None), default=None)
        else:
            point = min((x for x in (before_right, first_here) if x is not None), default=None)
        if point is not None:
            out.append((b, b, True, point, label[point]))
        if k + 1 < len(bounds):
            stretch = top(b)
            if stretch is not None:
                out.append((b, bounds[k + 1], False, stretch, label[stretch]))
    return out


_SEGMENT_SCHEMA = "seg_lo long, seg_hi long, point boolean, ordinal int, interval_label string"


def _winners(ivs: IntervalSet, closed: str) -> DataFrame:
    if ivs.local is not None:
        spark = ivs.table.sparkSession
        return spark.createDataFrame(winning_segments(ivs.local, closed), _SEGMENT_SCHEMA)
    return segments(ivs.table, closed).where("winner").select("seg_lo", "seg_hi", "point", "ordinal", "interval_label")


def _segment_bins(segs: DataFrame) -> DataFrame:
    return segs.withColumn(
        "seg_bin", F.explode(F.sequence(F.floor(F.col("seg_lo") / BIN_NS), F.floor(F.col("seg_hi") / BIN_NS)))
    )


def _in_segment(t: Column) -> Column:
    return F.when(F.col("point"), t == F.col("seg_lo")).otherwise((t > F.col("seg_lo")) & (t < F.col("seg_hi")))


def _maybe_broadcast(lookup: DataFrame, ivs: IntervalSet) -> DataFrame:
    # The lookup holds at most about 2 * bounds + 1440 bins rows per set; only a
    # set of checked size is broadcast, larger ones go through a shuffled join.
    if ivs.rows <= MAX_BROADCAST_INTERVALS:
        return F.broadcast(lookup)
    return lookup


def assign(lines: DataFrame, ivs: IntervalSet, tod_col: str = "tod_ns", closed: str = "neither") -> DataFrame:
    """Inner join of lines to the one interval holding their time: adds ordinal and interval_label.

    Lines with a NULL time or in no interval are dropped; repeats are kept.
    """
    lookup = _maybe_broadcast(_segment_bins(_winners(ivs, closed)), ivs)
    t = F.col(tod_col)
    keyed = lines.withColumn("_bin", F.floor(t / BIN_NS))
    joined = keyed.join(lookup, (F.col("_bin") == F.col("seg_bin")) & _in_segment(t), "inner")
    return joined.drop("_bin", "seg_bin", "seg_lo", "seg_hi", "point")


_COVERAGE_SCHEMA = "ordinal int, interval_label string, assigned long, shadowed long"


def _coverage_small(lines: DataFrame, ivs: IntervalSet, tod_col: str, closed: str) -> DataFrame:
    spark = ivs.table.sparkSession
    winners = winning_segments(ivs.local, closed)
    lookup = _maybe_broadcast(_segment_bins(spark.createDataFrame(winners, _SEGMENT_SCHEMA)), ivs)
    keyed = lines.select(F.col(tod_col).alias("_t")).withColumn("_bin", F.floor(F.col("_t") / BIN_NS))
    # Segments are disjoint, so the left join keeps every line once; unplaced lines form the NULL group.
    per_seg = (
        keyed.join(lookup, (F.col("_bin") == F.col("seg_bin")) & _in_segment(F.col("_t")), "left")
        .groupBy("seg_lo", "seg_hi", "point", "ordinal")
        .agg(F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    unplaced = sum(r["rows"] for r in per_seg if r["seg_lo"] is None)
    placed = [r for r in per_seg if r["seg_lo"] is not None]
    assigned: dict[int, int] = {}
    for r in placed:
        assigned[r["ordinal"]] = assigned.get(r["ordinal"], 0) + r["rows"]
    stretches = sorted((r["seg_lo"], r["rows"]) for r in placed if not r["point"])
    points = sorted((r["seg_lo"], r["rows"]) for r in placed if r["point"])
    s_lo = [x for x, _ in stretches]
    p_at = [x for x, _ in points]
    s_sum = [0] + list(itertools.accumulate(n for _, n in stretches))
    p_sum = [0] + list(itertools.accumulate(n for _, n in points))
    out = []
    for o, a, b, label in ivs.local:
        inside = 0
        if a < b:
            # Stretches inside (a, b) start at a bound in [a, b); points by the closed mode.
            inside += s_sum[bisect.bisect_left(s_lo, b)] - s_sum[bisect.bisect_left(s_lo, a)]
            lo = bisect.bisect_left(p_at, a) if closed in ("left", "both") else bisect.bisect_right(p_at, a)
            hi = bisect.bisect_right(p_at, b) if closed in ("right", "both") else bisect.bisect_left(p_at, b)
            inside += p_sum[max(hi, lo)] - p_sum[lo]
        got = assigned.get(o, 0)
        out.append((o, label, got, inside - got))
    out.append((None, None, unplaced, 0))
    return spark.createDataFrame(out, _COVERAGE_SCHEMA)


def keep_in_intervals(lines: DataFrame, ivs: IntervalSet, tod_col: str = "tod_ns", closed: str = "neither") -> DataFrame:
    """Left semi join: the lines whose time lies inside at least one interval, each kept once."""
    covered = _winners(ivs, closed).select("seg_lo", "seg_hi", "point")
    lookup = _maybe_broadcast(_segment_bins(covered), ivs)
    t = F.col(tod_col)
    keyed = lines.withColumn("_bin", F.floor(t / BIN_NS))
    return keyed.join(lookup, (F.col("_bin") == F.col("seg_bin")) & _in_segment(t), "left_semi").drop("_bin")


def coverage(lines: DataFrame, ivs: IntervalSet, tod_col: str = "tod_ns", closed: str = "neither") -> DataFrame:
    """Per interval: rows assigned to it and rows inside it that a lower ordinal took; plus a row for the rest.

    Lines are counted per segment (a broadcast join and a partial aggregate).  For
    a small set those few per-segment counts are read back and every interval's
    inside count is a difference of prefix sums over the sorted segments; a large
    set joins the counts with its segment-to-interval pairs instead.
    """
    if ivs.local is not None:
        return _coverage_small(lines, ivs, tod_col, closed)
    segs = segments(ivs.table, closed)
    seg_keys = segs.select("seg_lo", "seg_hi", "point").distinct()
    lookup = _maybe_broadcast(_segment_bins(seg_keys), ivs)
    keyed = lines.select(F.col(tod_col).alias("_t")).withColumn("_bin", F.floor(F.col("_t") / BIN_NS))
    # Segments are disjoint, so the left join keeps every line exactly once; lines in
    # no segment (or with a NULL time) land in the NULL group.
    per_seg = (
        keyed.join(lookup, (F.col("_bin") == F.col("seg_bin")) & _in_segment(F.col("_t")), "left")
        .groupBy("seg_lo", "seg_hi", "point")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    by_iv = (
        segs.join(per_seg, ["seg_lo", "seg_hi", "point"], "inner")
        .groupBy("ordinal")
        .agg(
            F.sum(F.when(F.col("winner"), F.col("rows")).otherwise(0)).alias("assigned"),
            F.sum(F.when(~F.col("winner"), F.col("rows")).otherwise(0)).alias("shadowed"),
        )
    )
    per_interval = (
        ivs.table.select("ordinal", "interval_label")
        .join(by_iv, "ordinal", "left")
        .select(
            "ordinal",
            "interval_label",
            F.coalesce("assigned", F.lit(0)).cast("long").alias("assigned"),
            F.coalesce("shadowed", F.lit(0)).cast("long").alias("shadowed"),
        )
    )
    # A global aggregate always yields one row, so the extra row exists even when it is 0.
    rest = per_seg.where(F.col("seg_lo").isNull()).agg(
        F.lit(None).cast("int").alias("ordinal"),
        F.lit(None).cast("string").alias("interval_label"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("assigned"),
        F.lit(0).cast("long").alias("shadowed"),
    )
    return per_interval.unionByName(rest)
