"""The report aggregations: hits per interval and level, error ranking, level totals, longest payloads.

Every report is a partial-then-final hash aggregate over the hits of the lines, so
only one small row per task and group crosses the shuffle.  Payload lists are the
exception: a report that lists payloads has to hold each group's list in one row,
as the written report does.  Pass ``payloads=False`` for counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspan.functions.patterns import DEFAULT_PATTERN, pattern_instances
from logspan.functions.text import DEFAULT_DELIMITER, DEFAULT_LEVEL_REGEX, ERROR_REGEX
from logspan.operators.intervals import IntervalSet, assign
from logspan.operators.lines import derive, explode_levels, field_parts, hit_parts, line_parts


def interval_hits(
    lines: DataFrame,
    ivs: IntervalSet,
    level_regex: str = DEFAULT_LEVEL_REGEX,
    delimiter: str = DEFAULT_DELIMITER,
    closed: str = "neither",
    keep: tuple[str, ...] = (),
    from_fields: bool = False,
) -> DataFrame:
    """One row per hit of a line inside the set: keep columns, ordinal, interval_label, payload, level.

    With ``from_fields``, a line's one hit is the level it was written with, and its
    payload is the whole message; ``delimiter`` and ``keep`` are then not used.
    """
    if from_fields:
        parts = field_parts(lines, level_regex).where(F.size("levels") > 0)
    else:
        parts = hit_parts(lines, level_regex, delimiter, keep)
    placed = assign(parts, ivs, "tod_ns", closed)
    return explode_levels(placed).drop("tod_ns")


def level_counts_by_interval(
    lines: DataFrame,
    ivs: IntervalSet,
    level_regex: str = DEFAULT_LEVEL_REGEX,
    delimiter: str = DEFAULT_DELIMITER,
    closed: str = "neither",
    payloads: bool = True,
    from_fields: bool = False,
) -> DataFrame:
    """interval_label, level, n [, payloads]: hits per interval and level, payloads sorted in binary order."""
    hits = interval_hits(lines, ivs, level_regex, delimiter, closed, from_fields=from_fields)
    aggs = [F.count(F.lit(1)).alias("n")]
    if payloads:
        aggs.append(F.array_sort(F.collect_list("payload")).alias("payloads"))
    return hits.groupBy("interval_label", "level").agg(*aggs)


def error_counts_by_interval(
    lines: DataFrame,
    ivs: IntervalSet,
    error_regex: str = ERROR_REGEX,
    delimiter: str = DEFAULT_DELIMITER,
    payloads: bool = True,
    from_fields: bool = False,
) -> DataFrame:
    """interval_label, n [, payloads]: hits of the error regex per interval."""
    hits = interval_hits(lines, ivs, error_regex, delimiter, from_fields=from_fields)
    aggs = [F.count(F.lit(1)).alias("n")]
    if payloads:
        aggs.append(F.array_sort(F.collect_list("payload")).alias("payloads"))
    return hits.groupBy("interval_label").agg(*aggs)


def rank_by_count(report: DataFrame, partition: tuple[str, ...] = (), tie: str = "interval_label") -> DataFrame:
    """Adds rank: 1, 2, 3 by n descending, ties by ``tie`` ascending (binary order).

    The input is an aggregated report with one row per interval, so the ordered
    window holds at most one row per configured interval.
    """
    w = Window.partitionBy(*partition).orderBy(F.col("n").desc(), F.col(tie).asc())
    ranked = report.withColumn("rank", F.row_number().over(w).cast("long"))
    rest = [c for c in report.columns if c not in ("n", tie)]
    return ranked.select("rank", "n", tie, *rest)


def sort_report(report: DataFrame) -> DataFrame:
    """sort_position, interval_label, level, n: position when ordered by label then level text."""
    w = Window.orderBy(F.col("interval_label").asc(), F.col("level").asc())
    return report.select(
        F.row_number().over(w).cast("long").alias("sort_position"), "interval_label", "level", "n"
    )


def collect_payloads(report: DataFrame, separator: str = ",") -> DataFrame:
    """interval_label, level, payload_count, payloads_text: the sorted payloads joined by ``separator``, unescaped."""
    return report.select(
        "interval_label",
        "level",
        F.size("payloads").cast("long").alias("payload_count"),
        F.array_join("payloads", separator).alias("payloads_text"),
    )


def level_counts(lines: DataFrame, level_regex: str = DEFAULT_LEVEL_REGEX, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """level, n: hits per level over every line, whatever its time."""
    parts = line_parts(lines, level_regex, delimiter, with_time=False)
    return explode_levels(parts).groupBy("level").agg(F.count(F.lit(1)).alias("n"))


def max_payload_length(
    lines: DataFrame, level_regex: str = DEFAULT_LEVEL_REGEX, delimiter: str = DEFAULT_DELIMITER, from_fields: bool = False
) -> DataFrame:
    """level, max_len: longest payload among each level's hits, in code points; ``from_fields`` as in ``interval_hits``."""
    parts = field_parts(lines, level_regex) if from_fields else line_parts(lines, level_regex, delimiter, with_time=False)
    hits = explode_levels(parts.withColumn("payload", F.length("payload")))
    return hits.where(F.col("payload").isNotNull()).groupBy("level").agg(F.max("payload").cast("long").alias("max_len"))


def level_counts_by_source(lines: DataFrame, level_regex: str = DEFAULT_LEVEL_REGEX) -> DataFrame:
    """source, level, n, share: hits per writing host and level, and the host's share of the level."""
    parts = line_parts(lines, level_regex, keep=("source",), with_time=False)
    counts = explode_levels(parts).groupBy("source", "level").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("level"))
    return counts.withColumn("share", F.col("n") / total)


def pattern_hits(
    lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    level_regex: str = DEFAULT_LEVEL_REGEX,
    delimiter: str = DEFAULT_DELIMITER,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per hit with its payload's pattern instances: keep columns, payload, level, instances."""
    parts = line_parts(lines, level_regex, delimiter, keep=keep, with_time=False)
    hits = explode_levels(parts)
    return derive(hits, hits.columns, pattern_instances("payload", pattern).alias("instances"))


def interval_pattern_report(
    lines: DataFrame,
    ivs: IntervalSet,
    pattern: str = DEFAULT_PATTERN,
    level_regex: str = DEFAULT_LEVEL_REGEX,
    delimiter: str = DEFAULT_DELIMITER,
    by_level: bool = True,
) -> DataFrame:
    """interval_label[, level], n, instances: hits whose payload holds an instance, and all those instances."""
    hits = interval_hits(lines, ivs, level_regex, delimiter)
    with_inst = derive(hits, hits.columns, pattern_instances("payload", pattern).alias("instances")).where(
        F.size("instances") > 0
    )
    keys = ["interval_label", "level"] if by_level else ["interval_label"]
    return with_inst.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.flatten(F.collect_list("instances"))).alias("instances"),
    )


def longest_pattern_instance(
    lines: DataFrame, pattern: str = DEFAULT_PATTERN, level_regex: str = DEFAULT_LEVEL_REGEX, delimiter: str = DEFAULT_DELIMITER
) -> DataFrame:
    """level, instance_len, payload_len: longest instance per level, and the longest payload holding one that long."""
    hits = pattern_hits(lines, pattern, level_regex, delimiter).where(F.size("instances") > 0)
    sized = hits.select(
        "level",
        F.struct(
            F.array_max(F.transform("instances", lambda m: F.length(m))).cast("long").alias("instance_len"),
            F.length("payload").cast("long").alias("payload_len"),
        ).alias("s"),
    )
    return sized.groupBy("level").agg(F.max("s").alias("s")).select("level", "s.instance_len", "s.payload_len")
