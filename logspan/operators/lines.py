"""Line-level operators: tokens, time, payload and level hits as DataFrames.

``line_parts`` computes the tokens once per line and hands the derived fields to
the next operator through a generator, so Catalyst cannot push a later filter on
the time below it and re-evaluate the split inside the filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.functions.layout import layout_head, parse_layout
from logspan.functions.text import (
    DEFAULT_DELIMITER,
    DEFAULT_LEVEL_REGEX,
    ERROR_REGEX,
    fast_path,
    drop_trailing_empty,
    first_token,
    hit_levels_of_line,
    payload_of_line,
    hit_levels,
    level_hits,
    payload,
    split_pieces,
)
from logspan.functions.times import parse_time_of_day

LINE_KEY = ("shard", "line_no", "received_at")


def derive(df: DataFrame, keep: Sequence[str], *columns: F.Column) -> DataFrame:
    """keep columns plus ``columns``, handed on through a generator.

    A later filter on a derived column cannot be pushed below a generator, so the
    expression is evaluated once per row instead of once in the filter and again in
    the projection.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def tokenized(lines: DataFrame, delimiter: str = DEFAULT_DELIMITER, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """keep columns plus tokens, one row per input row; each line is split once."""
    pieces = lines.select(*keep, split_pieces("line", delimiter).alias("_pieces"))
    return pieces.select(*keep, drop_trailing_empty("_pieces").alias("tokens"))


def line_parts(
    lines: DataFrame,
    level_regex: str = DEFAULT_LEVEL_REGEX,
    delimiter: str = DEFAULT_DELIMITER,
    keep: Sequence[str] = (),
    with_time: bool = True,
) -> DataFrame:
    """keep columns plus tod_ns (when ``with_time``), payload and levels (array of hit levels), one row per line."""
    ch = fast_path(delimiter, level_regex)
    if ch is not None:
        fields = []
        if with_time:
            # A line of only delimiters has no first token; its text before the first
            # delimiter is empty, which is no clock time either, so no NULL test is needed.
            fields.append(parse_time_of_day(F.substring_index("line", ch, 1)).alias("tod_ns"))
        fields += [payload_of_line("line", ch).alias("payload"), hit_levels_of_line("line", ch, level_regex).alias("levels")]
        return lines.select(*keep, F.inline(F.array(F.struct(*fields))))
    toks = tokenized(lines, delimiter, keep).withColumnRenamed("tokens", "_tokens")
    fields = []
    if with_time:
        fields.append(parse_time_of_day(first_token("_tokens")).alias("tod_ns"))
    fields += [payload("_tokens").alias("payload"), hit_levels("_tokens", level_regex).alias("levels")]
    return toks.select(*keep, F.inline(F.array(F.struct(*fields))))


def hit_parts(
    lines: DataFrame, level_regex: str = DEFAULT_LEVEL_REGEX, delimiter: str = DEFAULT_DELIMITER, keep: Sequence[str] = ()
) -> DataFrame:
    """As ``line_parts``, for the lines with a hit alone: the time and payload of other lines are never read."""
    ch = fast_path(delimiter, level_regex)
    if ch is None:
        return line_parts(lines, level_regex, delimiter, keep).where(F.size("levels") > 0)
    cols = tuple(dict.fromkeys((*keep, "line")))
    hits = derive(lines, cols, hit_levels_of_line("line", ch, level_regex).alias("levels")).where(F.size("levels") > 0)
    timed = derive(hits, (*cols, "levels"), parse_time_of_day(F.substring_index("line", ch, 1)).alias("tod_ns"))
    return timed.select(*keep, "tod_ns", payload_of_line("line", ch).alias("payload"), "levels")


def field_parts(lines: DataFrame, level_regex: str = DEFAULT_LEVEL_REGEX) -> DataFrame:
    """As ``line_parts``, from the line's own fields: the level it was written with and its whole message.

    ``levels`` holds the leftmost match of ``level_regex`` in the level field, or
    nothing; lines that do not match the layout have none.
    """
    parsed = parse_lines(lines, keep=())
    levels = F.array_compact(F.array(F.regexp_substr("level", F.lit(level_regex))))
    return parsed.select("tod_ns", F.inline(F.array(F.struct(F.col("message").alias("payload"), levels.alias("levels")))))


def explode_levels(parts: DataFrame) -> DataFrame:
    """One row per hit: the line's columns with ``level`` in place of ``levels``."""
    cols = [c for c in parts.columns if c != "levels"]
    return parts.select(*cols, F.explode("levels").alias("level"))


def extract_levels(lines: DataFrame, level_regex: str = DEFAULT_LEVEL_REGEX, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """One row per token holding a match of the level regex: shard, line_no, received_at, token_no, level."""
    toks = tokenized(lines, delimiter)
    return toks.select(*LINE_KEY, F.inline(level_hits("tokens", level_regex)))


def filter_errors(lines: DataFrame, error_regex: str = ERROR_REGEX, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """One row per token holding a match of the error regex, with the line's payload."""
    toks = tokenized(lines, delimiter)
    hits = toks.select(*LINE_KEY, payload("tokens").alias("payload"), F.inline(level_hits("tokens", error_regex)))
    return hits.select(*LINE_KEY, "token_no", "payload")


def extract_payload(lines: DataFrame) -> DataFrame:
    """shard, line_no, received_at, payload (last space-separated token; NULL for a line of spaces)."""
    toks = tokenized(lines, " ")
    return toks.select(*LINE_KEY, payload("tokens").alias("payload"))


def time_of_day(lines: DataFrame) -> DataFrame:
    """shard, line_no, received_at, first_token, tod_ns."""
    toks = tokenized(lines, " ")
    first = first_token("tokens")
    return toks.select(*LINE_KEY, first.alias("first_token"), parse_time_of_day(first).alias("tod_ns"))


def parse_lines(lines: DataFrame, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """keep columns plus tod_ns, thread, level, logger, message from the line layout."""
    headed = derive(lines, tuple(dict.fromkeys((*keep, "line"))), layout_head("line").alias("_head"))
    return headed.select(*keep, parse_layout("line", "_head").alias("_p")).select(*keep, "_p.*")
