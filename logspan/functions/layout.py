"""The two line layouts the logs are written in, parsed and rendered.

short: ``HH:mm:ss.SSS [thread] LEVEL - message``
long:  ``HH:mm:ss.SSS [thread] LEVEL logger - message``

The level is right-padded with spaces to five characters (never cut), so INFO and
WARN are followed by two spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logspan.functions.times import parse_time_of_day

# TIME '[' THREAD '] ' LEVEL spaces [LOGGER ' '] '- ', the part before the message; the logger is taken only when needed.
LINE_HEAD_REGEX = r"(?s)^([^ ]+) \[(.*?)\] (\w+) +(?:([^ ]+) )??- "
LINE_LAYOUT_REGEX = LINE_HEAD_REGEX + r"(.*)\z"

PARSED_FIELDS = ("tod_ns", "thread", "level", "logger", "message")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def layout_head(line: Column | str) -> Column:
    """string: the part of a line before its message; empty when the line does not match the layout."""
    return F.regexp_extract(_col(line), LINE_HEAD_REGEX, 0)


def parse_layout(line: Column | str, head: Column | str | None = None) -> Column:
    """struct<tod_ns, thread, level, logger, message>; all five NULL when the line does not match.

    ``head`` names a column that already holds the line's ``layout_head``, so that it is searched for only once.
    """
    ln = _col(line)
    head = layout_head(ln) if head is None else _col(head)

    def group(i: int) -> Column:
        # Matched by itself, the short head gives the same groups as the whole line.
        return F.regexp_extract(head, LINE_HEAD_REGEX, i)

    logger = group(4)
    return F.when(
        head != "",
        F.struct(
            parse_time_of_day(F.substring_index(head, " ", 1)).alias("tod_ns"),
            group(2).alias("thread"),
            group(3).alias("level"),
            F.when(logger != "", logger).alias("logger"),
            F.regexp_extract(ln, LINE_LAYOUT_REGEX, 5).alias("message"),
        ),
    ).otherwise(
        F.struct(
            F.lit(None).cast("long").alias("tod_ns"),
            F.lit(None).cast("string").alias("thread"),
            F.lit(None).cast("string").alias("level"),
            F.lit(None).cast("string").alias("logger"),
            F.lit(None).cast("string").alias("message"),
        )
    )


def render_line(
    ts: Column | str,
    thread: Column | str,
    level: Column | str,
    logger: Column | str,
    message: Column | str,
    layout: str = "short",
) -> Column:
    """string: a record formatted as a log line; ``layout`` is 'short' or 'long'.

    The clock is ts's HH:mm:ss.SSS, milliseconds truncated.  A NULL level prints as
    five spaces and a NULL message as nothing; the long layout falls back to the
    short one when the logger is NULL.
    """
    if layout not in ("short", "long"):
        raise ValueError(f"layout must be 'short' or 'long', not {layout!r}")
    lvl = F.coalesce(_col(level), F.lit(""))
    padded = F.when(F.length(lvl) >= 5, lvl).otherwise(F.rpad(lvl, 5, " "))
    t = _col(ts)
    # Clock fields are read straight from the value, so no session time zone shifts them.
    millis = F.floor(F.date_part(F.lit("SECOND"), t) * 1000) % 1000
    clock = F.format_string("%02d:%02d:%02d.%03d", F.hour(t), F.minute(t), F.second(t), millis.cast("int"))
    head = F.concat(clock, F.lit(" ["), _col(thread), F.lit("] "), padded)
    msg = F.coalesce(_col(message), F.lit(""))
    short = F.concat(head, F.lit(" - "), msg)
    if layout == "short":
        return short
    return F.when(_col(logger).isNull(), short).otherwise(
        F.concat(head, F.lit(" "), _col(logger), F.lit(" - "), msg)
    )
