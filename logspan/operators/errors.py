"""What errors have in common: bursts against the usual, wording, and incidents across hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspan.functions.layout import parse_layout
from logspan.functions.text import ERROR_REGEX, hit_levels_of_line, shard_day
from logspan.functions.times import NANOS_PER_SECOND, parse_time_of_day
from logspan.operators.host_logs import log_micros, wall_clock
from logspan.operators.lines import derive


def error_burst_minutes(lines: DataFrame, factor: float = 3) -> DataFrame:
    """day, minute, n, usual: minutes with over ``factor`` times the error hits that are usual at that minute.

    ``usual`` is the median over all other log days, on which a minute without hits
    counts 0.  Log days are those that shard names hold.  Lines are reduced to one row per
    day and minute first; a minute then has at most one count per log day.
    """
    minute = F.floor(parse_time_of_day(F.substring_index("line", " ", 1)) / (60 * NANOS_PER_SECOND))
    hits = F.size(hit_levels_of_line("line", " ", ERROR_REGEX))
    rows = derive(lines, (), shard_day("shard").alias("day"), minute.alias("minute"), hits.alias("hits"))
    counts = rows.where("day is not null").groupBy("day", "minute").agg(F.sum("hits").alias("n"))
    days = counts.agg(F.count_distinct("day").alias("days"))
    found = counts.where("minute is not null and n > 0").withColumn("all", F.sort_array(F.collect_list("n").over(Window.partitionBy("minute"))))

    # The other days in rising order: first those without hits, then ``all`` less one entry equal to n.
    def other(place: str) -> F.Column:
        at = F.expr(f"{place} - (days - size(all))")
        own = F.array_position("all", F.col("n")) - 1
        return F.when(at < 0, 0).otherwise(F.get("all", (at + F.when(at >= own, 1).otherwise(0)).cast("int")))

    usual = (other("int((days - 2) / 2)") + other("int((days - 1) / 2)")) / 2
    compared = found.crossJoin(F.broadcast(days)).where("days > 1").withColumn("usual", usual.cast("double"))
    clock = F.format_string("%02d:%02d", F.floor(F.col("minute") / 60), F.col("minute") % 60)
    return compared.where(F.col("n") > factor * F.col("usual")).select("day", clock.alias("minute"), "n", "usual")


def error_signatures(lines: DataFrame) -> DataFrame:
    """signature, n, sources, first_day, last_day of messages written as ERROR that differ only in numbers.

    A signature is a message without white space at its end and with ``#`` for every run of digits.
    """
    layout = parse_layout("line")
    signature = F.regexp_replace(F.rtrim(layout["message"], F.lit(" \t\r")), "[0-9]+", "#")
    rows = derive(lines, ("source", "shard"), layout["level"].alias("level"), signature.alias("signature")).where("level = 'ERROR'")
    # One row per signature, source and day moves on, so counting sources needs no second pass over the lines.
    counts = rows.groupBy("signature", "source", shard_day("shard").alias("day")).agg(F.count("*").alias("n"))
    return counts.groupBy("signature").agg(
        F.sum("n").alias("n"), F.count_distinct("source").alias("sources"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def error_incidents(lines: DataFrame, seconds: int = 60) -> DataFrame:
    """started, ended, errors, sources, first_shard, first_line_no: runs of errors of all hosts at most ``seconds`` apart.

    Errors are lines written as ERROR, each counted once as it first arrived, at their log
    time.  They are first reduced to one row per ``seconds`` on the clock and source; errors
    in one such span are never apart, so only spans are put in order.
    """
    width = seconds * 1_000_000
    level = parse_layout("line")["level"]
    errors = derive(lines, ("source", "shard", "line_no", "received_at"), level.alias("level"), log_micros().alias("at"))
    once = errors.groupBy("shard", "line_no").agg(F.min(F.struct("received_at", "source", "level", "at")).alias("c"))
    once = once.where("c.level = 'ERROR' and c.at is not null").select("shard", "line_no", "c.source", "c.at")
    by_source = once.groupBy(F.floor(F.col("at") / width).alias("span"), "source").agg(
        F.min(F.struct("at", "shard", "line_no")).alias("first"), F.max("at").alias("last"), F.count("*").alias("errors")
    )
    spans = by_source.groupBy("span").agg(F.min("first.at").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(F.lit(0)).orderBy("span")  # as many rows as the logs are long, however many hosts write them
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > width, F.lit(True)).cast("int")
    runs = spans.withColumn("begins", begins).select("span", F.sum("begins").over(in_order).alias("run"))
    found = by_source.join(runs, "span").groupBy("run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("errors").alias("errors"), F.count_distinct("source").alias("sources")
    )
    found = found.select(F.col("first.at").alias("at"), "last", "errors", "sources", "first.shard", "first.line_no")
    return found.select(
        wall_clock("at").alias("started"),
        wall_clock("last").alias("ended"),
        "errors",
        "sources",
        F.col("shard").alias("first_shard"),
        F.col("line_no").alias("first_line_no"),
    )
