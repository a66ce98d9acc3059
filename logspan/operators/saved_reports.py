"""Comparing saved interval reports with earlier ones of the same settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def saved_counts(rows: DataFrame) -> DataFrame:
    """report_id, interval_label, level, n: the counts in saved rows ``label - LEVEL,n,payloads``.

    Rows saved twice count once, and rows of one label and level add up.  Rows without
    such a key, or whose count is not a 32-bit integer, are left out.
    """
    fields = F.split(rows["line"], ",", 3)
    number = F.when(fields[1].rlike(r"^-?[0-9]+\z"), fields[1].try_cast("int"))
    key = r"(?s)^(.*) - (.*)\z"
    read = rows.dropDuplicates(["report_id", "row_no"]).select(
        "report_id", fields[0].alias("key"), F.when(F.size(fields) > 1, number).alias("n")
    )
    read = read.where(F.col("n").isNotNull() & F.col("key").rlike(key))
    label, level = (F.regexp_extract("key", key, i).alias(name) for i, name in ((1, "interval_label"), (2, "level")))
    return read.groupBy("report_id", label, level).agg(F.sum("n").alias("n"))


def report_diff(reports: DataFrame, rows: DataFrame) -> DataFrame:
    """Per report and interval label and level: hits in the report before of the same name, in this one, and the change.

    Every count is handed to its own report and to the next one, which then adds both up;
    so a key that only one of the two has needs no outer join.
    """
    order = Window.partitionBy("report_name").orderBy("written_at", "report_id")
    chain = reports.select(
        "report_name", "report_id", F.lag("report_id").over(order).alias("previous_id"), F.lead("report_id").over(order).alias("next_id")
    )
    none = F.lit(0).cast("long")
    own = F.struct("report_id", "previous_id", none.alias("n_before"), F.col("n").alias("n_after"))
    following = F.struct(F.col("next_id").alias("report_id"), F.col("report_id").alias("previous_id"), F.col("n").alias("n_before"), none.alias("n_after"))
    counts = saved_counts(rows).join(chain, "report_id")
    sides = counts.select("report_name", "interval_label", "level", F.inline(F.array(own, following)))
    paired = sides.where("report_id is not null and previous_id is not null")
    summed = paired.groupBy("report_name", "report_id", "previous_id", "interval_label", "level").agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    )
    return summed.withColumn("change", F.col("n_after") - F.col("n_before"))
