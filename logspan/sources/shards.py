"""Writing log lines as text shards rolled per calendar day and by size.

Within a day, lines are taken in (ts, tie) order and a line starts a new file when
the current file already holds ``max_bytes`` bytes or more (UTF-8 bytes of its
lines plus one newline each).  That rule depends on where the previous file
ended, so it looks sequential; it is computed in parallel in three steps over
range partitions of the ordered lines (a hot day spreads over many partitions):

1. Every partition lists how its first day's slice may go on, depending on the
   bytes already held by the open file when the slice begins.  Only the position
   of the slice's first new file depends on that carry; from each possible first
   position the rest is fixed.  Only positions that can start a file are tried: each
   file is over ``max_bytes`` by less than the day's longest line, so the k-th one starts
   within k such lines of ``k * max_bytes``.  Neighbouring positions with the same outcome
   (files started, bytes held at the end) are one row.  Later days inside the partition
   start fresh.
2. One task streams over these rows in partition order and picks the one that
   applies, which gives each partition its carry and first file number.  The driver
   sees only these, and the bytes and longest line of every day in a partition.
3. Every partition numbers its lines from that carry.

Steps 1 and 3 jump from file start to file start by binary search on cumulated
bytes.  The ordered lines are checkpointed once, so both see the same partitions.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The numbering steps run in Python workers.  Shipping this module's functions by
# value lets executors run them without logspan being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_DATE = -(2**31)
_OUTCOMES = (
    "part int, first_date int, last_date int, first_total long, last_files long, last_held long, "
    "start long, files long, held long"
)


class OpenFile(NamedTuple):
    """The file that takes the next line: its day in days since 1970, its number, and the bytes it holds."""

    date: int
    shard_no: int
    held: int


def _outcomes(sizes: np.ndarray, max_bytes: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """If the lines ``at`` start a slice's first new file: their offset, the files started from there on, and the bytes held at the end.

    Of neighbouring lines with the same outcome only the last is given.
    """
    starts = np.cumsum(sizes) - sizes
    first = starts[at]
    files, held = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    going, at = np.arange(len(at)), at.copy()
    while len(going):
        files[going] += 1
        following = np.searchsorted(starts, starts[at[going]] + max_bytes)
        ended = following == len(sizes)
        held[going[ended]] = sizes.sum() - starts[at[going[ended]]]
        going = going[~ended]
        at[going] = following[~ended]
    last = np.flatnonzero(np.append((files[1:] != files[:-1]) | (held[1:] != held[:-1]), True))
    return first[last], files[last], held[last]


def _may_start(sizes: np.ndarray, max_bytes: int, before: int, longest: int) -> np.ndarray:
    """The lines that can start a slice's first new file, ``before`` bytes into a day whose longest line is ``longest``."""
    starts = np.cumsum(sizes) - sizes
    starts = starts[: np.count_nonzero(starts <= max_bytes) + 1] + before
    possible = (starts == 0) | (starts < starts // max_bytes * (max_bytes + longest))
    possible[-1] = True  # so that every slice has an outcome; one that is never reached does no harm
    return np.flatnonzero(possible)


def _list_outcomes(max_bytes: int, places: dict[int, tuple[int, int]]):
    """``places`` gives the bytes of its first day before each partition, and the day's longest line."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        part = TaskContext.get().partitionId()
        dates, sizes = (np.concatenate([f[c].to_numpy(np.int64) for f in frames]) for c in ("_date", "_bytes"))
        first = sizes[dates == dates[0]]
        start, files, held = _outcomes(first, max_bytes, _may_start(first, max_bytes, *places[part]))
        _, last_files, last_held = _outcomes(sizes[dates == dates[-1]], max_bytes, np.zeros(1, np.int64))
        yield pd.DataFrame(
            {
                "part": part,
                "first_date": dates[0],
                "last_date": dates[-1],
                "first_total": first.sum(),
                "last_files": last_files[0],
                "last_held": last_held[0],
                "start": start,
                "files": files,
                "held": held,
            }
        )

    return run


def _places(ordered: DataFrame, max_bytes: int, open_file: OpenFile | None) -> dict[int, tuple[int, int]]:
    """For every partition: the bytes of its first day before it, counted from the start of ``open_file``, and the day's longest line."""
    slices = ordered.groupBy(F.spark_partition_id().alias("part"), "_date").agg(F.sum("_bytes").alias("bytes"), F.max("_bytes").alias("longest"))
    before, longest, first = Counter(), Counter(), {}
    if open_file:
        before[open_file.date] = open_file.held
        longest[open_file.date] = open_file.held - max_bytes + 1  # if it is full, by less than its last line
    for part, date, size, widest in sorted(map(tuple, slices.collect())):
        first.setdefault(part, (date, before[date]))
        before[date] += size
        longest[date] = max(longest[date], widest)
    return {part: (offset, longest[date]) for part, (date, offset) in first.items()}


def _chain(max_bytes: int, open_file: OpenFile | None):
    """Goes over all outcomes in order of partition and start; yields each partition's open file."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        date, number, held = open_file or (None, -1, max_bytes)
        before, chosen = None, None  # the partition being read, and its outcome once that is known
        for frame in batches:
            carries = []
            for part, rows in frame.groupby("part"):
                head = next(rows.itertuples())
                if before is None or part != before.part:
                    if before is not None:
                        date, number, held = _after(before, chosen, number, held)
                    if head.first_date != date:
                        date, number, held = head.first_date, -1, max_bytes  # a fresh day: its first line opens file 0
                    carries.append((part, number, held))
                    before, chosen = head, None
                if chosen is None:
                    at = int(np.searchsorted(rows["start"].to_numpy(), max_bytes - held))
                    if at < len(rows):
                        chosen = (int(rows["files"].iloc[at]), int(rows["held"].iloc[at]))
            yield pd.DataFrame(carries, columns=["part", "shard_no", "held"])

    return run


def _after(part: tuple, chosen: tuple[int, int] | None, number: int, held: int) -> OpenFile:
    """The open file at the end of a partition; without a chosen outcome the open file takes the whole first slice."""
    if part.last_date != part.first_date:
        return OpenFile(part.last_date, part.last_files - 1, part.last_held)
    if chosen is None:
        return OpenFile(part.first_date, number, held + part.first_total)
    return OpenFile(part.first_date, number + chosen[0], chosen[1])


def _number(max_bytes: int, carry: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held = carry.get(TaskContext.get().partitionId(), (-1, max_bytes))
        date = None
        for frame in batches:
            dates, sizes = (frame[c].to_numpy(np.int64) for c in ("_date", "_bytes"))
            numbers = np.empty(len(frame), np.int32)
            for a, b in pairwise(np.unique([0, *(np.flatnonzero(np.diff(dates)) + 1), len(frame)])):
                if date is not None and dates[a] != date:
                    number, held = -1, max_bytes
                date = dates[a]
                starts = np.cumsum(sizes[a:b]) - sizes[a:b]
                at, opened = 0, -held  # the open file began ``held`` bytes before this slice
                while (following := int(np.searchsorted(starts, opened + max_bytes))) < b - a:
                    numbers[a + at : a + following] = number
                    at, opened, number = following, int(starts[following]), number + 1
                numbers[a + at : b] = number
                held = int(sizes[a:b].sum()) - opened
            yield frame.drop(columns=["_date", "_bytes"]).assign(shard_no=numbers)

    return run


def assign_shards(
    lines: DataFrame, day_col: str, order_cols: list[str], max_bytes: int = 100_000, open_file: OpenFile | None = None
) -> DataFrame:
    """Adds shard_no (0, 1, 2 per day) to rows with a ``line``; see the module docstring for the rule.

    The input must have a ``line`` column, ``day_col`` and the ``order_cols`` that
    fix the order within a day.  ``open_file`` is the file an earlier part of the
    same log left open, which lines of its day go on filling.  The session's
    checkpoint folder keeps the ordered lines between the steps.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    spark = lines.sparkSession
    sized = lines.withColumns(
        {
            "_date": F.coalesce(F.unix_date(day_col), F.lit(NO_DATE)),
            "_bytes": F.coalesce(F.octet_length("line") + 1, F.lit(1)).cast("long"),
        }
    )
    parts = max(spark.sparkContext.defaultParallelism, sized.rdd.getNumPartitions())
    ordered = sized.repartitionByRange(parts, day_col, *order_cols).sortWithinPartitions(day_col, *order_cols)
    ordered = ordered.checkpoint(eager=True)
    outcomes = ordered.select("_date", "_bytes").mapInPandas(_list_outcomes(max_bytes, _places(ordered, max_bytes, open_file)), _OUTCOMES)
    in_order = outcomes.repartition(1).sortWithinPartitions("part", "start")
    carries = in_order.mapInPandas(_chain(max_bytes, open_file), "part int, shard_no long, held long").collect()
    schema = T.StructType([*lines.schema.fields, T.StructField("shard_no", T.IntegerType())])
    return ordered.mapInPandas(_number(max_bytes, {c["part"]: (c["shard_no"], c["held"]) for c in carries}), schema)


def write_shards(assigned: DataFrame, folder: str, day_col: str, order_cols: list[str], batch_id: int | None = None) -> None:
    """Write one text file per (day, shard_no): folder/day=YYYY-MM-DD/shard_no=N/part-*.txt, lines in order.

    The folder must be new.  With ``batch_id``, the lines are added to a folder of
    earlier batches instead: each batch has its own sub-folder ``batch=ID`` in the
    shards it fills, and writing a batch again replaces only what it wrote before.
    """
    if batch_id is not None:
        (
            assigned.withColumn("batch", F.lit(batch_id))
            .repartition(day_col, "shard_no")
            .sortWithinPartitions(day_col, "shard_no", *order_cols)
            .select(day_col, "shard_no", "batch", "line")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_col, "shard_no", "batch")
            .option("lineSep", "\n")
            .text(folder)
        )
        return
    (
        assigned.repartition(day_col, "shard_no")
        .sortWithinPartitions(day_col, "shard_no", *order_cols)
        .select(day_col, "shard_no", "line")
        .write.mode("errorifexists")
        .partitionBy(day_col, "shard_no")
        .option("lineSep", "\n")
        .text(folder)
    )


def shard_summary(assigned: DataFrame, day_col: str, ts_col: str) -> DataFrame:
    """day, shard_no, records, bytes, first_ts, last_ts for every file."""
    return assigned.groupBy(day_col, "shard_no").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"),
        F.min(ts_col).alias("first_ts"),
        F.max(ts_col).alias("last_ts"),
    )
