"""Packing documents into training sequences: best fit, with documents that must not meet.

A sequence never holds two documents of one source or of one duplicate cluster.
Documents are placed longest first.  Open sequences are kept in order of the room
they have left, each with a bitmap of the sources and clusters it holds; the search
starts at the tightest one with enough room and moves on to the next roomier one
until it finds one without a conflict.

Documents are dealt at random to groups of about ``GROUP_ROWS`` that are packed on
their own, so the work spreads over tasks and no task grows with the corpus.  Only
lengths and keys are moved, not texts.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_ROWS = 8192


def best_fit(lengths: Sequence[int], conflicts: Sequence[int], capacity: int) -> list[int]:
    """The bin of every item, placed in the given order; items whose ``conflicts`` bitmaps meet never share a bin."""
    room: list[tuple[int, int]] = []
    held: list[int] = []
    out = []
    for length, mask in zip(lengths, conflicts, strict=True):
        at = bisect_left(room, (length, -1))
        while at < len(room) and held[room[at][1]] & mask:
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append(0)
        held[chosen] |= mask
        insort(room, (left - length, chosen))
        out.append(chosen)
    return out


def _bits(keys: pd.Series, offset: int) -> tuple[list[int], int]:
    """A bit for every key that occurs more than once, from ``offset`` on; 0 for unique and NULL keys."""
    codes, _ = pd.factorize(keys.where(keys.duplicated(keep=False)))
    return [1 << (offset + int(c)) if c >= 0 else 0 for c in codes], offset + int(codes.max(initial=-1)) + 1


def pack_documents(docs: DataFrame, capacity: int, length: Column, source: Column, cluster: Column, id_col: str = "doc_id") -> DataFrame:
    """Where every document goes: ``id_col``, sequence_id, position, start, length and used.

    A document longer than ``capacity`` is cut into pieces of that length and a
    rest, one row each; ``start`` is where the piece begins in the document and
    ``used`` how much of its sequence is filled.  Lengths are in whatever unit the
    ``length`` column has; NULL and empty documents have length 0 and still get a
    place.  A NULL source or cluster conflicts with nothing.  Rows that repeat an
    identifier are placed each.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(length, F.lit(0)).cast("long").alias("length"),
        source.cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
    )
    groups = max(1, -(-docs.count() // GROUP_ROWS))

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["id", "length", "cluster", "source"], ignore_index=True)
        sources, used_bits = _bits(frame["source"], 0)
        clusters, _ = _bits(frame["cluster"], used_bits)
        pieces = np.maximum(1, -(-frame["length"].to_numpy() // capacity))
        row = np.repeat(np.arange(len(frame)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        size = np.minimum(frame["length"].to_numpy()[row] - start, capacity)
        order = np.argsort(-size, kind="stable")
        masks = [sources[r] | clusters[r] for r in row[order]]
        bins = np.array(best_fit(size[order].tolist(), masks, capacity), np.int64)
        out = pd.DataFrame({"id": frame["id"].to_numpy()[row[order]], "bin": bins, "start": start[order], "length": size[order]})
        out["sequence_id"] = bins * groups + key[0]
        out["position"] = out.groupby("bin").cumcount()
        out["used"] = out.groupby("bin")["length"].transform("sum")
        return out[["id", "sequence_id", "position", "start", "length", "used"]]

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, sequence_id long, position long, start long, length long, used long"
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("id", "cluster", "length"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(pack, schema).withColumnRenamed("id", id_col)
