"""Exact duplicates by merging sorted runs of digests in rounds.

Every task turns its documents into a run: their SHA-256 digests in order, each
once, with the identifier that stays and the number of copies.  Runs then meet in
rounds, as on a binomial tree: in each round, the runs whose task numbers differ
only in the next few bits swap parts, each keeping the digests of one part of the
range, and merge them.  After the last round every digest is in one run, and each
run covers an equal part of the digest range.

Copies collapse in the first run and at every merge, so a text with a third of all
documents costs one entry per task.  No run holds more than its share of the
corpus, and texts are never moved.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.llm.storage import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOCS_PER_RUN = 1 << 16
BITS_PER_ROUND = 4
_RUN = "part long, slot long, digests binary, ids binary, counts binary"
_GROUP = "digest binary, keep_id long, group_size long"


def merge_runs(
    digests: np.ndarray, ids: np.ndarray, counts: np.ndarray, largest: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One run out of many: each digest once, with the identifier that stays and the sum of copies.

    ``digests`` has four unsigned 64-bit columns; digests are equal only if all
    256 bits are.
    """
    if not len(digests):
        return digests, ids, counts
    order = np.lexsort(digests.T[::-1])
    digests = digests[order]
    first = np.flatnonzero(np.append(True, (digests[1:] != digests[:-1]).any(1)))
    best = np.maximum if largest else np.minimum
    return digests[first], best.reduceat(ids[order], first), np.add.reduceat(counts[order], first)


def _parts(part: int, slot: int, done: int, bits: int, run: tuple[np.ndarray, ...]) -> Iterator[tuple]:
    """The run cut by the next ``bits`` bits of the digest, each piece addressed to the task that merges it."""
    top = (run[0][:, 0] << np.uint64(done)) >> np.uint64(64 - bits) if bits else np.zeros(len(run[0]), np.uint64)
    cuts = np.searchsorted(top, np.arange((1 << bits) + 1, dtype=np.uint64))
    for piece in range(1 << bits):
        a, b = cuts[piece], cuts[piece + 1]
        if a < b:
            yield (part << bits | piece, slot >> bits, *(x[a:b].tobytes() for x in run))


def _table(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    columns = zip(*rows, strict=True) if rows else [()] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in _RUN.split(", ")])


def duplicate_groups(keyed: DataFrame, keep: str = "smallest") -> DataFrame:
    """Digests that more than one row of ``keyed (id long, digest binary)`` has: digest, keep_id, group_size.

    ``keep`` says whether the smallest or the largest identifier stays.  A NULL
    identifier never stays while another one is there.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    largest = keep == "largest"
    bounds = np.iinfo(np.int64)
    missing = bounds.min if largest else bounds.max
    slots = max(0, (keyed.count() // DOCS_PER_RUN).bit_length())
    rounds = [min(BITS_PER_ROUND, slots - done) for done in range(0, slots, BITS_PER_ROUND)]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = TaskContext.get().partitionId() % (1 << slots)
        for batch in batches:
            ids = batch.column(0).fill_null(missing).to_numpy(zero_copy_only=False)
            digests = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u8").astype(np.uint64).reshape(-1, 4)
            run = merge_runs(digests, ids, np.ones(len(ids), np.int64), largest)
            yield from _table(list(_parts(0, slot, 0, rounds[0] if rounds else 0, run))).to_batches()

    def merged(table: pa.Table) -> tuple[np.ndarray, ...]:
        digests, ids, counts = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("digests", np.uint64), ("ids", np.int64), ("counts", np.int64)))
        return merge_runs(digests.reshape(-1, 4), ids, counts, largest)

    def exchange(done: int, bits: int):
        return lambda key, table: _table(list(_parts(key[0].as_py(), key[1].as_py(), done, bits, merged(table))))

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        digests, ids, counts = merged(table)
        often = counts > 1
        raw = digests[often].astype(">u8").tobytes()
        return pa.table(
            {
                "digest": pa.array([raw[i : i + 32] for i in range(0, len(raw), 32)], pa.binary()),
                "keep_id": pa.array(ids[often], pa.int64(), mask=ids[often] == missing),
                "group_size": pa.array(counts[often], pa.int64()),
            }
        )

    level = keyed.select("id", "digest").mapInArrow(runs, _RUN)
    for i in range(1, len(rounds)):
        level = level.groupBy("part", "slot").applyInArrow(exchange(sum(rounds[:i]), rounds[i]), _RUN)
    return level.groupBy("part", "slot").applyInArrow(finish, _GROUP)


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, the document that stays of all those with the same text.

    Returns ``id_col``, keep_id, group_size, kept and text_sha256 (lowercase hex),
    one row per input row.  Texts are compared as they are; NULL counts as empty
    text.  Rows that repeat the identifier that stays are all marked kept; if all
    identifiers of a group are NULL, so is keep_id and its rows are kept.  Other
    columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = materialise(docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")), "digests")
    groups = duplicate_groups(keyed, keep)
    return keyed.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
