"""Removing passages that an earlier document already has, by suffix arrays.

Every 50-byte string is judged: if it also starts in a document with a smaller
identifier, the bytes it covers go.

1. **Anchors.** In every 50-byte string, the 16-byte string with the smallest hash
   is its anchor.  Equal strings have equal anchors, and only about one position in
   18 is an anchor.  Every 50-byte string also holds the 33 bytes from its anchor on, or
   the 33 bytes that end with it.  Hashes of these, packed to some 3 bytes each, are
   compared across documents, which finds where texts may repeat each other.
2. **Shards.** The surroundings of anchors whose 33 bytes several documents have are dealt
   to shards by anchor, so all copies of a string meet in one shard.
3. **Suffix arrays.** Each shard sorts the suffixes of its surroundings by prefix
   doubling, refining only groups that are still tied (Larsson and Sadakane).  The
   ranks of each round also tell how long neighbours' common prefix is, which
   replaces Kasai's byte-by-byte scan.  Each run of suffixes that agree on 50 bytes
   is one repeated string; all but its smallest document lose it.  Surroundings that
   many documents have in full are sorted once.
4. **Merging.** Shards need no merging, as all copies of a string share one.  The
   spans that a document loses are sorted, and one sweep joins them to maximal runs.

Documents with equal texts are judged once, as the smallest of them.

What documents share reaches the tasks as a bitmap, which grows with the texts up to
128 MB.  From about 50 GB of texts on it fills up and lets surroundings through that
nothing repeats.  That moves more bytes, up to four times those of the texts, but changes
no result.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.llm.bitmaps import id_bitmap, may_be_id, where_ids
from logspan.llm.storage import materialise
from logspan.llm.text_blocks import mix, text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 50
ANCHOR = 16
REACH = LENGTH - ANCHOR  # how far before a string's end its anchor may start
SIDE = REACH // 2  # bytes that a string has at least on one side of its anchor
BYTES_PER_SHARD = 1 << 19
KEY_BITS = 40
KEYS_PER_BUCKET = 1 << 21
KEYS_SENT = 1 << 19  # that a task holds before it sends them on
MOST_BITS = 30  # of the bitmap's length, as a power of two
BLOCK_BYTES = 1 << 16  # what is made of a block stays in a core's cache
SENT_BYTES = 1 << 22  # surroundings that a task holds before it sends them on


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number each, in the order of the bytes."""
    data = np.ascontiguousarray(data)
    return np.ndarray(max(0, len(data) - 7), ">u8", data, strides=(1,)).astype(np.uint64)


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with one anchor: first and last start, place of the anchor, and its hash.

    Strings that would cross the end of a document are left out.
    """
    n = len(data) - LENGTH + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    eight = eight_bytes(data)
    hashes = mix(mix(eight[:-8]) + eight[8:])
    # The hash's low bits give way to the offset, so the smallest value names its place and ties go to the left.
    width = REACH + 1
    offset = np.arange(len(hashes), dtype=np.uint64)
    low = np.uint64((1 << 31) - 1)
    value = (hashes & ~low) | (offset & low)
    span = 1
    while span * 2 <= width:
        value = np.minimum(value[: len(value) - span], value[span:])
        span *= 2
    value = np.minimum(value[:n], value[width - span : width - span + n])
    place = (value & low).astype(np.int64)
    first = np.arange(n)
    whole = np.ones(n + 1, bool)
    for end in starts[1:-1]:
        whole[max(0, end - LENGTH + 1) : end] = False
    whole[n] = False
    change = np.flatnonzero(np.append(True, place[1:] != place[:-1]) | np.append(True, whole[1:n] != whole[: n - 1]))
    last = np.append(change[1:], n) - 1
    kept = whole[change]
    change, last = change[kept], last[kept]
    return first[change], last, place[change], hashes[place[change]]


def side_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every anchor: the hash of the 33 bytes from it on and whether a string holds them, and the same for those that end with it."""
    eight = eight_bytes(data)

    def hashes(at: np.ndarray, start: int) -> np.ndarray:
        out = np.full(len(at), start, np.uint64)
        for step in (0, 8, 16, 24, ANCHOR + SIDE - 8):
            out = mix(out + eight[at + step])
        return out

    after, before = last >= place - SIDE, first <= place - SIDE
    found = []
    for there, at, start in ((after, place, 1), (before, place - SIDE, 2)):
        out = np.zeros(len(place), np.uint64)
        out[there] = hashes(at[there], start)
        found += [out, there]
    return tuple(found)


def pack_keys(keys: np.ndarray) -> bytes:
    """Rising keys of 40 bits as differences, byte by byte, which leaves mostly zeros in the upper ones."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return steps[:, : KEY_BITS // 8].T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint8).reshape(KEY_BITS // 8, -1)
    steps = np.zeros((parts.shape[1], 8), np.uint8)
    steps[:, : KEY_BITS // 8] = parts.T
    return np.cumsum(steps.view("<u8").ravel().astype(np.uint64), dtype=np.uint64)


def _shared_sides(docs: DataFrame, n_bytes: int) -> np.ndarray:
    """A bitmap over the leading bits of side hashes, with those set that several rows of ``docs (text)`` have."""
    expected = max(1, n_bytes // 9)
    buckets = (expected // KEYS_PER_BUCKET).bit_length()
    bits = max(buckets + 3, min(MOST_BITS, expected.bit_length() + 2))

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, size = [], 0
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                first, last, place, _ = anchors(block.data, block.starts)
                row = (block.first + np.searchsorted(block.starts, first, "right") - 1).astype(np.uint64)
                after, has_after, before, has_before = side_hashes(block.data, first, last, place)
                for hashes, there in ((after, has_after), (before, has_before)):
                    seen.append(hashes[there] >> np.uint64(64 - KEY_BITS) << np.uint64(64 - KEY_BITS) | row[there])
                    size += len(seen[-1])
                if size > KEYS_SENT:
                    yield bucketed(np.concatenate(seen))
                    seen, size = [], 0
            if size:
                yield bucketed(np.concatenate(seen))

    def bucketed(seen: np.ndarray) -> pa.RecordBatch:
        """Keys of several rows of texts, each once, and those that more than one of the rows has."""
        keys = np.unique(seen) >> np.uint64(64 - KEY_BITS)
        new = np.flatnonzero(np.diff(keys, prepend=np.uint64(1 << KEY_BITS)))
        often = np.diff(np.append(new, len(keys))) > 1
        keys = keys[new]
        bounds = np.searchsorted(keys, np.arange((1 << buckets) + 1, dtype=np.uint64) << np.uint64(KEY_BITS - buckets))
        rows = [(i, pack_keys(keys[a:b]), pack_keys(keys[a:b][often[a:b]])) for i, (a, b) in enumerate(pairwise(bounds.tolist())) if a < b]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary()), strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "keys", "often"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        keys, often = (np.concatenate([unpack_keys(x) for x in table[c].to_pylist()]) for c in ("keys", "often"))
        keys.sort()
        shared = np.concatenate((often, keys[1:][keys[1:] == keys[:-1]]))
        flags = np.zeros(1 << (bits - buckets), bool)
        flags[(shared >> np.uint64(KEY_BITS - bits)).astype(np.int64) & (len(flags) - 1)] = True
        return pa.table({"bucket": [key[0].as_py()], "bits": [np.packbits(flags, bitorder="little").tobytes()]})

    found = docs.select("text").mapInArrow(marks, "bucket long, keys binary, often binary")
    out = np.zeros((1 << buckets, 1 << (bits - buckets - 3)), np.uint8)
    for part in found.groupBy("bucket").applyInArrow(compare, "bucket long, bits binary").toLocalIterator():
        out[part["bucket"]] = np.frombuffer(part["bits"], np.uint8)
    return out.ravel()


def _is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(65 - (8 * len(bits)).bit_length())).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def suffix_ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order by the first 32 bytes, and every suffix's rank in it; ties share a rank.

    Starts from eight-byte keys and doubles; each round sorts only suffixes that
    still share their rank.
    """
    key = eight_bytes(np.append(data, np.zeros(7, np.uint8)))
    order = np.argsort(key)
    new = np.append(True, key[order[1:]] != key[order[:-1]])
    rank = np.empty(len(data), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    for depth in (8, 16):
        half = rank.copy()
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        suffixes = order[tied]
        after = np.where(suffixes + depth < len(data), half[np.minimum(suffixes + depth, len(data) - 1)] + 1, 0)
        pair = half[suffixes] << 32 | after  # a shard holds less than 2 GB, so ranks have 31 bits
        again = np.argsort(pair)
        order[tied], pair = suffixes[again], pair[again]
        new[tied] = np.append(True, pair[1:] != pair[:-1])
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    return order, rank


def first_owners(data: np.ndarray, firsts: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The smallest owner of every judged string: the ``counts[i]`` strings from ``firsts[i]`` on, for each i."""
    _, rank = suffix_ranks(data)
    of = np.repeat(np.arange(len(firsts)), counts)
    judged = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[of]
    # Two suffixes agree on 50 bytes if they agree on 32 bytes here and on 32 bytes 18 further on.
    pair = rank[judged] << 32 | rank[judged + LENGTH - 32]
    by = np.argsort(pair)
    pair = pair[by]
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    lowest = np.empty(len(of), np.int64)
    lowest[by] = np.repeat(np.minimum.reduceat(owners[of[by]], first), np.diff(np.append(first, len(by))))
    return lowest


def _lost_spans(docs: DataFrame, n_bytes: int) -> DataFrame:
    """For ``docs (id, text, version)`` of ``n_bytes`` in all: ranges of starts of strings that a smaller document has.

    A start has the text's version in its upper 32 bits, which keeps texts of one identifier apart.
    """
    bits = _shared_sides(docs, n_bytes)
    shards = max(1, n_bytes // BYTES_PER_SHARD)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            owners, starts, anchor_hashes, pieces, size = [], [], [], [], 0
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                first, last, place, hashes = anchors(block.data, block.starts)
                hashes = mix(hashes)
                after, has_after, before, has_before = side_hashes(block.data, first, last, place)
                after, before = has_after & _is_set(bits, after), has_before & _is_set(bits, before)
                first = np.where(before, first, np.maximum(first, place - SIDE))
                last = np.where(after, last, np.minimum(last, place - SIDE))
                shared = after | before
                first, last = first[shared], last[shared]
                document = np.searchsorted(block.starts, first, "right") - 1
                raw = block.data.tobytes()
                owners.append(ids[block.first + document])
                starts.append(versions[block.first + document] << 32 | first - block.starts[document])
                anchor_hashes.append(hashes[shared])
                pieces += [raw[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                size += int((last - first).sum()) + LENGTH * len(first)
                if size > SENT_BYTES:
                    yield addressed(owners, starts, anchor_hashes, pieces)
                    owners, starts, anchor_hashes, pieces, size = [], [], [], [], 0
            if pieces:
                yield addressed(owners, starts, anchor_hashes, pieces)

    def addressed(owners: list, starts: list, anchor_hashes: list, pieces: list[bytes]) -> pa.RecordBatch:
        """Surroundings with their shard; what several documents have is sent once, with all its places."""
        kinds = pa.array(pieces, pa.binary()).dictionary_encode()
        kind = kinds.indices.to_numpy()
        order = np.argsort(kind, kind="stable")
        new = np.flatnonzero(np.diff(kind[order], prepend=-1))
        bounds = pa.array(np.append(new, len(kind)).astype(np.int32))
        shard = (np.concatenate(anchor_hashes)[order[new]] >> np.uint64(32)) % np.uint64(shards)
        places = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x)[order])) for x in (owners, starts)]
        return pa.RecordBatch.from_arrays([pa.array(shard.astype(np.int64)), *places, kinds.dictionary], names=["shard", "ids", "starts", "bytes"])

    def judge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, starts = table["ids"].combine_chunks(), table["starts"].combine_chunks()
        owners, at = ids.flatten().to_numpy(), starts.flatten().to_numpy()
        pieces = table["bytes"].combine_chunks().dictionary_encode()  # equal surroundings are sorted once
        kind = np.repeat(pieces.indices.to_numpy(), ids.value_lengths().to_numpy())
        distinct = pieces.dictionary.to_pylist()
        lowest = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(lowest, kind, owners)
        sizes = np.array([len(p) for p in distinct])
        counts = sizes - LENGTH + 1
        found = first_owners(np.frombuffer(b"".join(distinct), np.uint8), np.cumsum(sizes) - sizes, counts, lowest)
        which = np.repeat(np.arange(len(kind)), counts[kind])
        step = np.arange(len(which)) - np.repeat(np.cumsum(counts[kind]) - counts[kind], counts[kind])
        lost = found[(np.cumsum(counts) - counts)[kind[which]] + step] < owners[which]
        which, start = which[lost], (at[which] + step)[lost]
        order = np.lexsort((start, owners[which]))
        owner, start = owners[which][order], start[order]
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1))) if len(owner) else start
        return pa.table({"id": owner[new], "first": start[new], "last": start[np.append(new[1:], len(owner)) - 1] if len(owner) else start})

    rows = docs.select("id", "text", "version").mapInArrow(surroundings, "shard long, ids array<long>, starts array<long>, bytes binary")
    return rows.groupBy("shard").applyInArrow(judge, "id long, first long, last long")


def remaining(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text less all bytes of strings that start in one of ``spans``, and how many runs were cut."""
    out, end, runs = [], 0, 0
    for first, last in sorted(spans):
        if first > end or not runs:
            out.append(text[end:first])
            runs += 1
        end = max(end, last + LENGTH)
    return b"".join([*out, text[end:]]), runs


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_kept: bool = True) -> DataFrame:
    """``id_col``, n_bytes, n_removed, n_spans, kept_sha256 and, if ``with_kept``, the kept bytes for every row of ``docs``.

    Texts are UTF-8 bytes, NULL is empty, and no string crosses from one document
    to the next.  Rows with a NULL identifier are returned whole and take no part.
    Rows that repeat an identifier are each judged by the smaller identifiers, never
    by each other.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text").bitwiseAND(F.lit((1 << 31) - 1)))
    digests = materialise(docs.select("id", "version", F.octet_length("text").alias("n"), F.sha2("text", 256).alias("digest")), "text-digests")
    lowest = digests.where("id is not null").groupBy("digest").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    copies = materialise(digests.join(lowest.where("low < high"), "digest").where(f"id > low and n >= {LENGTH}").select("id", "version").distinct(), "text-copies")
    first_seen = docs.where("id is not null").join(copies, ["id", "version"], "left_anti")
    n_bytes = digests.agg(F.sum("n")).first()[0] or 0
    spans = materialise(_lost_spans(first_seen, n_bytes), "repeated-spans")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.lit(-1).cast("long").alias("last")))
    offsets = F.struct(*[F.col(c).bitwiseAND(F.lit((1 << 32) - 1)).alias(c) for c in ("first", "last")])
    lost = spans.groupBy("id", F.shiftright("first", 32).alias("version")).agg(F.collect_list(offsets).alias("spans"))
    lost = lost.union(copies.select("id", "version", whole))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                rows = []
                for text, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                    raw = text.encode()
                    found = [(s["first"], s["last"] if s["last"] >= 0 else len(raw) - LENGTH) for s in found or []]
                    kept, runs = remaining(raw, found)
                    rows.append((len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), *([kept] if with_kept else [])))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)

    bits = id_bitmap(lost)

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that lose nothing are described where they are read."""
        for batch in batches:
            whole = batch.filter(pa.array(~may_be_id(bits, batch.column(0).fill_null(0).to_pandas())))
            yield from cut([pa.RecordBatch.from_arrays([*whole.columns, pa.nulls(len(whole))], names=["id", "text", "spans"])])

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_kept else "")
    names = [field.split()[0] for field in schema.split(", ")]
    touched = where_ids(docs, bits).join(lost, ["id", "version"], "left").select("id", "text", "spans")
    return touched.mapInArrow(cut, schema).union(docs.select("id", "text").mapInArrow(pass_on, schema)).withColumnRenamed("id", id_col)
