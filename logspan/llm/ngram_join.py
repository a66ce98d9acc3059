"""Near duplicates: which documents share most of their word n-grams, and the groups these links form.

Think of a matrix with a row per document and a column per n-gram, holding 1 where
the document has the n-gram.  Its product with its own transpose holds the overlap
of every two documents.  Nearly all entries are far too small to matter, so the
product is made in blocks, and only for entries that can reach the bound:

1. **Copies.** Documents with the same set of n-grams count as one from here on.
2. **Candidates.** Two sets of sizes a and b that are similar enough differ in at
   most ``k = (1 - s) / (1 + s) * (a + b)`` n-grams.  Dealt at random to ``k + 1``
   segments, those leave over a third of the segments untouched, so similar sets
   agree on whole segments.  The hashes of 48 segments are a document's keys; with
   a bound of 80 %, a pair just at it shares none with a chance of at most about 1 in
   10^7.  Documents that share only a passage hardly ever agree on a segment.
   Documents joined by common keys, directly or not, are a *family*, inside which
   all links lie.
3. **Large families.** Every document is held against the smallest document of each
   of its keys.  Overlaps are counted, and entries below the bound that follows
   from the two sizes are dropped.  Those at the bound are links; those at half or
   more similarity make new, closer families.
4. **Open keys.** Two similar documents may both be unlike the smallest document of
   every key they share, as in texts built from standard sentences.  So the documents
   of a key that do not link to its smallest one, and are not all in one closer
   family, make a family of their own.  A document that does link to it cannot link
   to one that is far from it, as one less the similarity is a distance.  Where these
   families would move more documents than the large family as a whole, that one is
   taken.
5. **Full products.** Small families, those of open keys, and closer ones that the
   links so far leave in several parts, are multiplied in full, in blocks.  A block
   gives back only enough links to connect what it found connected, so the pairs
   inside a family are never listed.  A document of a small family is moved once.

Only a family whose members are alike but mostly below the bound costs the square
of its size, spread over tasks of a fixed size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspan.llm.bitmaps import bitmap, id_bitmap, may_be_id, may_hold
from logspan.llm.components import connected_components
from logspan.llm.storage import materialise
from logspan.llm.text_blocks import lower_ascii, mix, span_hashes, text_blocks, window_hashes, word_spans

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = 48
LEAST_IN_SEGMENT = 3
BLOCK_ROWS = 2000
PART_ROWS = 700
COLUMNS_AT_ONCE = 2048


def ngram_sets(data: np.ndarray, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For every document of a block, the sorted hashes of its distinct ``width``-word shingles.

    A-Z count as lower case.  A document with fewer words has its whole sequence
    as its one shingle; one without words has none.
    """
    data = lower_ascii(data)
    begins, ends, first_word = word_spans(data, starts)
    words = span_hashes(data, begins, ends)
    windows = window_hashes(words, width)
    for a, b in zip(first_word[:-1], first_word[1:], strict=True):
        if b - a >= width:
            found = np.sort(windows[a : b - width + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            yield mix(window_hashes(words[a:b], b - a) + np.uint64(b - a))
        else:
            yield windows[:0]


def segment_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of whole segments of a set, at least one of which any similar set shares.

    The number of segments follows from the size class of the smaller set of a
    pair.  The larger one is in the same class or the next, so every set has the
    keys of its own class and of the one below.  Small sets are dealt several times,
    and the smallest may have smaller segments.
    """
    similar = percent / 100
    found = [ngrams[:0]]
    own_class = int(np.ceil(np.log(max(len(ngrams), 1)) / -np.log(similar)))
    for size_class in (own_class, own_class - 1):
        top = similar**-size_class
        segments = int((1 - similar) / (1 + similar) * (top + top / similar)) + 1
        if segments == 1:  # only equal sets are similar
            continue
        deals = -(-KEYS // segments)
        salt = mix(np.arange(deals, dtype=np.uint64) + np.uint64(size_class << 32))[:, None]
        dealt = mix(ngrams + salt)
        place = (dealt >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        place = (place + np.arange(deals, dtype=np.uint64)[:, None] * np.uint64(segments)).astype(np.int64)
        chosen = place < KEYS
        place, dealt = place[chosen], dealt[chosen]
        sums = np.zeros(KEYS, np.uint64)
        np.add.at(sums, place, mix(dealt))
        full = np.bincount(place, minlength=KEYS) >= min(LEAST_IN_SEGMENT, max(1, int(top) // 2))
        found.append(mix(sums + mix(np.arange(KEYS, dtype=np.uint64) + np.uint64(size_class << 32)))[full])
    return np.concatenate(found)


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size of its set, a 128-bit digest of the set, and its keys."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = list(ngram_sets(block.data, block.starts, width))
                keys = [segment_keys(s, percent).view(np.int64) for s in sets]
                bounds = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                ones, twos = (np.array([f(s).sum(dtype=np.uint64) for s in sets]).view(np.int64) for f in (mix, lambda s: mix(~s)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.last - block.first),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(ones),
                        pa.array(twos),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(keys))),
                    ],
                    names=["id", "n", "one", "two", "keys"],
                )

    return docs.select("id", "text").mapInArrow(profile, "id long, n long, one long, two long, keys array<long>")


def _lowest_holders(profiles: DataFrame) -> DataFrame:
    """``key, v``: every key that several documents have, and the smallest of them."""
    keys = profiles.select("id", F.explode("keys").alias("key"))
    return keys.groupBy("key").agg(F.min("id").alias("v"), F.max("id").alias("high")).where("v < high").select("key", "v")


def _held_keys(profiles: DataFrame, lowest: DataFrame, bits: np.ndarray) -> DataFrame:
    """``u, key, v``: every document with each key it shares and the smallest document ``v`` that has it.

    Most keys belong to one document only; ``bits``, a bitmap of the others, keeps
    them out of the join.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).flatten().to_numpy()
            owners = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            held = may_hold(bits, found.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(owners[held]), pa.array(found[held])], names=["u", "key"])

    found = profiles.select("id", "keys").mapInArrow(shared, "u long, key long")
    return found.join(lowest, "key").where("u > v").select("u", "key", "v")


def _with_sets(docs: DataFrame, routes: DataFrame, width: int) -> DataFrame:
    """The n-gram sets that ``routes (id, target, block)`` asks for: id, target, block, ngrams.

    Each document's set is made once, then sent to all its blocks.  Documents are left
    out and sets are made in one Python step, so a task needs one worker's memory.
    """
    bits = id_bitmap(routes)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_be_id(bits, batch.column(0).fill_null(0))))
            for block in text_blocks(batch.column(1)):
                rows = [s.tobytes() for s in ngram_sets(block.data, block.starts, width)]
                own = batch.column(0).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([own, pa.array(rows, pa.binary())], names=["id", "ngrams"])

    wanted = routes.groupBy("id").agg(F.collect_list(F.struct("target", "block")).alias("to"))
    rows = docs.select("id", "text").mapInArrow(sets, "id long, ngrams binary").join(wanted, "id")
    return rows.select("id", F.explode("to").alias("to"), "ngrams").select("id", "to.target", "to.block", "ngrams")


def _first_product(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs (u, v)`` that are near each other, and whether they link.

    Near is half similar, or less if ``percent`` is under 75: whatever links to a
    document that links to ``v`` is near ``v``.

    Each ``v`` is one row of the incidence matrix; it meets its partners in blocks
    of about ``BLOCK_ROWS`` rows, so a document with very many partners is spread
    over tasks.
    """
    near_percent = min(50, 2 * percent - 100)
    blocks = pairs.groupBy("v").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    routes = (
        pairs.join(blocks, "v")
        .select(F.col("u").alias("id"), F.col("v").alias("target"), F.pmod(F.xxhash64("u"), "blocks").cast("long").alias("block"))
        .union(blocks.select("v", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    )

    def multiply(key: tuple, table: pa.Table) -> pa.Table:
        target = key[0].as_py()
        ids = table["id"].to_numpy()
        rows = [np.frombuffer(x, np.uint64) for x in table["ngrams"].to_pylist()]
        own = rows[int(np.flatnonzero(ids == target)[0])]
        sizes = np.array([len(x) for x in rows])
        flat = np.concatenate(rows)
        place = np.searchsorted(own, flat)
        held = (place < len(own)) & (np.append(own, np.uint64(0))[place] == flat)
        overlap = np.diff(np.append(0, np.cumsum(held))[np.append(0, np.cumsum(sizes))])
        union = sizes + len(own) - overlap
        near = (100 * overlap >= near_percent * union) & (ids != target)
        linked = 100 * overlap >= percent * union
        return pa.table({"u": ids[near], "v": np.full(near.sum(), target, np.int64), "linked": linked[near]})

    return _with_sets(docs, routes, width).groupBy("target", "block").applyInArrow(multiply, "u long, v long, linked boolean")


def connecting_links(rows: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers that connect all rows joined by links, directly or not.

    The incidence matrix is multiplied with its transpose a few thousand n-grams at
    a time; n-grams of a single row are left out, as they add to no overlap.
    """
    sizes = np.array([len(r) for r in rows])
    ngrams, columns, counts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    shared = counts > 1
    used = shared[columns]
    owners = np.repeat(np.arange(len(rows)), sizes)[used]
    columns = (np.cumsum(shared) - 1)[columns[used]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    overlap = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(columns, (start, start + COLUMNS_AT_ONCE))
        part = np.zeros((len(rows), COLUMNS_AT_ONCE), np.float32)
        part[owners[a:b], columns[a:b] - start] = 1
        overlap += part @ part.T
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(linked, True)
    lowest = np.arange(len(rows))
    while True:
        after = np.where(linked, lowest, len(rows)).min(1)
        after = np.minimum(after, after[after])
        if (after == lowest).all():
            break
        lowest = after
    joined = np.flatnonzero(lowest < np.arange(len(rows)))
    return joined, lowest[joined]


def _parts(rows: Column) -> Column:
    """How many parts a family of so many documents is dealt to; each document is moved once less."""
    return F.greatest(F.lit(2), F.ceil(rows / PART_ROWS)).cast("long")


def _open_families(held: DataFrame, near: DataFrame, placed: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Families ``(id, family)`` for similar documents that are far from the smallest holder of every key they share.

    ``held`` has the keys of the ``large`` families, ``near`` their first product
    and ``placed`` the closer families.  The first table has the large families that
    are cheaper to multiply as a whole, the second a family for each open key of the
    others.
    """
    far = held.join(near.where("linked").select("u", "v"), ["u", "v"], "left_anti")
    far = far.join(placed.select(F.col("id").alias("u"), F.col("family").alias("closer")), "u", "left")
    far = materialise(far.select("u", "key", "v", F.coalesce("closer", "u").alias("closer")), "ngram-far")
    keys = far.groupBy("key", "v").agg(
        F.min("closer").alias("a"), F.max("closer").alias("b"), F.count("*").alias("rows"), F.bit_xor(F.xxhash64("u")).alias("members")
    )
    keys = keys.where("a < b").groupBy("rows", "members").agg(F.min(F.struct("key", "v")).alias("first"))  # equal families once
    keys = materialise(keys.select("first.key", "first.v", "rows"), "ngram-open")
    moved = keys.join(large.withColumnRenamed("id", "v"), "v").groupBy("family", "n").agg(F.sum(F.col("rows") * (_parts(F.col("rows")) - 1)).alias("moved"))
    whole = large.join(moved.where(F.col("moved") >= F.col("n") * (_parts(F.col("n")) - 1)).select("family"), "family").select("id", "family")
    whole = materialise(whole, "ngram-whole")
    single = far.join(keys.select("key"), "key").select(F.col("u").alias("id"), F.col("key").alias("family"))
    return whole, single.join(whole.select("id"), "id", "left_anti")


def _second_product(docs: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(u, v)`` that connect whatever links connect inside each of ``families (id, family)``.

    A family is dealt to parts of about ``PART_ROWS`` documents, and every two
    parts meet in one task.
    """
    parts = families.groupBy("family").agg(_parts(F.count("*")).alias("parts"))
    whole = families.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    met = whole.select("id", "family", "parts", "part", other).where("other <> part")
    routes = met.select("id", F.col("family").alias("target"), (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("block"))

    def multiply(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        u, v = connecting_links([np.frombuffer(x, np.uint64) for x in table["ngrams"].to_pylist()], percent)
        return pa.table({"u": ids[u], "v": ids[v]})

    return _with_sets(docs, routes, width).groupBy("target", "block").applyInArrow(multiply, "u long, v long")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, n_shingles and component_id for every row of ``docs``.

    Two documents link when the shingles they share are at least ``percent`` of
    the shingles either has; a component is named by the smallest identifier that
    links lead to.  Documents without words (or with NULL text) link with nothing.
    Rows with a NULL identifier get a NULL component and link with nothing.  Rows
    that repeat an identifier count as one document, whose component is the
    smallest of theirs.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = materialise(_profiles(docs, width, percent), "ngram-profiles")
    filled = profiles.where("n > 0 and id is not null")
    copies = materialise(filled.groupBy("one", "two").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "ngram-copies")
    firsts = filled.join(copies.select(F.col("first").alias("id"), "one", "two"), ["id", "one", "two"], "left_semi")

    lowest = materialise(_lowest_holders(firsts), "ngram-keys")
    bits = bitmap(lowest, "key")
    pairs = materialise(_held_keys(firsts, lowest, bits).select("u", "v").distinct(), "ngram-pairs")
    alike = connected_components(pairs).select(F.col("node").alias("id"), F.col("component").alias("family"))
    alike = materialise(alike.join(alike.groupBy("family").agg(F.count("*").alias("n")), "family"), "ngram-alike")
    small, large = alike.where(F.col("n") <= PART_ROWS), alike.where(F.col("n") > PART_ROWS)

    crowded = materialise(pairs.join(large.select(F.col("id").alias("v")), "v").select("u", "v"), "ngram-crowded")
    near = materialise(_first_product(docs, crowded, width, percent), "ngram-near")
    links = near.where("linked").select("u", "v")
    placed = connected_components(near.select("u", "v")).withColumnRenamed("component", "family")
    placed = placed.join(connected_components(links), "node", "left").select(F.col("node").alias("id"), "family", F.coalesce("component", "node").alias("group"))
    apart = placed.groupBy("family").agg(F.min("group").alias("a"), F.max("group").alias("b"), F.count("*").alias("n")).where("a < b and n > 2")
    held = _held_keys(firsts.join(large.select("id"), "id", "left_semi"), lowest, bits)
    whole, single = _open_families(held, near, placed, large)
    closer = placed.join(apart.select("family"), "family").join(whole.select("id"), "id", "left_anti").select("id", "family")
    families = materialise(small.select("id", "family").union(whole).union(closer).union(single), "ngram-families")
    final = connected_components(links.union(_second_product(docs, families, width, percent)))

    final = copies.join(final, copies["first"] == final["node"], "left").select("one", "two", F.coalesce("component", "first").alias("component_id"))
    return profiles.select("id", "n", "one", "two").join(final, ["one", "two"], "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
