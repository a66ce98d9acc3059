"""A trie of conversations: which openings they share, and what sharing them saves.

Conversations that start with the same turns share a node for every such turn, so a
cache of processed prefixes pays for a shared turn once.

1. A node is known by its depth and a 128-bit digest of the turns down to it.  The
   digest is a running exclusive or of one hash per place and turn, so very long
   conversations are digested in blocks.
2. Sums over subtrees are rolled up in **bands** of a fixed number of depths.  Every node
   is exploded only to its ancestors inside its band, which completes the sums at the
   top of each band as far as the band goes.  Tops of bands form a smaller tree, which
   is rolled up in the same way; their completed totals are then handed to the band
   above.  Nodes are thus copied at most twice the height of a band, and the number of
   rounds grows with the logarithm of the longest conversation.

Ancestors are looked up on the path of one member, its conversation and depth, so a
node with very many members or children never meets in one task.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.llm.storage import materialise
from logspan.operators.running import running

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND = 16
TURNS_PER_BLOCK = 4096
IDS_PER_PIECE = 65_536
NODE = ["depth", "k1", "k2"]
SUMS = ["n_leaves", "saved_tokens"]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's nodes: conv_id, depth, digest k1 and k2, digest of the parent p1 and p2, words of the last text."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(1 << 62))).alias("block"),
        role.alias("role"),
        F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit(1), role, text).alias("h2"),
        F.size(F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"))).alias("words"),
    )
    rows = materialise(rows, "hashed-turns")
    placed = running(rows, ["conv_id"], ["block"], [F.col("turn").asc_nulls_first(), "role", "h1", "h2"], {"depth": F.lit(1)})
    steps = {f"k{i}": F.xxhash64(F.lit(i), "depth", f"h{i}") for i in (1, 2)}
    placed = materialise(placed.select("conv_id", "block", "depth", "words", *[c.alias(f"s{k[1]}") for k, c in steps.items()]), "placed-turns")
    paths = running(placed, ["conv_id"], ["block"], ["depth"], {"k1": F.col("s1"), "k2": F.col("s2")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    paths = paths.select(
        "conv_id", "depth", "k1", "k2", F.col("k1").bitwiseXOR(F.col("s1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("s2")).alias("p2"), "words"
    )
    everyone = rows.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    none = F.lit(0).cast("long")
    roots = everyone.distinct().select("conv_id", none.alias("depth"), *[none.alias(c) for c in ("k1", "k2", "p1", "p2")], F.lit(0).alias("words"))
    return materialise(paths.union(roots), "conversation-paths")


def _added_up(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Sums per node of ``rows (conv_id, depth, *SUMS)``, each meant for its conversation's node at that depth."""
    by_place = rows.groupBy("conv_id", "depth").agg(*[F.sum(c).alias(c) for c in SUMS])
    return by_place.join(paths, ["conv_id", "depth"]).groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in SUMS])


def _subtree_sums(nodes: DataFrame, paths: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """The sums of ``nodes (conv_id, *NODE, *SUMS)`` over all nodes of each one's subtree; depths are multiples of ``step``."""
    height = BAND * step
    top = F.floor(F.col("depth") / height) * height

    def handed_to(first: F.Column, last: F.Column, given: DataFrame) -> DataFrame:
        return given.select("conv_id", F.explode(F.sequence(first, last, F.lit(step).cast("long"))).alias("depth"), *SUMS)

    inside = materialise(_added_up(handed_to(top, F.col("depth"), nodes), paths), "band-sums")
    if deepest < height:
        return inside
    tops = nodes.where(F.col("depth") % height == 0).select("conv_id", *NODE).join(inside, NODE)
    totals = tops.select("conv_id", *NODE).join(_subtree_sums(tops, paths, deepest, height), NODE)
    below = _added_up(handed_to(F.col("depth") - height, F.col("depth") - step, totals.where("depth > 0")), paths)
    return materialise(inside.unionByName(below).groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in SUMS]), "subtree-sums")


def _digests(rows: DataFrame) -> DataFrame:
    """``NODE`` and ``digest``, over the conversations of ``rows (*NODE, conv_id)`` in rising order, joined by commas."""
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = rows.groupBy(*NODE, piece.alias("piece")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4)), strict=True):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield _table(done)
        if node is not None:
            yield _table([(*node, state.hexdigest())])

    def _table(done: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = zip(*done, strict=True) if done else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*NODE, "digest"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return ordered.mapInArrow(digest, "depth long, k1 long, k2 long, digest string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns (conv_id, turn, role, text)``, the empty one included.

    * ``conv_id``: the smallest conversation that starts with the sequence; with ``depth``,
      the number of turns, it names the node.  ``parent_conv_id`` is that of the parent.
    * ``n_convs``: conversations that start with it; ``n_children``: nodes right below.
    * ``n_leaves``: nodes without children in the subtree, the node itself included.
    * ``saved_tokens``: over the subtree, the words of every turn times the conversations
      that need not process it again.
    * ``ends_sha256``: digest of the conversations that end here.

    Turns go by ``turn``, NULL first, and equal ones by role and then a hash of role and
    text.  NULL role or text counts as empty.  ``conversations (conv_id)`` may name more
    conversations, which have no turns.  Rows without a conversation are left out; other
    columns are ignored.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    paths = _paths(turns, conversations)
    members = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("p1", "p2", "words")]
    )
    members = materialise(members, "trie-members")
    above = F.col("depth") - 1
    children = members.where("depth > 0").groupBy(above.alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    nodes = members.join(children, NODE, "left").withColumns(
        {
            "n_children": F.coalesce("n_children", F.lit(0).cast("long")),
            "n_leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
        }
    )
    nodes = materialise(nodes, "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(nodes.select("conv_id", *NODE, *SUMS), paths.select("conv_id", *NODE), deepest)
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node"))
    ends = _digests(last.select("node.*", "conv_id"))
    parents = members.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"))
    return (
        nodes.drop(*SUMS)
        .join(sums, NODE)
        .join(ends, NODE, "left")
        .join(parents, ["depth", "p1", "p2"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *SUMS,
            F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
