"""Fixity audit of two replicas of a web archive by Merkle trees.

Every record is hashed as it stands in a WARC file.  Records are numbered into
files, files are cut into ranges of offsets, and hashes are combined upwards: the
records of a range, the ranges of a file, then groups of files up to one root.  Two
replicas with equal roots are equal.  Otherwise the audit goes down from the root,
looking only at the branches whose hashes differ, until it reaches single records.

Record contents are read once to be hashed and are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logspan.llm.storage import materialise

RECORDS_PER_FILE = 1000
RANGE_BYTES = 256 * 1024
FAN_OUT = 64


def warc_record(url: Column, body: Column) -> Column:
    """A response record; a missing address or body leaves out its header line, so NULL and empty differ."""
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit("\r\n")), F.lit("")),
        F.coalesce(F.concat(F.lit("Content-Length: "), F.octet_length(body), F.lit("\r\n\r\n"), body), F.lit("\r\n")),
        F.lit("\r\n\r\n"),
    )


def hashed_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """One row per record: its file, offset range, offset, length and SHA-256.

    Records stand in files in order of their identifier, equal ones in order of
    their hash; ``nth`` counts those that repeat an identifier.  A record without
    identifier is filed by its contents.
    """
    record = warc_record(F.col(url_col), F.col(body_col))
    hashed = pages.select(F.col(id_col).cast("long").alias("id"), F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("hash"))
    place = F.abs(F.coalesce("id", F.pmod(F.xxhash64("hash"), F.lit(1 << 20))))
    hashed = hashed.withColumn("file", F.floor(place / RECORDS_PER_FILE))
    before = Window.partitionBy("file").orderBy("id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    alike = Window.partitionBy("file", "id").orderBy("hash")
    return (
        hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .withColumn("nth", F.row_number().over(alike))
        .withColumn("range", F.floor(F.col("offset") / RANGE_BYTES))
    )


def _combined(nodes: DataFrame, parent: list[str], order: str) -> DataFrame:
    """Parents with the hash of their children's hashes in order."""
    children = F.array_sort(F.collect_list(F.struct(order, "hash")))
    return nodes.groupBy(*parent).agg(F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c[order], c["hash"])), ","), 256).alias("hash"))


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Hashes of ranges (file, range), files (file), and groups of files up to the root (node), lowest first."""
    ranges = materialise(_combined(records, ["file", "range"], "offset"), "merkle-ranges")
    files = materialise(_combined(ranges, ["file"], "range"), "merkle-files")
    levels = [ranges, files]
    nodes, highest = files.withColumnRenamed("file", "node"), files.agg(F.max("file")).first()[0] or 0
    while True:
        nodes = _combined(nodes.withColumn("above", F.floor(F.col("node") / FAN_OUT)), ["above"], "node").withColumnRenamed("above", "node")
        highest //= FAN_OUT
        levels.append(nodes)
        if not highest:
            return levels


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of nodes whose hashes differ or that only one side has."""
    return ours.join(theirs.withColumnRenamed("hash", "other"), keys, "full_outer").where(~F.col("hash").eqNullSafe(F.col("other"))).select(*keys)


def audit_replicas(ours: DataFrame, theirs: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Records in which the replica ``theirs`` departs from ``ours``; no rows if the roots agree.

    Returns ``id_col``, file, fault (``altered``, ``missing`` or ``extra``), and
    offset, length and sha256 of the record on either side.  Both need the columns
    ``id_col``, url and html; other columns are ignored.
    """
    ours, theirs = (materialise(hashed_records(x, id_col), "warc-records") for x in (ours, theirs))
    levels = [merkle_levels(x) for x in (ours, theirs)]
    height = max(map(len, levels))
    for tree in levels:  # a replica that lost its last files may have a lower tree
        while len(tree) < height:
            tree.append(_combined(tree[-1].withColumn("above", F.lit(0).cast("long")), ["above"], "node").withColumnRenamed("above", "node"))

    bad = _differing(levels[0][-1], levels[1][-1], ["node"])
    for level in range(height - 2, 1, -1):
        below = [tree[level].join(bad.withColumnRenamed("node", "above"), F.floor(F.col("node") / FAN_OUT) == F.col("above"), "left_semi") for tree in levels]
        bad = _differing(*below, ["node"])
    files = _differing(*(t[1].join(bad, F.floor(F.col("file") / FAN_OUT) == F.col("node"), "left_semi") for t in levels), ["file"])
    ranges = materialise(_differing(*(t[0].join(files, "file", "left_semi") for t in levels), ["file", "range"]), "merkle-differences")

    details = ("offset", "length", "hash")
    left, right = (
        side.join(ranges, ["file", "range"], "left_semi").select("file", F.coalesce("id", F.lit(-1)).alias("key"), "id", "nth", F.struct(*details).alias(name))
        for side, name in ((ours, "own"), (theirs, "other"))
    )
    both = left.join(right.withColumnRenamed("id", "other_id"), ["file", "key", "nth"], "full_outer")
    fault = F.when(F.col("other").isNull(), "missing").when(F.col("own").isNull(), "extra").otherwise("altered")
    return both.where(~F.col("own.hash").eqNullSafe(F.col("other.hash"))).select(
        F.coalesce("id", "other_id").alias(id_col),
        "file",
        fault.alias("fault"),
        *[F.col(f"{side}.{c}").alias(f"{name}_{'sha256' if c == 'hash' else c}") for side, name in (("own", "own"), ("other", "replica")) for c in details],
    )
