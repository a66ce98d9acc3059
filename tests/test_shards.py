"""Size-rolled day shards: the parallel numbering equals a plain sequential scan."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logspan.sources.shards import _may_start, _outcomes, assign_shards, write_shards
from logspan.streaming import generator_stream
from logspan.workspace import fresh_dir


def sequential(rows, max_bytes):
    out, day, held, no = {}, None, 0, -1
    for rid, d, line in sorted(rows, key=lambda r: (r[1], r[0])):
        if d != day:
            day, held, no = d, max_bytes, -1
        if held >= max_bytes:
            no, held = no + 1, 0
        out[rid] = no
        held += len(line.encode("utf-8")) + 1
    return out


@pytest.mark.parametrize("max_bytes,parts", [(50, 1), (50, 7), (333, 5), (2000, 9), (30_000, 9), (1, 3), (10_000, 4), (10_000_000, 6)])
def test_parallel_numbering_matches_sequential(spark, max_bytes, parts):
    rnd = random.Random(max_bytes * 31 + parts)
    # Made-up lines: one hot day holding most rows, a few small days, some non-ASCII text.
    rows = []
    for rid in range(3000):
        day = "2024-03-05" if rnd.random() < 0.7 else rnd.choice(["2024-03-04", "2024-03-06", "2024-03-07"])
        line = "x" * rnd.randint(0, 40) + rnd.choice(["", "é", "日志"])
        rows.append((rid, day, line))
    df = spark.createDataFrame(rows, "rid long, day string, line string").withColumn("day", F.to_date("day")).repartition(parts)
    got = {r["rid"]: r["shard_no"] for r in assign_shards(df, "day", ["rid"], max_bytes).collect()}
    want = sequential([(r, d, ln) for r, d, ln in rows], max_bytes)
    assert got == want


def test_few_lines_can_start_a_large_file():
    sizes = np.random.default_rng(1).integers(20, 200, 1_000_000)
    for max_bytes, before, most in ((128_000_000, 0, 2), (128_000_000, 127_000_000, 5), (1_000_000, 0, 12_000), (128_000_000, 10_000_000_000, 200)):
        assert len(_outcomes(sizes, max_bytes, _may_start(sizes, max_bytes, before, 200))[0]) <= most


def test_written_files_hold_the_lines_in_order(spark):
    rows = [(i, f"made-up line {i} " + "y" * (i % 37)) for i in range(500)]
    df = spark.createDataFrame(rows, "rid long, line string").withColumn("day", F.lit("2024-03-05").cast("date"))
    folder = fresh_dir(spark, "shard-test")
    write_shards(assign_shards(df, "day", ["rid"], 1000), folder, "day", ["rid"])
    files = defaultdict(list)
    for r in spark.read.text(folder).select("value", "shard_no", F.col("_metadata.file_path")).collect():
        files[r["shard_no"], r["file_path"]].append(r["value"])
    assert [line for key in sorted(files) for line in files[key]] == [line for _, line in rows]
    assert sorted(no for no, _ in files) == list(range(len(files)))


def test_shards_go_on_across_batches(spark):
    # Made-up lines, 400 a batch; the second batch is written twice, as after a crash.
    rows = [(i, "2024-03-05" if i < 900 else "2024-03-06", "z" * (i % 53)) for i in range(1200)]
    folder = fresh_dir(spark, "shard-stream-test")
    for batch in (0, 1, 1, 2):
        part = spark.createDataFrame(rows[batch * 400 : batch * 400 + 400], "id long, day string, line string")
        generator_stream._write_batch_shards(part.withColumn("ts", F.col("day").cast("timestamp_ntz")), folder, batch, 1000)
    found = spark.read.text(f"{folder}/shards").groupBy("day", "shard_no").agg(F.count("*"), F.sum(F.length("value")))
    want = defaultdict(lambda: [0, 0])
    numbers = sequential(rows, 1000)
    for i, day, line in rows:
        want[day, numbers[i]][0] += 1
        want[day, numbers[i]][1] += len(line)
    assert {(str(r[0]), r[1]): [r[2], r[3]] for r in found.collect()} == want
