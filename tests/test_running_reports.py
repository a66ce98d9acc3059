"""Running reports: few state partitions for few groups, also after a restart, and only lines with a hit are read in full."""

from pathlib import Path

import pytest

from logspan.functions.text import ERROR_REGEX, hit_levels, hit_levels_of_line, tokenize
from logspan.operators.intervals import load_interval_set
from logspan.operators.lines import hit_parts, line_parts
from logspan.sources.tables import INTERVAL_SETS_SCHEMA
from logspan.streaming import log_streams as ls
from tests.test_fast_path import random_lines


@pytest.fixture
def twenty_partitions(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "20")
    yield key
    spark.conf.set(key, before)


@pytest.mark.parametrize("began_with", [8, 12])
def test_error_ranking_keeps_its_state_in_few_partitions(spark, tmp_path, monkeypatch, twenty_partitions, began_with):
    # Made-up lines and intervals.
    rows = [{"set_name": "s", "ordinal": i, "start_time": f"0{i}:00", "end_time": f"0{i + 1}:00"} for i in range(3)]
    ivs = load_interval_set(spark.createDataFrame([{"interval_id": i, **r} for i, r in enumerate(rows)], INTERVAL_SETS_SCHEMA), "s")
    arrivals, result, progress = (str(tmp_path / name) for name in ("arrivals", "result", "progress"))

    def arrive(*lines):
        spark.createDataFrame([(x,) for x in lines], "line string").write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema("line string").parquet(arrivals)
        ls.stream_error_ranking(stream, ivs, result, progress).awaitTermination()
        return [tuple(r) for r in ls.read_published(spark, result).orderBy("rank").collect()]

    monkeypatch.setattr(ls, "STATE_PARTITIONS", began_with)
    assert arrive("00:10:00 ERROR a", "01:10:00 ERROR b", "01:20:00 INFO c") == [(1, 1, "00:00 - 01:00"), (2, 1, "01:00 - 02:00")]
    monkeypatch.undo()
    assert arrive("01:30:00 ERROR d", "no time ERROR") == [(1, 2, "01:00 - 02:00"), (2, 1, "00:00 - 01:00")]
    assert len([p for p in Path(progress, "state", "0").iterdir() if p.name.isdigit()]) == began_with
    assert spark.conf.get(twenty_partitions) == "20"


@pytest.mark.parametrize("delimiter", [" ", " +"])
@pytest.mark.parametrize("level_regex", [ERROR_REGEX, "(INFO)|(WARN)", "INF(O)", "()"])
def test_hit_parts_are_the_line_parts_with_a_hit(spark, delimiter, level_regex):
    lines = [start + x for start in ("", "10:11:12.5 ") for x in random_lines(150, 3)] + ["", " ", "ERROR", "10:11 ERROR  "]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    every = line_parts(df, level_regex, delimiter, ("line_no",)).where("size(levels) > 0")
    hits = hit_parts(df, level_regex, delimiter, ("line_no",))
    assert hits.columns == every.columns
    assert sorted(hits.collect(), key=lambda r: r["line_no"]) == sorted(every.collect(), key=lambda r: r["line_no"])


def test_one_level_word_is_found_as_in_the_tokens(spark):
    df = spark.createDataFrame([(x,) for x in [*random_lines(300, 7), "", None]], "line string")
    rows = df.select(hit_levels(tokenize("line"), ERROR_REGEX), hit_levels_of_line("line", " ", ERROR_REGEX)).collect()
    assert all(a == b for a, b in rows) and any(a for a, _ in rows)
