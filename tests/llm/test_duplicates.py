"""Exact copies, near duplicates and repeated passages against brute-force versions on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from logspan.llm import exact_dedup, ngram_join
from logspan.llm.bitmaps import id_bitmap, where_ids
from logspan.llm.components import connected_components
from logspan.llm.exact_dedup import exact_duplicates
from logspan.llm.ngram_join import near_duplicate_groups
from logspan.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, id string, n long"  # two columns whose names clash with working columns


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    out = [None, "", "  ", "a" * 500, "a" * 200, "a" * 49, "One two", "one TWO"]
    for _ in range(60):
        base = [draw.choice(words) for _ in range(draw.choice([1, 4, 9, 12, 30, 80, 300]))]
        for _ in range(draw.choice([1, 2, 4])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 3])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            out.append(" ".join(copy))
    return {3 * i + 1: text for i, text in enumerate(out)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)


@pytest.mark.parametrize("per_run", [1 << 16, 5])
def test_exact_duplicates(docs, texts, per_run, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DOCS_PER_RUN", per_run)  # small runs meet in several rounds
    same = defaultdict(list)
    for i, text in texts.items():
        same[text or ""].append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        got = {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates(docs, keep).collect()}
        assert got == {
            i: (best(g := same[t or ""]), len(g), best(g) == i, hashlib.sha256((t or "").encode()).hexdigest())
            for i, t in texts.items()
        }


@pytest.mark.parametrize(("width", "percent", "part_rows"), [(4, 85, 700), (1, 80, 2)])
def test_near_duplicates(docs, texts, width, percent, part_rows, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_ROWS", part_rows)  # with 2, most families count as large
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, width, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("part_rows", [50, 600])
def test_near_duplicates_among_forms(spark, part_rows, monkeypatch):
    """Two near copies link even if earlier texts, all unlike them, have every key they share."""
    monkeypatch.setattr(ngram_join, "PART_ROWS", part_rows)  # with 600, the whole family costs less than its open keys
    draw = random.Random(8)
    blank = [f"s{i}" for i in range(100)]  # a word stands for a standard sentence
    forms = []
    for n in range(600):
        kept = set(draw.sample(range(100), 60))
        forms.append([word if i in kept else f"{word}-{n}" for i, word in enumerate(blank)])
    forms += [blank, [*blank[:-8], *(f"{word}x" for word in blank[-8:])]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(forms)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs, 1).collect()}
    assert got == {i: min(i, 600) for i in range(602)}


@pytest.mark.parametrize("edges", [40, 280, 900])
def test_components(spark, edges):
    draw = random.Random(edges)
    pairs = [(draw.randrange(250), draw.randrange(250)) for _ in range(edges)] + [(7, 7)]
    group = {node: node for pair in pairs if pair[0] != pair[1] for node in pair}
    for a, b in pairs:
        if a != b:
            low, high = sorted((group[a], group[b]))
            group = {node: low if g == high else g for node, g in group.items()}
    found = connected_components(spark.createDataFrame(pairs, "u long, v long"))
    assert sorted(map(tuple, found.collect())) == sorted(group.items())


def test_small_sets_share_a_key():
    """Texts of 8 and 9 words that link; with at least three shingles in every segment, these two share no key."""
    words = [f"11870-{i}" for i in range(9)]
    short, long = " ".join(words[:8]).encode(), " ".join(words).encode()
    sets = ngram_join.ngram_sets(np.frombuffer(short + long, np.uint8), np.array([0, len(short), len(short + long)]), 5)
    a, b = (ngram_join.segment_keys(s, 80) for s in sets)
    assert np.isin(a, b).any()


def test_large_ids_beside_a_missing_one(spark):
    ids = [(1 << 62) + 12345 * i + 1 for i in range(50)]
    docs = spark.createDataFrame([(i,) for i in [*ids, None]], "id long").coalesce(1)
    assert {r["id"] for r in where_ids(docs, id_bitmap(docs.where("id is not null"))).collect()} >= set(ids)


def test_repeated_passages(spark, texts):
    passages = [t for t in texts.values() if t and len(t) > 200]
    rows = [*texts.items(), *((1000, t) for t in (passages[0], "own " * 30, passages[1] + " own", passages[1] + " own"))]  # one id, four rows
    seen, want = {}, []
    for i, text in rows:
        raw = (text or "").encode()
        strings = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for k, string in enumerate(strings):
            if seen.setdefault(string, i) < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        want.append((i, len(raw), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest(), bytearray(kept)))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == sorted(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_duplicates, near_duplicate_groups, remove_repeated_passages):
        assert operator(none).collect() == []
