"""Encoding against the tokenizers library, personal data, quality, addresses, packing and replica audits."""

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logspan.llm import queries
from logspan.llm.bpe import BpeCodec
from logspan.llm.fixity import audit_replicas
from logspan.llm.packing import pack_documents
from logspan.llm.personal_data import Span, labelled_windows, mask_personal_data, pattern_spans, train_tagger
from logspan.llm.quality_rules import BAD, GOOD, fit_votes
from logspan.llm.url_filters import BLOCK, UrlRule, filter_urls


def test_encoding_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, codec = Tokenizer.from_file(path), BpeCodec(path)
    draw = random.Random(1)
    letters = "abcdeéüßΣσİñ日本 \n\t\x1c\x85'12½.,!-<|>🙂"
    texts = ["", "<|endoftext|>it's<|startoftext|>", "ΟΔΟΣ İstanbul", *("".join(draw.choices(letters, k=20)) for _ in range(2000))]
    texts += ["a" * 20_001, "lorem" * 4000, "日本語" * 2000, "".join(draw.choices("etaoinshr", k=20_000))]  # words without end
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "mail a.b@c-d.org, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +49 (30) 1234567."
    kinds = [(s.kind, text[s.start : s.end]) for s in pattern_spans(text)]
    assert kinds == [(0, "a.b@c-d.org"), (1, "10.0.0.255"), (2, "4111 1111 1111 1111"), (3, "+49 (30) 1234567")]
    assert pattern_spans("x@y") == [] and str(Span(3, 0, 9)) == "email:3:9"
    chars, tags = labelled_windows(500, random_key=99)  # windows that training has not seen
    tagger = train_tagger()
    found = tagger.best_path(tagger.scores(chars))
    assert (found == tags).mean() > 0.95 and (found == tags)[tags > 0].mean() > 0.8
    docs = spark.createDataFrame([(1, text), (2, None), (None, "")], "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs, tagger).collect()}
    assert masked[1].startswith("mail <email>, host <ip> not") and masked[2] is None and masked[None] == ""


def test_votes_find_the_reliable_rules():
    draw = np.random.default_rng(3)
    good = draw.random(5000) < 0.8
    right = draw.random((5000, 5)) < np.array([0.95, 0.9, 0.9, 0.85, 0.6])
    votes = np.where(right == good[:, None], GOOD, BAD) * (draw.random((5000, 5)) < 0.9)
    assert ((fit_votes(votes, np.ones(5000)).posterior(votes) > 0.5) == good).mean() > 0.93


def test_held_out_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_urls(spark):
    rules = [UrlRule("net/", BLOCK), UrlRule("example.net/en/", "allow")]
    urls = ["http://A.Example.NET/en/x?q", "https://example.net/EN/", "ftp://planet/", "x", None, "http://net?a/b", "http://cheap-pills.org/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(rows, rules).orderBy("page_id").collect()]
    assert got == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("example.net", "/EN/", "net/", "block"),
        ("planet", "/", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("net", "", None, "allow"),
        ("cheap-pills.org", "/", None, "block"),
    ]


def test_packing(spark):
    draw = random.Random(2)
    rows = [(i, draw.randrange(250), draw.choice(["a", "a", "b", "c", None]), draw.randrange(40)) for i in range(500)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, length long, source string, cluster long")
    packed = pack_documents(docs, 100, F.col("length"), F.col("source"), F.col("cluster")).collect()
    lengths, bins = defaultdict(int), defaultdict(list)
    for r in packed:
        lengths[r["doc_id"]] += r["length"]
        bins[r["sequence_id"]].append(r)
    assert lengths == {i: n or 0 for i, n, _, _ in rows}
    about = {i: (s, c) for i, _, s, c in rows}
    for held in bins.values():
        assert sum(r["length"] for r in held) == held[0]["used"] <= 100
        for k in (0, 1):
            keys = [about[r["doc_id"]][k] for r in held if about[r["doc_id"]][k] is not None]
            assert len(keys) == len(set(keys))


def test_replica_audit(spark):
    pages = [(i, f"http://h/{i}", "b" * (i % 700)) for i in range(3000)] + [(None, None, "x"), (5, "again", None)]
    other = [(i, u, "damaged" if i == 1234 else b) for i, u, b in pages if i != 2500] + [(9000, "new", "y")]
    ours, theirs = (spark.createDataFrame(x, "page_id long, url string, html string") for x in (pages, other))
    assert audit_replicas(ours, ours).collect() == []
    got = {(r["page_id"], r["fault"]) for r in audit_replicas(ours, theirs).collect()}
    assert got == {(1234, "altered"), (2500, "missing"), (9000, "extra")}
