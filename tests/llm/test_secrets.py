"""Trigram queries and the secret scan against running every rule on every text; all secrets here are made up."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest

from logspan.llm.queries import document_secrets
from logspan.llm.secret_scan import COMMON_SECRETS, ISSUED_SECRETS, SecretRule, SecretScanner, find_secrets
from logspan.llm.trigrams import ANYTHING, AllOf, AnyOf, trigram_query

RULES = COMMON_SECRETS + ISSUED_SECRETS


def _gram(text):
    return int.from_bytes(text.encode(), "big")


@pytest.mark.parametrize(
    ("expression", "query"),
    [
        ("AKIA[0-9]+", AllOf((_gram("aki"), _gram("kia")))),
        ("(?:cat|dog)", AnyOf((_gram("cat"), _gram("dog")))),
        ("(?:abc)*x", ANYTHING),
        ("[0-9a-f]{16,}", ANYTHING),
        ("a{3,}", _gram("aaa")),
        (".*abc.?", _gram("abc")),
        ("(?i:abc)", ANYTHING),  # (?i) without (?a) lets letters outside ASCII match too
        ("(?ai:ABC)", _gram("abc")),
        ("ab(?=c)", ANYTHING),
        ("é-", _gram("é-")),
    ],
)
def test_trigram_query(expression, query):
    found = trigram_query(expression)
    order = lambda q: sorted(map(str, q.parts)) if isinstance(q, AllOf | AnyOf) else q
    assert type(found) is type(query) and order(found) == order(query)


def _made_up_texts():
    draw = random.Random(4)
    letters = "ABCDEFabcdef0123456789xyz_-"
    key = lambda n: "".join(draw.choices(letters[:22], k=n))
    forms = [
        lambda: f'{draw.choice(["password", "API_KEY", "apikey", "Token", "ſecret"])}"{" " * draw.randrange(3)}= \'{key(draw.randrange(9, 16))}',
        lambda: "AKIA" + key(draw.randrange(10, 18)).upper(),
        lambda: "".join(draw.choices("0123456789abcdef", k=draw.randrange(12, 20))),
        lambda: "ghp_" + key(draw.randrange(34, 40)),
        lambda: f"-----BEGIN RSA PRIVATE KEY-----\n{key(9)}\n-----END RSA PRIVATE KEY-----",
        lambda: f"https://me:{key(5)}@host/",
        lambda: f"Bearer {key(24)}",
        lambda: f"eyJ{key(9)}.eyJ{key(9)}.{key(9)}",
    ]
    part = lambda: draw.choice(forms)() if draw.random() < 0.3 else "".join(draw.choices("aé日 kits\nK", k=6))
    return [None, "", "AK", "IA", *("".join(part() for _ in range(draw.randrange(8))) for _ in range(800)), "toke" * 90_000, "AKIA" * 90_000]


def test_scan_equals_every_rule_on_every_text(spark):
    texts = _made_up_texts()
    want = []
    for i, text in enumerate(texts):
        for k, rule in enumerate(RULES):
            matches = re.finditer(rule.expression, text or "")
            want += [(i, m.start(), k, m.end()) for m in matches if len(m[rule.group]) >= rule.least]
    assert {k for _, _, k, _ in want} >= {0, 1, 2, 3, 4, 11, 12, 13}
    got = SecretScanner(RULES).scan(pa.array(texts))
    assert [(i, *span) for i, spans in enumerate(got) for span in spans] == sorted(want)
    docs = spark.createDataFrame([(i // 2 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string").repartition(3)
    rows = find_secrets(docs).collect()
    assert len(rows) == len(texts)
    kinds = [rule.kind for rule in RULES]
    assert sorted((r["doc_id"] or 0, s["start"], kinds.index(s["kind"]), s["end"]) for r in rows for s in r["secrets"]) == sorted((i // 2, *w) for i, *w in want)


def test_empty_table_and_no_rules(spark):
    docs = spark.createDataFrame([(1, "token = abcdefabcdef")], "doc_id long, text string")
    assert find_secrets(docs.limit(0)).collect() == []
    assert [r["secrets"] for r in find_secrets(docs, []).collect()] == [[]]
    rule = SecretRule("own", "(abc)+", 2, 1)
    assert [tuple(s) for s in find_secrets(docs, [rule]).first()["secrets"]] == [("own", 8, 11), ("own", 14, 17)]


def test_document_secrets(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r["doc_id"]: r for r in document_secrets(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [
            (m.start(), k, m.end())
            for k, rule in enumerate(COMMON_SECRETS)
            for m in re.finditer(rule.expression, text)
            if len(m[rule.group]) >= rule.least
        ]
        spelled = ",".join(f"{COMMON_SECRETS[k].kind}:{start}:{end}" for start, k, end in sorted(spans))
        assert found[i]["base_sha256"] == hashlib.sha256(spelled.encode()).hexdigest()
        assert [found[i][f"n_{rule.kind}"] for rule in COMMON_SECRETS] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert set(filter(None, spelled.split(","))) <= set(found[i]["spans"].split(","))
    assert sum(r["n_assign"] for r in found.values()) > 0
