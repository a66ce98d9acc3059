"""Verdicts under thousands of rules equal trying every rule on every address."""

import random
import re

import pytest

from logspan.llm.url_filters import ALLOW, BLOCK, filter_urls, rules_from

NAMES = ["news", "shop", "blog", "ads", "wiki", "a1", "b2", "x"]


def _fits(rule: str, host: str, path: str) -> bool:
    if rule.startswith("~"):
        return rule[1:] in re.split("[^a-z0-9]", host)
    if rule.startswith("*"):
        at = 0
        for part in rule.split("*"):
            at = (host + path).find(part, at)
            if at < 0:
                return False
            at += len(part)
        return True
    site, _, rest = rule.partition("/")
    return (host == site or host.endswith("." + site)) and path.startswith("/" + rest)


def test_indexed_rules_equal_all_rules(spark):
    draw = random.Random(6)

    def host() -> str:
        return ".".join("-".join(draw.choices(NAMES, k=draw.choice([1, 1, 2]))) for _ in range(draw.randint(1, 3)))

    def path() -> str:
        return "/" + "/".join(draw.choices(NAMES, k=draw.randint(0, 3)))

    def rule() -> str:
        other = draw.choice(NAMES)
        return draw.choice([host() + path(), host() + path(), f"~{other}", f"*{other}*{draw.choice(NAMES)}/*", f"*-{other}.*"])

    rules = {rule(): draw.choice([ALLOW, BLOCK]) for _ in range(4000)}
    addresses = [(host(), path()) for _ in range(1500)]
    pages = spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p) in enumerate(addresses)], "page_id long, url string")
    table = spark.createDataFrame([*rules.items(), *list(rules.items())[:9], (None, BLOCK), ("", BLOCK)], "rule string, verdict string")
    loaded = rules_from(table)
    assert {(r.text, r.verdict) for r in loaded} == set(rules.items())
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in filter_urls(pages, [r for r in loaded if r.is_site], [r for r in loaded if not r.is_site]).collect()}
    for i, (h, p) in enumerate(addresses):
        fits = [r for r in rules if _fits(r, h, p)]
        sites = [r for r in fits if r[0] not in "*~"]
        best = max(sites or fits, key=lambda r: (len(r), rules[r], r), default=None)
        assert got[i] == (best if sites else None, rules[best] if best else ALLOW), (h, p)


def test_rules_that_cannot_be_used_are_refused(spark):
    with pytest.raises(ValueError, match="not allow or block"):
        rules_from(spark.createDataFrame([("a.org/", "maybe")], "rule string, verdict string"))
    with pytest.raises(ValueError, match="more than 1 rules"):
        rules_from(spark.createDataFrame([("a.org/", ALLOW), ("b.org/", BLOCK)], "rule string, verdict string"), most=1)
