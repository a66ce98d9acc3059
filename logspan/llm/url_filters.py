"""Allow and block rules for web addresses, looked up by their rarest word.

Running every rule's regular expression on every address costs rules times
addresses.  Here each rule is filed under one word that any address it matches
must hold.  An address is cut into words, the words fetch the rules filed under
them, and only those rules' expressions run.  Each rule is filed under the word
that the fewest addresses hold, so common words such as ``com`` fetch little.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = str.maketrans(UPPER, LOWER)
_WORD = re.compile("[a-z0-9]+")
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A rule of one of three kinds.

    A *site rule* such as ``example.org/fr/`` covers the host before the first
    slash, all its subdomains, and the paths that start with the rest.  A
    *pattern* starts with ``*`` and may hold further ``*``, each standing for any
    text, as in ``*/print/*``; it is searched in host and path.  A *host word* such
    as ``~casino`` covers hosts that hold the word whole, as ``my-casino.example.org``.
    """

    text: str
    verdict: str

    @property
    def is_site(self) -> bool:
        return not self.text.startswith(("*", "~"))

    def expression(self) -> str:
        if self.text.startswith("~"):
            return f"[^/]*(?<![a-z0-9]){re.escape(self.text[1:])}(?![a-z0-9])"
        body = ".*".join(re.escape(part) for part in self.text.split("*"))
        return rf"(?s)(?:[^/]*\.)?{body}" if self.is_site else f"(?s){body}"

    def words(self) -> list[str]:
        """Words that every matching address holds whole; those beside a ``*`` or at a rule's open end may be cut short."""
        text = self.text.translate(_TO_LOWER)
        if text.startswith("~"):
            return _WORD.findall(text)
        return [
            m[0]
            for m in _WORD.finditer(text)
            if m.end() < len(text) and text[m.end()] != "*" and (m.start() == 0 or text[m.start() - 1] != "*")
        ]


#: Words in the names of hosts that rarely offer text worth reading, by what such hosts do.
UNWANTED_HOST_WORDS = """
    casino casinos poker slots jackpot roulette bingo betting bets lottery gambling
    pills viagra cialis pharmacy meds steroids
    porn xxx escort escorts webcams
    ads adserver banners popups clicks tracker trackers
    spam phishing malware warez torrents keygen cracks replicas payday
"""

#: Used where no site rule speaks.
COMMON_BLOCKS = tuple(UrlRule(f"~{word}", BLOCK) for word in UNWANTED_HOST_WORDS.split())


def rules_from(table: DataFrame, most: int = 200_000) -> list[UrlRule]:
    """The rules of a table ``rule string, verdict string``, each once; rows with a NULL or empty rule are left out.

    Every task holds all rules, so a table of over ``most`` different ones is refused.
    """
    rows = table.where("rule <> ''").select("rule", F.lower("verdict").alias("verdict")).distinct().limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} rules")
    if odd := next((row for row in rows if row["verdict"] not in (ALLOW, BLOCK)), None):
        raise ValueError(f"rule {odd['rule']!r} has verdict {odd['verdict']!r}, not allow or block")
    return [UrlRule(row["rule"], row["verdict"]) for row in rows]


class RuleIndex:
    """Rules filed under their rarest word; those without a usable word are tried on every address."""

    def __init__(self, rules: Iterable[UrlRule], frequency: Mapping[str, int]):
        self._by_word: dict[str, list[tuple[UrlRule, re.Pattern]]] = defaultdict(list)
        self._always: list[tuple[UrlRule, re.Pattern]] = []
        for rule in rules:
            words = rule.words()
            filed = self._by_word[min(words, key=lambda w: (frequency.get(w, 0), w))] if words else self._always
            filed.append((rule, re.compile(rule.expression())))

    def candidates(self, address: str) -> list[tuple[UrlRule, re.Pattern]]:
        found = list(self._always)
        for word in set(_WORD.findall(address.translate(_TO_LOWER))):
            found += self._by_word.get(word, ())
        return found

    def judge(self, address: str) -> tuple[str | None, str]:
        """The longest matching site rule and its verdict; without one, (None, the verdict of the longest other rule that matches, or allow)."""
        fits = [rule for rule, expression in self.candidates(address) if expression.match(address)]
        if not fits:
            return None, ALLOW
        best = max(fits, key=lambda rule: (rule.is_site, len(rule.text), rule.verdict, rule.text))
        return best.text if best.is_site else None, best.verdict


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is NULL or has no ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, shape, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def word_frequency(addresses: DataFrame, words: Iterable[str]) -> dict[str, int]:
    """How many addresses hold each of ``words``, one entry per word at most."""
    held = F.split(F.translate(F.col("address"), UPPER, LOWER), "[^a-z0-9]+")
    wanted = F.array(*map(F.lit, sorted(set(words)))).cast("array<string>")
    rows = addresses.select(F.explode(F.array_intersect(held, wanted)).alias("word")).groupBy("word").count().collect()
    return {row["word"]: row["count"] for row in rows}


def filter_urls(
    pages: DataFrame,
    site_rules: Iterable[UrlRule],
    patterns: Iterable[UrlRule] = COMMON_BLOCKS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``id_col``, host, path, rule and verdict (``allow`` or ``block``).

    Of the site rules that cover an address the longest decides; ``rule`` names
    it.  Where none does, ``rule`` is NULL and the longest of the ``patterns`` (patterns
    and host words, with exceptions that allow) decides, or else the page is allowed, as are pages without a readable address.  Repeated pages are
    each judged; other columns are ignored.
    """
    rules = [*site_rules, *patterns]
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    words = [word for rule in rules for word in rule.words()]
    frequency = word_frequency(parsed.select(F.concat("host", "path").alias("address")), words) if words else {}
    index = RuleIndex(rules, frequency)

    @F.pandas_udf("rule string, verdict string")
    def judge(addresses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.judge(a) for a in addresses], columns=["rule", "verdict"])

    return parsed.withColumn("_found", judge(F.concat("host", "path"))).select(
        F.col("_id").alias(id_col), "host", "path", "_found.rule", "_found.verdict"
    )
