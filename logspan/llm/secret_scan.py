"""Finding secrets in texts: passwords, keys and access tokens.

Every rule is a regular expression.  Running each on every text would cost rules times
texts, so each block of texts gets an inverted index of the trigrams that the rules ask
for.  A rule's trigram query intersects and unites their postings, and its expression
runs only on the texts that are left.  Rules without a certain trigram, such as a run of
hex digits, run on every text.  Blocks are indexed where they are read, so no text is moved.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from logspan.llm.text_blocks import text_blocks
from logspan.llm.trigrams import Postings, trigram_query, trigrams_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SecretRule(NamedTuple):
    """Matches of ``expression`` whose ``group`` has at least ``least`` characters; shorter ones are passed over whole."""

    kind: str
    expression: str
    least: int = 0
    group: int = 0


#: Secrets without a form of their own, known by what they are assigned to or by their characters.
COMMON_SECRETS = (
    SecretRule("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 1),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

#: Forms in which widely used services issue their keys.
ISSUED_SECRETS = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]+-----END [A-Z ]{0,40}PRIVATE KEY-----)?"),
    SecretRule("github", r"(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("npm", r"npm_[A-Za-z0-9]{36}"),
    SecretRule("sendgrid", r"SG\.[A-Za-z0-9_-]{16,32}\.[A-Za-z0-9_-]{16,64}"),
    SecretRule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("bearer", r"(?ai:bearer)\x20[A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
)


class SecretScanner:
    """Rules with their trigram queries, ready to scan columns of texts."""

    def __init__(self, rules: Iterable[SecretRule]):
        self._rules = [(rule, re.compile(rule.expression), trigram_query(rule.expression)) for rule in rules]
        self._wanted = sorted({t for _, _, query in self._rules for t in trigrams_of(query)})

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For every text its secrets as start, index of the rule, and end, in this order."""
        wanted = np.zeros(1 << 24, bool)
        wanted[self._wanted] = True
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for block in text_blocks(texts):
            postings = Postings(block, wanted)
            strings: dict[int, str] = {}
            for kind, (rule, expression, query) in enumerate(self._rules):
                for i in postings.find(query).tolist():
                    if i not in strings:
                        strings[i] = block.data[block.starts[i] : block.starts[i + 1]].tobytes().decode()
                    for m in expression.finditer(strings[i]):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[block.first + i].append((m.start(), kind, m.end()))
        for spans in found:
            spans.sort()
        return found


def find_secrets(
    docs: DataFrame, rules: Iterable[SecretRule] = COMMON_SECRETS + ISSUED_SECRETS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``id_col`` and ``secrets``, an array of kind, start and end.

    Offsets count characters, the end is exclusive.  Secrets are ordered by start, then
    in the order of ``rules``; matches of one rule do not overlap, those of different
    rules may.  NULL counts as empty text.  Rows with a NULL or repeated identifier are
    each scanned; other columns are ignored.
    """
    rules = tuple(rules)
    scanner = SecretScanner(rules)
    kinds = np.array([rule.kind for rule in rules] or [""], object)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scanner.scan(batch.column(1))
            bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = np.array([span for spans in found for span in spans], np.int64).reshape(-1, 3)
            fields = [pa.array(kinds[flat[:, 1]], pa.string()), pa.array(flat[:, 0]), pa.array(flat[:, 2])]
            spans = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, names=["kind", "start", "end"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], names=["id", "secrets"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, text_col).mapInArrow(find, f"id {kind}, secrets array<struct<kind:string,start:long,end:long>>")
    return rows.withColumnRenamed("id", id_col)
