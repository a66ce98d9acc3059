"""Trigrams that a text must hold to match a regular expression, and where texts hold them.

A trigram is three bytes of UTF-8, with A-Z in lower case.  ``trigram_query`` reads an
expression's parts and says which trigrams every match holds, as nested ``AllOf`` and
``AnyOf``: ``AKIA[0-9]+`` needs "aki" and "kia", ``(token|secret)=`` needs those of
"token=" or those of "secret=".  A query that says too little is still right: it only
lets more texts through.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from re import _parser as parser  # Python's own reading of an expression
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from logspan.llm.text_blocks import Block, lower_ascii

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_STRINGS = 64  # alternatives that are told apart, such as those of [a-z]


class AllOf(NamedTuple):
    """Texts must meet every part; without parts, any text will do."""

    parts: tuple


class AnyOf(NamedTuple):
    """Texts must meet one part."""

    parts: tuple


ANYTHING = AllOf(())
Query = AllOf | AnyOf | int


def _all_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(p for p in parts if p != ANYTHING))
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return ANYTHING if ANYTHING in parts else parts[0] if len(parts) == 1 else AnyOf(parts)


def _holds(strings: Iterable[str]) -> Query:
    """What texts must hold that have one of ``strings`` in them."""
    raw = [string.encode("utf-8", "surrogatepass").lower() for string in strings]
    return _any_of(_all_of(int.from_bytes(r[i : i + 3], "big") for i in range(len(r) - 2)) for r in raw)


def _characters(parts: list) -> set[str] | None:
    """The characters of a class, or None if they are many."""
    found: set[int] = set()
    for kind, value in parts:
        if kind is parser.LITERAL:
            found.add(value)
        elif kind is parser.RANGE and value[1] - value[0] < MOST_STRINGS:
            found.update(range(value[0], value[1] + 1))
        else:
            return None
    return set(map(chr, found)) if len(found) <= MOST_STRINGS else None


def _joined(left: set[str], right: set[str]) -> set[str] | None:
    return {a + b for a in left for b in right} if len(left) * len(right) <= MOST_STRINGS else None


def _part(kind: object, value: object, flags: int) -> tuple[set[str] | None, Query]:
    """All strings that a part can match if they are few, else None and what its matches hold."""
    loose = flags & re.IGNORECASE and not flags & re.ASCII  # some ASCII letters then match others outside ASCII
    if kind is parser.LITERAL:
        return (None, ANYTHING) if loose or (flags & re.IGNORECASE and value > 127) else ({chr(value)}, ANYTHING)
    if kind is parser.IN:
        return None if loose else _characters(value), ANYTHING
    if kind in (parser.AT, parser.ASSERT, parser.ASSERT_NOT):
        return {""}, ANYTHING
    if kind is parser.SUBPATTERN:
        _, added, removed, inner = value
        return _sequence(inner, (flags | added) & ~removed)
    if kind is parser.ATOMIC_GROUP:
        return _sequence(value, flags)
    if kind is parser.BRANCH:
        ways = [_sequence(way, flags) for way in value[1]]
        strings = None if any(s is None for s, _ in ways) else set().union(*(s for s, _ in ways))
        if strings is not None and len(strings) <= MOST_STRINGS:
            return strings, ANYTHING
        return None, _any_of(query if s is None else _holds(s) for s, query in ways)
    if kind in (parser.MAX_REPEAT, parser.MIN_REPEAT, parser.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, query = _sequence(inner, flags)
        if strings is None:
            return None, query if least else ANYTHING
        if (least, most) == (0, 1):
            return strings | {""}, ANYTHING
        row, times = {""}, 0
        while times < min(least, 64) and (longer := _joined(row, strings)):
            row, times = longer, times + 1
        return (row, ANYTHING) if times == most else (None, _holds(row))
    return None, ANYTHING


def _sequence(parts: Iterable, flags: int) -> tuple[set[str] | None, Query]:
    """As ``_part``, for parts one after the other."""
    row, needed, whole = {""}, [], True
    for kind, value in parts:
        strings, query = _part(kind, value, flags)
        longer = None if strings is None else _joined(row, strings)
        if longer is None:
            needed += [_holds(row), query]
            row, whole = strings or {""}, False
        else:
            row = longer
    return (row, ANYTHING) if whole else (None, _all_of([*needed, _holds(row)]))


def trigram_query(expression: str) -> Query:
    """What a text must hold to have a match of ``expression``; ``ANYTHING`` if no trigram is certain."""
    tree = parser.parse(expression)
    strings, query = _sequence(tree, tree.state.flags)
    return query if strings is None else _holds(strings)


def trigrams_of(query: Query) -> Iterator[int]:
    if isinstance(query, int):
        yield query
    else:
        for part in query.parts:
            yield from trigrams_of(part)


class Postings:
    """For each of some trigrams, the documents of a block that hold it, in rising order."""

    def __init__(self, block: Block, wanted: np.ndarray):
        """``wanted`` says for every possible trigram whether it is indexed."""
        self.n = len(block.starts) - 1
        data = lower_ascii(block.data).astype(np.uint32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        at = np.flatnonzero(wanted[codes])
        document = np.searchsorted(block.starts, at, "right") - 1
        inside = at + 3 <= block.starts[document + 1]
        entries = np.unique(codes[at[inside]].astype(np.int64) << 32 | document[inside])
        self._trigrams, self._documents = entries >> 32, entries & 0xFFFFFFFF

    def find(self, query: Query) -> np.ndarray:
        """The documents that meet ``query``."""
        if isinstance(query, int):
            a, b = np.searchsorted(self._trigrams, (query, query + 1))
            return self._documents[a:b]
        if isinstance(query, AnyOf):
            return np.unique(np.concatenate([self.find(part) for part in query.parts]))
        found = None
        for part in query.parts:
            found = self.find(part) if found is None else np.intersect1d(found, self.find(part), assume_unique=True)
            if not len(found):
                break
        return np.arange(self.n) if found is None else found
