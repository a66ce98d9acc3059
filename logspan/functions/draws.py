"""Repeatable uniform draws for data generation, and strings drawn from a pattern template.

A draw is a pure function of (key, id, salt): xxhash64 of the three, mapped to
[0, 1).  Rows therefore do not depend on partitioning or on which task makes them.

A pattern template is a small regular expression of the shape the generator
injects: a sequence of character classes ``[a-c]``, literal characters and one
level of groups of alternatives ``(A|B)``, each optionally repeated ``{m}``,
``{m,n}`` or ``?``.  Unbounded repeats are rejected.  The template is read once
on the driver into a Spark expression; every character is drawn on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(key: Column, row_id: Column, salt: Column | int) -> Column:
    """double in [0, 1), fixed by (key, row_id, salt)."""
    s = F.lit(salt) if isinstance(salt, int) else salt
    return F.pmod(F.xxhash64(key, row_id, s), F.lit(2**53)).cast("double") / _TWO_53


def pick(u: Column, n: Column | int) -> Column:
    """int in [0, n) from a uniform draw."""
    nn = F.lit(n) if isinstance(n, int) else n
    return F.least(F.floor(u * nn), nn - 1).cast("int")


class PatternTemplateError(ValueError):
    """The pattern is not a supported template."""


@dataclass
class _Atom:
    chars: str | None = None  # a class or literal: the allowed characters
    alts: list[list[_Atom]] = field(default_factory=list)  # a group: its alternatives
    lo: int = 1
    hi: int = 1


def _class_chars(body: str) -> str:
    out, i = [], 0
    while i < len(body):
        c = body[i]
        if c == "\\" and i + 1 < len(body):
            c = body[i + 1]
            i += 1
        if i + 2 < len(body) and body[i + 1] == "-":
            end = body[i + 2]
            if ord(end) < ord(c):
                raise PatternTemplateError(f"bad range {c}-{end}")
            out.extend(chr(x) for x in range(ord(c), ord(end) + 1))
            i += 3
        else:
            out.append(c)
            i += 1
    if not out:
        raise PatternTemplateError("empty character class")
    return "".join(dict.fromkeys(out))


_QUANT = re.compile(r"\{(\d+)(?:,(\d+))?\}|\?")


def _parse_seq(p: str, i: int, depth: int) -> tuple[list[_Atom], int]:
    seq: list[_Atom] = []
    while i < len(p) and p[i] not in "|)":
        c = p[i]
        if c == "[":
            j = p.find("]", i + 1)
            if j < 0:
                raise PatternTemplateError("unclosed character class")
            atom, i = _Atom(chars=_class_chars(p[i + 1 : j])), j + 1
        elif c == "(":
            if depth > 0:
                raise PatternTemplateError("nested groups are not supported")
            alts, i = [], i + 1
            if p.startswith("?:", i):
                i += 2
            while True:
                alt, i = _parse_seq(p, i, depth + 1)
                alts.append(alt)
                if i >= len(p):
                    raise PatternTemplateError("unclosed group")
                if p[i] == ")":
                    i += 1
                    break
                i += 1
            atom = _Atom(alts=alts)
        elif c in "*+.^$":
            raise PatternTemplateError(f"unsupported pattern element {c!r}")
        else:
            if c == "\\" and i + 1 < len(p):
                i += 1
                c = p[i]
            atom, i = _Atom(chars=c), i + 1
        m = _QUANT.match(p, i)
        if m:
            if m.group(0) == "?":
                atom.lo, atom.hi = 0, 1
            else:
                atom.lo = int(m.group(1))
                atom.hi = int(m.group(2)) if m.group(2) is not None else atom.lo
                if atom.hi < atom.lo:
                    raise PatternTemplateError("repeat range upside down")
            i = m.end()
        seq.append(atom)
    return seq, i


def parse_template(pattern: str) -> list[_Atom]:
    seq, i = _parse_seq(pattern, 0, 0)
    if i != len(pattern):
        raise PatternTemplateError(f"unexpected {pattern[i]!r} at {i}")
    return seq


def _char_of(chars: str, u: Column) -> Column:
    return F.substring(F.lit(chars), pick(u, len(chars)) + 1, 1)


def _atom_once(atom: _Atom, key: Column, row_id: Column, salt: Column) -> Column:
    """One occurrence of an atom; ``salt`` is a unique int Column for this occurrence."""
    if atom.chars is not None:
        return _char_of(atom.chars, uniform(key, row_id, salt * 64))
    choice = pick(uniform(key, row_id, salt * 64 + 1), len(atom.alts))
    out = None
    for a, alt in enumerate(atom.alts):
        parts = [
            _char_of(inner.chars, uniform(key, row_id, salt * 64 + 2 + j))
            for j, inner in enumerate(alt)
            if _require_single(inner)
        ]
        text = F.concat(*parts) if parts else F.lit("")
        out = F.when(choice == a, text) if out is None else out.when(choice == a, text)
    return out


def _require_single(atom: _Atom) -> bool:
    if atom.chars is None or atom.lo != 1 or atom.hi != 1:
        raise PatternTemplateError("inside a group only single characters or classes are supported")
    return True


def _occurrence(atom: _Atom, key: Column, row_id: Column, base: int):
    def make(k: Column) -> Column:
        return _atom_once(atom, key, row_id, (F.lit(base) + k).cast("long"))

    return make


def template_string(pattern: str, key: Column, row_id: Column, salt_base: int = 1_000) -> Column:
    """string: one random string matching ``pattern`` in full, fixed by (key, row_id)."""
    pieces = []
    for n, atom in enumerate(parse_template(pattern)):
        base = salt_base + n * 1_000
        reps = atom.lo + pick(uniform(key, row_id, base), atom.hi - atom.lo + 1)
        body = F.transform(F.sequence(F.lit(1), F.greatest(reps, F.lit(1))), _occurrence(atom, key, row_id, base))
        pieces.append(F.when(reps == 0, F.lit("")).otherwise(F.array_join(body, "")))
    return F.concat(*pieces) if pieces else F.lit("")
