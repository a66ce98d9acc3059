"""Personal data in texts: strict patterns, and a trained tagger for spellings they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual forms.  A character tagger, trained on made-up labelled examples, adds
spans in other forms, such as a phone number without a plus sign.

The tagger reads every character, in overlapping windows; where windows overlap, their
tag scores are averaged, each weighted by how far the character is from the window's
edge.  The best tag path is then found over whole texts.
"""

from __future__ import annotations

import hashlib
import random
import re
import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from logspan.llm.tagger import NOTHING, STEP, WINDOW, Tagger, characters

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
TRAINING_WINDOWS, TRAINING_STEPS = 8000, 600
READ, OVERLAP = 500, 50  # characters in a window, and shared with the next one
WINDOWS_AT_ONCE = 1000
CHARACTERS_AT_ONCE = 1 << 20
BETWEEN = -1e4  # score of every tag between two texts
_AT = r"(?:\s?@\s?|\s?[(\[](?:at|@)[)\]]\s?|\sat\s)"
_DOT = r"(?:\.|\s?[(\[](?:dot|punkt|point)[)\]]\s?|\s(?:dot|punkt|point)\s)"
_ADDRESS = re.compile(rf"(?:\S+\s){{0,2}}?\W*([\w%+-]+(?:{_DOT}[\w%+-]+)*{_AT}[\w-]+(?:{_DOT}[\w-]+)+)\W*", re.IGNORECASE)
LONGEST_ADDRESS = 320
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive); ``kind`` is an index into ``KINDS``."""

    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Searches from at sign to at sign, so long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual forms, by start and then kind."""
    found = [Span(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in m[0].split(".")):
            found.append(Span(m.start(), 1, m.end()))
    found += [Span(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def labelled_windows(n: int, random_key: int = 17) -> tuple[np.ndarray, np.ndarray]:
    """Made-up windows of text with personal data and with numbers that are none, and a tag for every character.

    Tag 0 is none; a span of kind k starts with tag 2k + 1 and goes on with 2k + 2.
    """
    draws = random.Random(random_key)
    pick, between = draws.choice, draws.randint

    def digits(k: int) -> str:
        return "".join(draws.choices("0123456789", k=k))

    def word() -> str:
        made = "".join(draws.choices("etaoinshrdlucmfwypvbgkjqxzéüñ", cum_weights=range(40, 214, 6), k=between(1, 10)))
        return pick([made, made, made, made.capitalize(), made.upper(), made + pick(",.!:;")])

    def card() -> str:
        body = pick("3456") + digits(14)
        full = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        return pick(["", " ", "-", "."]).join(full[i : i + 4] for i in range(0, 16, 4))

    def item() -> tuple[str, int]:
        plain = "".join(draws.choices("abcdefghijklmnopqrstuvwxyz", k=between(2, 9)))
        gap = pick([" ", "-", ""])
        dot = pick([" dot ", " dot ", "[dot]", "(dot)", " punkt ", " point ", "."])
        return pick([
            lambda: (plain + pick(["", ".", "_"]) + digits(between(0, 2)) + "@" + plain + pick([".com", ".org", ".net", "-mail.de"]), 0),
            lambda: (plain + pick([" @ ", "[@]", "(@)", "(at)", "[at]", " at ", " AT "]) + plain + dot + pick(["com", "org", "net", "de"]), 0),
            lambda: (".".join(str(between(0, 255)) for _ in range(4)), 1),
            lambda: (card(), 2),
            lambda: ("+" + digits(between(1, 2)) + gap + digits(3) + gap + digits(between(6, 7)), 3),
            lambda: (pick(["+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "0{}/{}{}", "00{} {} {}"]).format(digits(3), digits(3), digits(4)), 3),
            lambda: (digits(between(1, 5)), -1),
            lambda: (f"{between(1, 20)}.{digits(between(1, 2))}", -1),
            lambda: (f"20{digits(2)}-0{digits(1)}-1{digits(1)}", -1),
            lambda: ("".join(draws.choices("0123456789abcdef", k=between(16, 40))), -1),
            lambda: (digits(between(20, 30)), -1),
        ])()

    texts, tags = [], np.zeros((n, WINDOW), np.int64)
    for row in range(n):
        text, marks = "", []
        while len(text) < 2 * WINDOW:
            piece, kind = item() if draws.random() < 0.2 else (word(), -1)
            marks += [0] * len(piece) if kind < 0 else [2 * kind + 1] + [2 * kind + 2] * (len(piece) - 1)
            text, marks = text + piece + " ", [*marks, 0]
        start = between(0, WINDOW)
        texts.append(text[start : start + WINDOW])
        tags[row] = marks[start : start + WINDOW]
    return characters(texts), tags


@cache
def train_tagger() -> Tagger:
    """A tagger fitted on ``TRAINING_WINDOWS`` made-up windows, the same on every run."""
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.fit(*labelled_windows(TRAINING_WINDOWS), steps=TRAINING_STEPS)
    return tagger


def _fitting(kind: int, text: str) -> tuple[int, int] | None:
    """Where in a tagged stretch its personal data lies; None if it cannot be of that kind.

    Before an address in words, the tagger may take up to two words too many.
    """
    if kind == 0:
        found = _ADDRESS.fullmatch(text) if len(text) <= LONGEST_ADDRESS else None
        return found and found.span(1)
    n = len(_digits(text))
    fits = (text.count(".") == 3 and n >= 4, 14 <= n <= 19 and luhn(_digits(text)), 7 <= n <= 15)[kind - 1]
    return (0, len(text)) if fits else None


def _tag_scores(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, tagger: Tagger) -> np.ndarray:
    """Scores (tag, position) of every character of the texts that lie in ``codes``; places between texts have no tag."""
    scores = np.zeros((tagger.n_tags, len(codes)), np.float32)
    counts = np.where(lengths > 0, np.maximum(1, -(-(lengths - OVERLAP) // (READ - OVERLAP))), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = starts[text] + nth * (READ - OVERLAP)
    sizes = np.minimum(READ, starts[text] + lengths[text] - begins)
    rising = np.arange(1, OVERLAP + 1, dtype=np.float32) / (OVERLAP + 1)
    order = np.argsort(-sizes, kind="stable")
    filled = np.concatenate((codes, np.full(READ, NOTHING)))
    for first in range(0, len(order), WINDOWS_AT_ONCE):
        part = order[first : first + WINDOWS_AT_ONCE]
        place = np.arange(-(-sizes[part[0]] // STEP) * STEP)
        windows = np.lib.stride_tricks.sliding_window_view(filled, len(place))[begins[part]]
        windows[place >= sizes[part, None]] = NOTHING
        for window, found in zip(part, np.ascontiguousarray(tagger.scores(windows).transpose(0, 2, 1)), strict=True):
            found = found[:, : sizes[window]]
            if nth[window]:
                found[:, :OVERLAP] *= rising
            if nth[window] + 1 < counts[text[window]]:
                found[:, -OVERLAP:] *= rising[::-1]
            scores[:, begins[window] : begins[window] + sizes[window]] += found
    between = np.ones(len(codes), bool)
    for start, length in zip(starts, lengths, strict=True):
        between[start : start + length] = False
    scores[1:, between] = BETWEEN
    return scores


def _tag_runs(codes: np.ndarray, scores: np.ndarray, tagger: Tagger) -> Iterator[tuple[int, np.ndarray]]:
    """The parts of the best tag path that may hold tags, each with the position where it starts.

    A span is on the best path only if its scores, with the most that transitions can
    add, beat those of having no tag there.  Where no span around a place can do so, the
    place has no tag; the path is searched for between such places, unless what lies
    there has neither an at sign, an "at" nor the four digits that a span of any kind needs.
    """
    follow = tagger.weights["follow"]
    unsure = np.zeros(scores.shape[1], bool)
    for first in range(1, tagger.n_tags, 2):
        own, others = [first, first + 1], np.delete(np.arange(tagger.n_tags), [first, first + 1])
        start = max(0, follow[first, first + 1] - follow[first + 1, first + 1])
        inner = max(follow[first + 1, first + 1], follow[own, first].max() + start) - follow[0, 0]
        before = (follow[np.ix_(others, own)] - follow[others, :1]).max()
        after = (follow[np.ix_(own, others)] - follow[0, others]).max()
        lead = np.cumsum(np.maximum(scores[first], scores[first + 1]) - scores[0] + inner, dtype=np.float64)
        lowest = np.minimum.accumulate(np.concatenate(([0.0], lead[:-1])))
        unsure |= np.maximum.accumulate(lead[::-1])[::-1] - lowest > inner - start - before - after - 0.01
    unsure &= scores[1] > BETWEEN
    edges = np.flatnonzero(np.diff(unsure)) + 1
    lower = codes | 32
    apart = (lower < ord("a")) | (lower > ord("z"))
    worth = 1 * ((codes >= ord("0")) & (codes <= ord("9"))) + 4 * (codes == ord("@"))
    worth[1:-2] += 4 * (apart[:-3] & (lower[1:-2] == ord("a")) & (lower[2:-1] == ord("t")) & apart[3:])
    worth = np.cumsum(worth)
    begins, ends = edges.reshape(-1, 2)[worth[edges[1::2] - 1] - worth[edges[::2] - 1] >= 4].T
    sizes = ends - begins
    order = np.argsort(-sizes, kind="stable")
    while len(order):
        width = sizes[order[0]] + 2
        part, order = np.split(order, [max(1, (1 << 19) // width)])
        place = np.arange(-1, width - 1)
        inside = (place >= 0) & (place < sizes[part, None])
        paths = tagger.best_path(scores.T[np.where(inside, begins[part, None] + place, 0)])[:, 1:]
        for run in np.flatnonzero(paths.any(1)):
            yield int(begins[part[run]]), paths[run]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans in each text; spans that cannot be of their kind are left out."""
    found: list[list[Span]] = [[] for _ in texts]
    ends = np.cumsum([len(text) for text in texts])
    for portion in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // CHARACTERS_AT_ONCE)) + 1):
        # One place before, between and after the texts keeps them apart.
        lengths = np.array([len(texts[i]) for i in portion], np.int64)
        starts = np.cumsum(lengths + 1) - lengths
        codes = characters(["\n".join(["", *(texts[i] for i in portion), "\n\n"])])[0]
        for begin, path in _tag_runs(codes, _tag_scores(codes, starts, lengths, tagger), tagger):
            row = int(np.searchsorted(starts, begin, "right")) - 1
            i, offset = portion[row], begin - int(starts[row])
            kinds = (path + 1) // 2
            goes_on = (path > 0) & (path % 2 == 0) & (kinds == np.concatenate(([0], kinds[:-1])))
            heads = np.flatnonzero((kinds > 0) & ~goes_on)
            tails = np.flatnonzero((kinds > 0) & ~np.concatenate((goes_on[1:], [False]))) + 1
            for start, end in zip(heads.tolist(), tails.tolist(), strict=True):
                kind = int(kinds[start]) - 1
                if where := _fitting(kind, texts[i][offset + start : offset + end]):
                    found[i].append(Span(offset + start + where[0], kind, offset + start + where[1]))
    return found


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans, and these with the tagger's spans that touch none of them."""
    out = []
    for base, more in zip(map(pattern_spans, texts), tagged_spans(texts, tagger), strict=True):
        free = [s for s in more if not any(s.start < b.end and b.start < s.end for b in base)]
        out.append((base, sorted(base + free)))
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, pattern matches per kind, base_sha256 over them, and ``spans``, which has the tagger's too.

    Spans read ``kind:start:end`` in characters, by start and then kind, joined by
    commas.  NULL counts as empty text.  Other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                found = all_spans([text or "" for text in part.column(1).to_pylist()], tagger)
                counts = [pa.array([sum(s.kind == k for s in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
                digests = [hashlib.sha256(",".join(map(str, base)).encode()).hexdigest() for base, _ in found]
                spans = [",".join(map(str, every)) for _, every in found]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array(digests, pa.string()), pa.array(spans, pa.string())], names=names)

    names = ["id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return docs.select(id_col, text_col).mapInArrow(find, schema).withColumnRenamed("id", id_col)


def mask_personal_data(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets, as in ``<email>``; NULL texts stay NULL."""
    at = docs.columns.index(text_col)

    def masked(text: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return text
        out, end = [], 0
        for span in spans:
            if span.start >= end:
                out += [text[end : span.start], f"<{KINDS[span.kind]}>"]
            end = max(end, span.end)
        return "".join([*out, text[end:]])

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                texts = part.column(at).to_pylist()
                found = all_spans([text or "" for text in texts], tagger)
                column = pa.array([masked(t, spans) for t, (_, spans) in zip(texts, found, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([column if i == at else c for i, c in enumerate(part.columns)], names=part.schema.names)

    return docs.mapInArrow(mask, docs.schema)
