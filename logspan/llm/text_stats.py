"""Counts that describe a document's text, made in one pass over whole texts."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.llm.text_blocks import mix, span_hashes, text_blocks, white_space, window_hashes, word_spans

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = b"[#*$%&|<>]"
PUNCTUATION = b".,;:!?'\"()-"
REPEAT_WINDOW = 8
STATS = (
    "n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_upper", "n_digits", "n_punctuation", "n_exclamations", "max_word_bytes",
)


def _per_document(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set in each document."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), starts))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur before (in order of place), and which occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    again, often = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order] = same[:-1]
    often[order] = same[:-1] | same[1:]
    return again, often


def block_stats(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of ``STATS`` for every document of a block.

    ``n_dup_lines`` are lines with a word that equal an earlier line of the
    document; ``n_repeat_words`` are the words inside any eight-word window that
    occurs twice or more in it.
    """
    n = len(starts) - 1
    document = np.arange(n, dtype=np.uint64)
    begins, ends, first_word = word_spans(data, starts)
    words = np.diff(first_word)
    kinds = np.zeros(256, np.uint8)
    kinds[list(SYMBOLS[1:-1])] = 1
    kinds[65:91], kinds[48:58] = 2, 3
    kinds[list(PUNCTUATION)] = 4
    kinds[ord("!")] = 5
    kind = kinds[data]
    code_points = _per_document((data & 0xC0) != 0x80, starts)
    out = {
        "n_chars": code_points,
        "n_words": words,
        "word_chars": code_points - _per_document(white_space(data), starts),
        "n_symbols": _per_document(kind == 1, starts),
        "n_upper": _per_document(kind == 2, starts),
        "n_digits": _per_document(kind == 3, starts),
        "n_punctuation": _per_document(kind >= 4, starts),
        "n_exclamations": _per_document(kind == 5, starts),
    }

    own = mix(~document)  # keeps equal words of different documents apart
    hashes = span_hashes(data, begins, ends)
    of_word = np.repeat(own, words)
    out["n_distinct_words"] = words - _per_entry(_repeated(hashes ^ of_word)[0], first_word)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, np.repeat(np.arange(n), words), ends - begins)
    out["max_word_bytes"] = longest

    breaks = np.flatnonzero(data == 10)
    line_begins = np.sort(np.concatenate((starts[:-1], breaks + 1)), kind="stable")
    of_line = np.repeat(np.arange(n), _per_document(data == 10, starts) + 1)
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_begins)], starts[of_line + 1])
    filled = np.searchsorted(begins, line_begins) < np.searchsorted(begins, line_ends)
    lines = span_hashes(data, line_begins, line_ends) ^ own[of_line]
    out["n_lines"] = np.bincount(of_line[filled], minlength=n)
    out["n_dup_lines"] = np.bincount(of_line[filled][_repeated(lines[filled])[0]], minlength=n)

    covered = np.zeros(len(begins) + 1, np.int64)
    windows = window_hashes(hashes, REPEAT_WINDOW)
    at = np.flatnonzero(of_word[: len(windows)] == of_word[len(of_word) - len(windows) :])
    at = at[_repeated(windows[at] ^ of_word[at])[1]]
    np.add.at(covered, at, 1)
    np.add.at(covered, at + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = _per_entry(np.cumsum(covered[:-1]) > 0, first_word)
    return out


def _per_entry(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def with_text_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and the counts of ``STATS`` over the whole text.

    NULL counts as empty text, for which every count is 0.  Other columns of
    ``docs`` are not read.  Rows with a NULL or repeated id are kept as they are.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = block_stats(block.data, block.starts)
                ids = batch.column(0).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(found[name].astype(np.int64)) for name in STATS)], names=["id", *STATS]
                )

    schema = ", ".join([f"id {id_type}", *(f"{name} long" for name in STATS)])
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(stats, schema)
