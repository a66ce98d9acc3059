"""Whole texts as flat byte arrays, so that word and line work runs in NumPy.

A column of texts is cut into blocks of whole documents.  A block is one array of
UTF-8 bytes plus the offset at which each document starts; a document longer than
a block gets a block of its own.  Words are runs of anything but the six ASCII
white-space characters.  Spans of bytes are compared by 64-bit hashes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Shipped by value, so executors need only PySpark, NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Documents ``first`` to ``last`` (exclusive) of a column; ``starts`` has one offset more than documents."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray


def text_blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole documents of about ``max_bytes``; NULL counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield Block(first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)


def white_space(data: np.ndarray) -> np.ndarray:
    """Where the bytes are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end offset of every word, and the index of each document's first word (one entry more)."""
    apart = np.ones(len(data) + 1, bool)  # between byte i - 1 and i: no word runs across
    space = white_space(data)
    apart[1:-1] = space[:-1]
    apart[starts] = True
    begins = np.flatnonzero(~space & apart[:-1])
    apart[:-1] = space
    apart[starts] = True
    ends = np.flatnonzero(~space & apart[1:]) + 1
    return begins, ends, np.searchsorted(begins, starts)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK_BYTES, 1 << n.bit_length())
    if size not in _powers:
        _powers.clear()
        _powers[size] = tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (_BASE, _INVERSE))
    return _powers[size]


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, whatever its place in the block."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive entries."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)
