"""Fixed-size bitmaps of hashed numbers, to leave out rows before they are moved.

A bitmap says for certain that a number is not in a set, and with some error that
it is.  Its size never grows: over a very large set it lets more rows through, which
costs time but changes no result, since an exact join or comparison follows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspan.llm.text_blocks import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 1 << 26
_PER_ROW = 1 << 15  # bits in one value of Spark's bitmap functions


def bitmap(numbers: DataFrame, column: str) -> np.ndarray:
    """A bitmap of 8 MB with the bits of all ``numbers[column]`` set; they count modulo ``BITS``."""
    bit = F.pmod(F.col(column), F.lit(BITS))
    parts = numbers.groupBy(F.floor(bit / _PER_ROW).alias("part")).agg(F.bitmap_construct_agg(bit % _PER_ROW).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for row in parts.where("part is not null").toLocalIterator():
        start = row["part"] * _PER_ROW // 8
        out[start : start + _PER_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def may_hold(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """False where a number is certainly not in the set."""
    at = (numbers & np.uint64(BITS - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _scrambled(ids: pd.Series | pa.Array) -> np.ndarray:
    return mix(np.asarray(ids, np.int64).view(np.uint64))


def id_bitmap(wanted: DataFrame) -> np.ndarray:
    """A bitmap of ``wanted[id]``, to test with ``may_be_id``; NULL counts as 0."""
    scramble = F.pandas_udf(lambda ids: pd.Series(_scrambled(ids).view(np.int64)), "long")
    return bitmap(wanted.select(scramble(_filled()).alias("number")), "number")


def may_be_id(bits: np.ndarray, ids: pd.Series | pa.Array) -> np.ndarray:
    """False where an id is certainly not in the set."""
    return may_hold(bits, _scrambled(ids))


def _filled() -> Column:
    """``id`` without NULL, before pandas would turn the other ids into floats, which round large ones."""
    return F.coalesce("id", F.lit(0).cast("long"))


def where_ids(docs: DataFrame, bits: np.ndarray, keep: bool = True) -> DataFrame:
    """Rows of ``docs`` whose ``id`` may be in the ``id_bitmap``; with ``keep=False``, those whose id certainly is not.

    The two calls split ``docs`` without loss.  NULL counts as 0.
    """
    test = F.pandas_udf(lambda ids: pd.Series(may_be_id(bits, ids) == keep), "boolean")
    return docs.where(test(_filled()))
