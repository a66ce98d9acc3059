"""Running totals over the rows of a key, without one task per key."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(
    rows: DataFrame,
    keys: list[str],
    block: list[str],
    order: list[str | Column],
    columns: dict[str, Column],
    total: Callable[[Column], Column] = F.sum,
    plus: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """``rows`` with the running total of each of ``columns`` over the rows of a key, the row itself included.

    ``block`` cuts the rows of a key into stretches that follow each other, in the
    order of ``block`` and inside it in that of ``order``.  Totals run inside every
    block, and what the blocks before it add up to is joined on, so a key with very many
    rows spreads over tasks; only one row per block meets in a task.  ``plus`` joins two
    totals.  ``rows`` is read twice.  Rows with a NULL key or block are left out.
    """
    inside = Window.partitionBy(*keys, *block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, *block).agg(*[total(value).alias(name) for name, value in columns.items()])
    before = sums.select(*keys, *block, *[total(F.col(name)).over(earlier).alias(f"_{name}_before") for name in columns])
    local = rows.withColumns({name: total(value).over(inside) for name, value in columns.items()})
    joined = local.join(before, [*keys, *block])
    whole = {name: F.coalesce(plus(F.col(name), F.col(f"_{name}_before")), F.col(name)) for name in columns}
    return joined.withColumns(whole).drop(*[f"_{name}_before" for name in columns])
