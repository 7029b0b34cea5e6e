"""Gapless numbers for the rows of a table too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbeacon.llm.frames import free_name, stored

#: ``monotonically_increasing_id`` holds the task above this bit and the row's place in it below.
_TASK_BIT = 33


def numbered(rows: DataFrame, name: str, *order: str | Column) -> DataFrame:
    """``rows`` with a column ``name``: 0, 1, 2 ... in the given order.

    Rows are sorted by ranges and written with their place in their range;
    the sizes of the ranges, one number per task, then give what comes before
    each.  Rows that the order does not tell apart are numbered in any order.
    """
    part, n, before = (free_name([*rows.columns, name], c) for c in ("part", "n", "before"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    written = stored(ordered.withColumn(name, F.monotonically_increasing_id()), "numbered")
    task = F.shiftright(F.col(name), _TASK_BIT)
    sizes = written.groupBy(task.alias(part)).agg(F.count(F.lit(1)).alias(n))
    so_far = F.sum(n).over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(part, F.coalesce(so_far, F.lit(0)).alias(before))
    # One row per task of the sort, so it may be sent to every executor.
    numbers = written.join(F.broadcast(starts), task == F.col(part))
    place = F.col(name).bitwiseAND(F.lit((1 << _TASK_BIT) - 1))
    return numbers.withColumn(name, place + F.col(before)).select(*rows.columns, name)
