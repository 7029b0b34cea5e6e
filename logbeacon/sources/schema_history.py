"""The columns that a stored table has gained over time, kept beside the table.

Every write first records columns that the table did not have.  A reader then
knows the whole layout from a few lines of text, where it would otherwise open
the footer of every file, and text formats keep their column types.

The history of ``<table>`` is the folder ``<table>.schemas``, with one line per
change.  Lines are only ever added, and the layout is the union of them, so
writers that widen a table at the same time do not undo each other.  A column
keeps its type: rows that would change it are refused before any is written.

Defined results: all columns are nullable; names are matched without regard to
case; a failed write may leave a column that is NULL in every row.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeacon.schema import nullable

#: A line that starts afresh makes all earlier ones void: the table was replaced as a whole.
_LINE = "added_at timestamp, afresh boolean, layout string"


def _folder(path: str) -> str:
    return f"{path.rstrip('/')}.schemas"


def _is_absent(exc: AnalysisException) -> bool:
    return exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def union_of(layouts: Iterable[T.StructType]) -> T.StructType:
    """All columns of some layouts, in order of appearance; ValueError when one changes its type."""
    fields: dict[str, T.StructField] = {}
    for layout in layouts:
        for field in nullable(layout).fields:
            known = fields.setdefault(field.name.lower(), field)
            if known.dataType != field.dataType:
                was, new = known.dataType.simpleString(), field.dataType.simpleString()
                raise ValueError(f"column {field.name!r} is stored as {was} and cannot become {new}")
    return T.StructType([T.StructField(f.name, f.dataType) for f in fields.values()])


def recorded_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The layout of a stored table by its history; None when it has none."""
    try:
        lines = spark.read.schema(_LINE).json(_folder(path)).collect()
    except AnalysisException as exc:
        if _is_absent(exc):
            return None
        raise
    start = max((r["added_at"] for r in lines if r["afresh"]), default=None)
    valid = [r for r in lines if start is None or r["added_at"] >= start]
    valid.sort(key=lambda r: (r["added_at"], r["layout"]))
    return union_of(T.StructType.fromJson(json.loads(r["layout"])) for r in valid) if valid else None


def stored_schema(spark: SparkSession, path: str, fmt: str | None = None) -> T.StructType | None:
    """The layout of a stored table by the footers of all its files; None when there are none."""
    try:
        return nullable(spark.read.option("mergeSchema", "true").load(path, format=fmt).schema)
    except AnalysisException as exc:
        if _is_absent(exc):
            return None
        raise


def record_schema(rows: DataFrame, path: str, fmt: str | None = None, afresh: bool = False) -> None:
    """Note the columns of ``rows`` before they are written to the table at ``path``.

    A table that was written without a history gets one from its footers, once.
    """
    spark = rows.sparkSession
    known = None if afresh else recorded_schema(spark, path)
    new = []
    if known is None and not afresh and (found := stored_schema(spark, path, fmt)):
        known = found
        new.append(found)
    if known is None or len(union_of([known, rows.schema])) > len(known):
        new.append(nullable(rows.schema))
    if new:
        line = spark.createDataFrame([(afresh, union_of(new).json())], "afresh boolean, layout string")
        line.select(F.current_timestamp().alias("added_at"), "*").coalesce(1).write.mode("append").json(_folder(path))
