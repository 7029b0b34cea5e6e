"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logbeacon.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written table.

    The written copy is computed once for all its readers, survives a lost
    executor and tells the optimiser its true size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, or ``wanted`` with underscores before it, whichever no column has yet."""
    used = {c.lower() for c in taken}
    while wanted.lower() in used:
        wanted = f"_{wanted}"
    return wanted


def with_struct(
    df: DataFrame,
    name: str,
    fields: T.StructType,
    text: str,
    compute: Callable[[pa.Array], dict[str, object]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Append one struct column that ``compute`` derives from a text column, batch by batch.

    ``compute`` takes the texts of an Arrow batch and returns one numpy or
    Arrow array per field.  ``keep`` names the columns passed through (all by
    default).  Extra columns never clash, because the results share one struct.
    """
    carried = df.columns if keep is None else keep
    at = len(carried)
    source = df.select(*[df[c] for c in carried], df[text].alias(free_name(carried, "input")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compute(batch.column(at))
            parts = [pa.array(found[f.name], from_pandas=False) for f in fields.fields]
            struct = pa.StructArray.from_arrays(parts, names=fields.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], struct], names=[*carried, name])

    schema = T.StructType([*(df.schema[c] for c in carried), T.StructField(name, fields)])
    return source.mapInArrow(run, schema)
