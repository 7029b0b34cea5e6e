"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)``, works
on everything that the step before has kept, and returns a DataFrame that is
written as Parquet before the next one reads it.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbeacon.llm.frames import stored, table
from logbeacon.llm.mixing import mix_sources
from logbeacon.llm.packing import pack_texts
from logbeacon.llm.perplexity import filter_quality
from logbeacon.llm.pii import mask_personal_data
from logbeacon.llm.simhash import one_of_each

SHINGLE_WORDS = 3
MAX_BITS = 3


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are short, repetitive or outside their language's perplexity band."""
    return filter_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return one_of_each(docs, shingle=SHINGLE_WORDS, max_bits=MAX_BITS)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources by temperature; small ones repeat, none is cut."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of permitted lengths."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
