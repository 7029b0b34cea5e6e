"""Token ids in Parquet files that can be read in part.

Documents are sorted by id and written as one row each: id, number of tokens,
position in the stream of all tokens, and the ids as a list.  The ids are
dictionary-encoded, the other columns delta-encoded; row groups and pages are
small, and Parquet's page index lets a reader with a filter on the id fetch
only the pages it needs, or the metadata without any ids.

The tokenizer folds case, and its tokens never cross ASCII white space, so a word
has the same ids wherever it stands.  Each task therefore encodes a word once and
looks it up from then on.

Defined results: a null or empty text has only the end token; rows without an
id come first; rows that repeat an id are ordered by their text; an empty table
gives an empty dataset.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeacon.llm.frames import table
from logbeacon.llm.texts import TextBlock, text_blocks
from logbeacon.session import fresh_dir

END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

#: A task remembers the ids of so many short words.
CACHE_WORDS = 600_000
CACHED_BYTES = 48

#: Marks that may close a word, none of which begins a contraction or a special token.
CLOSING_MARKS = b".,;:!?)*#$%&"

#: Latin letters end before this one; other scripts go through the whole tokenizer.
LATIN_END = "\u0250"

#: How special tokens begin; they are told apart by case, all else is not.
SPECIAL_OPENING = b"<|"

FILE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, as code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_plain(text: str) -> bool:
    """Small Latin letters only, composed."""
    return text.isalpha() and text.islower() and max(text) < LATIN_END and is_normalized("NFC", text)


class WordEncoder(dict):
    """The token ids of words, as little-endian unsigned 32-bit integers; a new word is encoded when first asked for."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        core = word if word.isalpha() else word.rstrip(CLOSING_MARKS)
        if word.isalpha() and word.islower():
            # One run of small letters: neither normalised nor split, so the merges apply to it as it stands.
            ids = _packed([t.id for t in self.model.tokenize(word.decode())])
        elif len(core) < len(word) and core[-1:].isalpha():
            # Marks after an ASCII letter are a token run of their own.
            ids = self[core] + self[word[len(core) :]]
        elif len(core) == len(word) and _is_plain(core.decode()):
            ids = _packed([t.id for t in self.model.tokenize(word.decode("latin-1").translate(_BYTE_LETTERS))])
        else:
            ids = _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHE_WORDS:
                # Frequent words are mostly met first, so the later half goes.
                for late in list(islice(reversed(self), CACHE_WORDS // 2)):
                    del self[late]
            self[word] = ids
        return ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text."""
        texts = [t if SPECIAL_OPENING in t else t.lower() for t in texts]
        return [b"".join(map(self.__getitem__, t.split())) for t in texts]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, which keeps the words it knows from task to task."""
    return WordEncoder(tokenizer_json)


def _texts(block: TextBlock) -> list[bytes]:
    raw, bounds = block.data.tobytes(), block.bounds.tolist()
    return [raw[s:e] for s, e in zip(bounds[:-1], bounds[1:], strict=True)]


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's definition, from a folder that defaults to TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode batches of ``(key, text)`` inside a task; see ``encoded`` for the columns."""
    encoder, part, at = shared_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            ids = encoder.encode(_texts(block))
            sizes = np.array([len(i) // 4 + 1 for i in ids], dtype=np.int64)
            ends = np.cumsum(sizes)
            values = np.frombuffer(end.join([*ids, b""]), dtype="<i4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ids), part, dtype=np.int32)),
                    batch.column(0).slice(block.first, len(ids)),
                    pa.array(at + ends - sizes),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values),
                ],
                names=["part", "doc_key", "start", "n_tokens", "tokens"],
            )
            at += int(ends[-1])


def encoded(documents: DataFrame, tokenizer_json: str, key: str, text: str, end_id: int) -> DataFrame:
    """``(part, key, start, n_tokens, tokens)``; ``start`` counts from the beginning of the partition."""
    source = documents.select(F.col(key).alias("doc_key"), F.col(text).alias("doc_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(batches, tokenizer_json, end_id)

    kind = source.schema["doc_key"].dataType.simpleString()
    return source.mapInArrow(run, f"part int, doc_key {kind}, start long, n_tokens long, tokens array<int>").withColumnRenamed("doc_key", key)


def write_tokens(
    documents: DataFrame, path: str, tokenizer_json: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> None:
    """Encode all texts and write them to ``path`` in ascending order of ``key``."""
    ordered = documents.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key, text)
    encoded(ordered, tokenizer_json, key, text, end_id).write.options(**FILE_OPTIONS).parquet(f"{path}/tokens")
    spark = documents.sparkSession
    # One row per written file: the tokens of all files before it.
    parts = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts.select("part", before.alias("before")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(key, start, n_tokens, tokens)``; columns not selected and pages excluded by a filter are not read."""
    rows = spark.read.parquet(f"{path}/tokens")
    return rows.join(spark.read.parquet(f"{path}/parts"), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def _checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids by the CRC-32 of their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            values, bounds = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B"), lists.offsets.to_pylist()
            sums = [zlib.crc32(values[4 * s : 4 * e]) for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], names=[*batch.schema.names[:-1], "ids_crc32"])

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of every document, read them back, and return position, length and checksum of each."""
    path = fresh_dir(spark, "tokens")
    write_tokens(table(spark, data_dir, "documents"), path, tokenizer_file(tokenizer_dir))
    return _checksums(read_tokens(spark, path).select("doc_id", "start", "n_tokens", "tokens"))
