"""Draw the documents that look most like a target collection, by importance weights over hashed n-grams.

Features of a text are its runs of one to three words, each put in a bucket by
its CRC-32.  A bucket's gain is the logarithm of how much more often the target
uses it than the corpus does; a document's weight is the sum over its features.
Gumbel noise from a hash of the document's key turns the highest scores into a
weighted draw without replacement that is the same on every run.

The most frequent words of the corpus go to every task with their CRC states, and
the buckets of all pairs of the first thousand of them follow from a table.
Rare words, pairs outside the table and all runs of three take their CRC directly.
Both add to the same exact totals, so the head changes the speed and never a result.
The CRC of a joined run follows from those of its parts, because appending text is
a linear map on the 32 bits of a CRC.

Defined results: a null or empty text has no features and weight zero; texts under
``min_words`` are scored but never drawn; equal scores go by key, then by any
order; rows that repeat a key each take part; empty tables give an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeacon.llm.frames import free_name, stored, table, with_struct
from logbeacon.llm.ranks import numbered
from logbeacon.llm.terms import WORD_RUNS, pieces, raw_texts

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42

#: Bounds on what is sent to every task: words of the head, their length, and the side of the table of pairs.
HEAD_WORDS = 20_000
HEAD_BYTES = 64
PAIR_WORDS = 1_000

#: A task counts so many words before it writes their counts out, and takes features of so many at a time.
COUNTED_WORDS = 500_000
BLOCK_WORDS = 200_000

#: Words whose frequencies differ by less than a 64th of a doubling enter the head together.
_FREQUENCY_STEPS = 64

FIELDS = T.StructType([T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight")])


# Appending to a CRC ------------------------------------------------------------

_DIGIT_BITS = 6
_BYTES = np.arange(256, dtype=np.uint32)


def _one_byte_on() -> np.ndarray:
    """What one more zero byte makes of each byte of a CRC: four tables of 256."""
    low = _BYTES.copy()
    for _ in range(8):
        low = np.where(low & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ low >> 1
    return np.stack([low, *(_BYTES << np.uint32(8 * k) for k in range(3))])


def _applied(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Four tables of 256 applied to the four bytes of each CRC."""
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def _byte_steps(levels: int = 6) -> list[np.ndarray]:
    """Tables for 0 to 63 zero bytes, for 0 to 63 times 64 of them, and so on."""
    same = np.stack([_BYTES << np.uint32(8 * k) for k in range(4)])
    step, out = _one_byte_on(), []
    for _ in range(levels):
        level = [same]
        for _ in range(1, 1 << _DIGIT_BITS):
            level.append(_applied(step, level[-1]))
        out.append(np.stack(level).reshape(-1))
        step = _applied(step, level[-1])
    return out


_STEPS = _byte_steps()


def _moved(crc: np.ndarray, count: np.ndarray, tables: np.ndarray) -> np.ndarray:
    at = (count & 63) << 10
    out = tables[at | crc & 255]
    for k in (1, 2, 3):
        out ^= tables[at | k << 8 | crc >> 8 * k & 255]
    return out


def appended(crc: np.ndarray, more: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts followed by others: ``more`` has the others' CRC and ``length`` their bytes."""
    out = _moved(crc.astype(np.int64), length, _STEPS[0])
    for level in range(1, len(_STEPS)):
        rest = length >> _DIGIT_BITS * level
        far = np.flatnonzero(rest)
        if not len(far):
            break
        out[far] = _moved(out[far].astype(np.int64), rest[far], _STEPS[level])
    return out ^ more


# Features ----------------------------------------------------------------------


class Vocabulary(dict):
    """Places of words in a table of CRC states: the head's for good, others for one block."""

    def __init__(self, head: list[bytes]):
        super().__init__((word, k) for k, word in enumerate(head))
        self.head = np.array([self._state(w) for w in head], dtype=np.int64).reshape(-1, 3)
        self.tail: list[tuple[int, int, int]] = []
        first = self.head[:PAIR_WORDS]
        self.paired = len(first)
        left, right = np.repeat(first[:, 0], self.paired), np.tile(first, (self.paired, 1))
        self.pairs = appended(left, right[:, 1], right[:, 2]).astype(np.uint32).reshape(self.paired, self.paired)

    @staticmethod
    def _state(word: bytes) -> tuple[int, int, int]:
        """CRC of a word, CRC of the word after a space, and the bytes of the latter."""
        return zlib.crc32(word), zlib.crc32(b" " + word), len(word) + 1

    def __missing__(self, word: bytes) -> int:
        self.tail.append(self._state(word))
        return len(self.head) + len(self.tail) - 1

    def buckets(self, words: list[bytes], owners: np.ndarray, seen: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, owners and buckets of all runs that end after the first ``seen`` words."""
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        states = np.concatenate([self.head, np.array(self.tail, dtype=np.int64).reshape(-1, 3)])
        self.tail.clear()
        alone, spaced, length = states[:, 0][at], states[:, 1][at], states[:, 2][at]
        yield 1, owners[seen:], alone[seen:] % BUCKETS
        if len(words) < 2:
            return
        frequent = at < self.paired
        known = frequent[:-1] & frequent[1:]
        run = np.empty(len(words) - 1, dtype=np.int64)
        run[known] = self.pairs[at[:-1][known], at[1:][known]]
        rare = np.flatnonzero(~known)
        run[rare] = appended(alone[rare], spaced[rare + 1], length[rare + 1])
        for size in range(2, LONGEST_RUN + 1):
            last = np.arange(size - 1, len(words))
            whole = (owners[last] == owners[last - size + 1]) & (last >= seen)
            yield size, owners[last[whole]], run[whole] % BUCKETS
            if size < LONGEST_RUN:
                run = appended(run[:-1], spaced[size:], length[size:])


def feature_blocks(texts: list[bytes], words: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, owners (positions in ``texts``) and buckets of all features, in blocks of bounded size."""
    block: list[bytes] = []
    owners: list[tuple[int, int]] = []
    seen = 0

    def whose() -> np.ndarray:
        return np.repeat(*np.array(owners, dtype=np.int64).reshape(-1, 2).T)

    for k, text in enumerate(texts):
        for piece in pieces(text, WORD_RUNS):
            block += piece
            owners.append((k, len(piece)))
            if len(block) >= BLOCK_WORDS:
                held = whose()
                yield from words.buckets(block, held, seen)
                # The last words stay, for runs that go on into the next block.
                seen = LONGEST_RUN - 1
                block, owners = block[-seen:], [(int(owner), 1) for owner in held[-seen:]]
    if block:
        yield from words.buckets(block, whose(), seen)


def frequent_words(documents: DataFrame, text: str, most: int = HEAD_WORDS) -> list[bytes]:
    """At most ``most`` words: all that reach some number of uses in all texts, most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()

        def spill() -> pa.RecordBatch:
            short = {w: n for w, n in words.items() if len(w) <= HEAD_BYTES}
            words.clear()
            return pa.RecordBatch.from_arrays([pa.array(short, pa.binary()), pa.array(short.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for raw in raw_texts(batch.column(0)):
                for piece in pieces(raw, WORD_RUNS):
                    words.update(piece)
                    if len(words) >= COUNTED_WORDS:
                        yield spill()
        yield spill()

    counts = stored(documents.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    # The driver reads how many words there are of each frequency, and then only those of the head.
    step = F.floor(F.log2("n") * _FREQUENCY_STEPS)
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    upto = list(accumulate(r["count"] for r in steps))
    least = min((r["step"] for r, n in zip(steps, upto, strict=True) if n <= most), default=None)
    if least is None:
        return []
    return [bytes(r["word"]) for r in sorted(counts.where(step >= least).collect(), key=lambda r: (-r["n"], r["word"]))]


def bucket_totals(texts: DataFrame, text: str, head: Broadcast) -> np.ndarray:
    """Features of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = Vocabulary(head.value), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, found in feature_blocks(raw_texts(batch.column(0)), words):
                total += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    for r in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    all_target, all_corpus = float(target.sum() + BUCKETS), float(corpus.sum() + BUCKETS)
    pairs = zip(target.tolist(), corpus.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for t, s in pairs], dtype=np.int64)


def weighted(documents: DataFrame, target: DataFrame, text: str, target_text: str, keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """Append a struct of ``n_words``, ``n_features`` and ``weight``; returns also its name."""
    name = free_name(documents.columns, "importance")
    head = documents.sparkSession.sparkContext.broadcast(frequent_words(documents, text))
    gains = bucket_gains(bucket_totals(target, target_text, head), bucket_totals(documents, text, head))
    built: list[Vocabulary] = []

    def compute(texts: pa.Array) -> dict[str, np.ndarray]:
        if not built:
            built.append(Vocabulary(head.value))
        rows = len(texts)
        words, features, weight = np.zeros(rows, np.int64), np.zeros(rows, np.int64), np.zeros(rows, np.int64)
        for size, owners, found in feature_blocks(raw_texts(texts), built[0]):
            runs = np.bincount(owners, minlength=rows)
            words += runs if size == 1 else 0
            features += runs
            weight += np.bincount(owners, weights=gains[found], minlength=rows).astype(np.int64)
        return {"n_words": words, "n_features": features, "weight": weight}

    return with_struct(documents, name, FIELDS, text, compute, keep), name


def importance_ranks(
    documents: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    keep: list[str] | None = None,
) -> tuple[DataFrame, str]:
    """Append a struct of ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``; returns also its name.

    ``rank`` counts the drawn documents from 1, best first, and is null for all others.
    """
    rows, name = weighted(documents, target, text, target_text, keep)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    score = F.col(name)["weight"] + F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    rows = stored(rows.withColumn(name, F.col(name).withField("score", score).withField("row", F.monotonically_increasing_id())), "weights")
    long_enough = rows.where(F.col(name)["n_words"] >= min_words)
    drawn = percent * long_enough.count() // 100
    candidates = long_enough.select(F.col(name)["score"].alias("score"), F.col(key).alias("key"), F.col(name)["row"].alias("row"))
    ranks = numbered(candidates, "place", F.desc("score"), "key", "row").where(F.col("place") < drawn)
    row, rank = (free_name(rows.columns, c) for c in ("row", "rank"))
    ranks = ranks.select(F.col("row").alias(row), (F.col("place") + 1).alias(rank))
    found = rows.join(ranks, rows[name]["row"] == F.col(row), "left")
    return found.select(*rows.columns[:-1], F.col(name).withField("rank", F.col(rank)).dropFields("row").alias(name)), name


def resample(documents: DataFrame, target: DataFrame, **options: object) -> DataFrame:
    """The drawn rows of ``documents``, with their own columns."""
    rows, name = importance_ranks(documents, target, **options)
    return rows.where(F.col(name)["rank"].isNotNull()).select(*documents.columns)


def run_importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document, drawn towards the ``benchmark`` texts."""
    rows, name = importance_ranks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return rows.select("doc_id", *[F.col(name)[c].alias(c) for c in ("n_features", "weight", "score", "rank")])
