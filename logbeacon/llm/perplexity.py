"""Quality rules: simple counts per document, and perplexity under a model of the corpus.

Each language has a byte n-gram model with modified Kneser-Ney smoothing.  Spark
counts the n-grams of all documents; the smoothed probabilities are kept in
arrays sorted by hash, small enough to send to every task.  A document is
rejected when the counts show it to be too short or repetitive, or when its
perplexity under its language's model lies outside the band of that language.

Defined results: a null or empty text has no words and fails the counting
rules; documents without a language share one model and band; an empty table gives an
empty result; repeated rows are each judged, alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeacon.llm.frames import free_name, stored, table, with_struct
from logbeacon.llm.texts import IS_CHAR_START, IS_SPACE, TextBlock, mix, span_hashes, text_blocks, word_spans

ORDER = 5
#: An n-gram enters its language's model when it occurs at least (bytes of the
#: language) ** (2/3) / DETAIL times, and at least twice: one seen
#: once would only make its own text probable.  The model so grows with the language, whatever
#: else the corpus holds, yet no order has more than DETAIL times the cube root of the
#: language's bytes as entries: 0.9 million at 100 MB, 93 million at 100 TB.
DETAIL = 2000.0

#: An n-gram is one integer: its bytes in the low bits, the number of its language above.
_BYTES_BITS = 8 * ORDER

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: A language's band reaches from LOWER to UPPER times its median bits per byte.
LOWER, UPPER = 0.5, 1.6

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURE_FIELDS = T.StructType([*(T.StructField(c, T.LongType()) for c in MEASURES), T.StructField("bits", T.DoubleType())])


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: is it found more than once in its document; is it an equal of an earlier one."""
    key = mix(hashes + mix(doc.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), dtype=bool)
    again[order[1:]] = same
    twice = again.copy()
    twice[order[:-1]] |= same
    return twice, again


def measure_block(block: TextBlock) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated 3-word windows, per document."""
    data, n = block.data, block.n_docs
    starts, ends = word_spans(block)
    if not len(starts):
        return {c: np.zeros(n, np.int64) for c in MEASURES} | {"n_symbols": block.per_doc(_SYMBOL[data])}
    doc = block.doc_of(starts)
    words = span_hashes(data, starts, ends)

    # Windows of three words inside one document, and the words they cover.
    window = doc[2:] == doc[:-2] if len(doc) > 2 else np.zeros(0, dtype=bool)
    covered = np.zeros(len(starts), dtype=bool)
    if window.any():
        at = np.flatnonzero(window)
        twice, _ = _repeats(doc[at], mix(mix(words[at]) + words[at + 1]) + words[at + 2])
        for step in range(3):
            covered[at[twice] + step] = True

    # Lines with a word: each starts after a line feed or at its document's start.
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.union1d(block.bounds[:-1][np.diff(block.bounds) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)]
    line_ends = np.minimum(next_break, block.bounds[block.doc_of(line_starts) + 1])
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_doc = block.doc_of(line_starts[full])
    _, again = _repeats(line_doc, span_hashes(data, line_starts[full], line_ends[full]))

    return {
        "n_words": np.bincount(doc, minlength=n),
        "word_chars": block.per_doc(~IS_SPACE[data] & IS_CHAR_START[data]),
        "n_symbols": block.per_doc(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_doc[again], minlength=n),
        "n_repeat_words": np.bincount(doc[covered], minlength=n),
    }


def _failed(n_words, n_repeat_words):
    """The counting rules, for numpy arrays and Spark columns alike."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def grams(block: TextBlock, order: int = ORDER) -> np.ndarray:
    """For each byte, it and the ``order - 1`` bytes before it in its document as one integer, newest lowest."""
    data = block.data
    out = data.astype(np.uint64)
    for back in range(1, order):
        out[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    # The first bytes of a document see nothing of the one before.
    for back in range(1, order):
        first = block.bounds[:-1] + back - 1
        first = first[first < block.bounds[1:]]
        out[first] &= np.uint64((1 << (8 * back)) - 1)
    return out


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def numbers(tongues: pa.Array, languages: pa.Array) -> np.ndarray:
    """The place of each document's language in ``languages``."""
    return pc.index_in(tongues, value_set=languages).to_numpy(zero_copy_only=False).astype(np.uint64)


def language_grams(block: TextBlock, number: np.ndarray) -> np.ndarray:
    """The n-grams of a block, each with the number of its document's language; ``number`` is that of a whole batch."""
    mine = number[block.first : block.first + block.n_docs] << np.uint64(_BYTES_BITS)
    return grams(block) | np.repeat(mine, np.diff(block.bounds))


def _count_grams(batches: Iterator[pa.RecordBatch], languages: pa.Array) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of a partition's documents, one row per n-gram and language."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        number = numbers(batch.column(1), languages)
        for block in text_blocks(batch.column(0)):
            if len(block.data):
                parts.append(np.unique(language_grams(block, number), return_counts=True))
            if len(parts) > 8:
                parts = [_merge(parts)]
    if parts:
        keys, counts = _merge(parts)
        for lo in range(0, len(keys), 100_000):
            cut = slice(lo, lo + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(keys[cut].view(np.int64)), pa.array(counts[cut])], names=["gram", "n"])


@dataclass
class HashArrays:
    """Values by 64-bit key, in arrays sorted by the key's hash; a table of leading bits starts each search."""

    hashes: np.ndarray
    values: np.ndarray
    first: np.ndarray
    shift: int

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> HashArrays:
        hashes = mix(keys)
        order = np.argsort(hashes)
        bits = max(4, int(len(keys)).bit_length() + 1)
        first = np.searchsorted(hashes[order], np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        # A last entry that equals no key but zero's ends each search.
        return cls(
            np.append(hashes[order], np.uint64(2**64 - 1)), np.append(values[order], 0).astype(np.float32),
            first.astype(np.int32), 64 - bits,
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether it has one."""
        wanted = mix(keys)
        at = self.first[wanted >> np.uint64(self.shift)]
        seen = self.hashes[at]
        behind = np.flatnonzero(seen < wanted)
        while len(behind):
            at[behind] += 1
            seen[behind] = now = self.hashes[at[behind]]
            behind = behind[now < wanted[behind]]
        return self.values[at], seen == wanted


def _suffix(size: int) -> int:
    """The bits that hold an n-gram's language and its newest ``size`` bytes."""
    return (-1 << _BYTES_BITS) | ((1 << (8 * size)) - 1)


@dataclass
class ByteModel:
    """Bits of each stored n-gram, and of backing off from each stored context, by order, for all languages."""

    grams: list[HashArrays]
    contexts: list[HashArrays]
    languages: pa.Array

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """The cost in bits of each n-gram's newest byte after its older ones."""
        out = np.zeros(len(keys), dtype=np.float32)
        todo = np.arange(len(keys))
        for order in range(len(self.grams), 0, -1):
            value, hit = self.grams[order - 1].find(keys)
            out[todo] += np.where(hit, value, 0)
            todo, keys = todo[~hit], keys[~hit]
            if not len(todo):
                return out
            back, known = self.contexts[order - 1].find(keys >> np.uint64(8))
            out[todo] += np.where(known, back, 0)
            keys = keys & np.uint64(_suffix(order - 1) % (1 << 64))
        out[todo] += 8
        return out


def _discounts(seen: dict[int, int]) -> np.ndarray:
    """The three discounts of modified Kneser-Ney from how many n-grams were seen 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = (max(1, seen.get(i, 0)) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def _tongue(language: str | None) -> Column:
    """The language of a document; those without one share the empty name."""
    return F.coalesce(F.col(language).cast("string"), F.lit("")) if language else F.lit("")


def fit(documents: DataFrame, text: str = "text", language: str | None = None, detail: float = DETAIL) -> ByteModel:
    """Count the corpus on Spark and smooth the counts of each language's frequent n-grams.

    Continuation counts, context totals and discounts come from all n-grams;
    only what ``detail`` admits is brought together for the model.
    """
    tongues = documents.select(_tongue(language).alias("tongue"))
    languages = tongues.distinct().orderBy("tongue").toArrow()["tongue"].combine_chunks()
    counted = documents.select(text, _tongue(language).alias("tongue")).mapInArrow(
        lambda batches: _count_grams(batches, languages), "gram long, n long"
    )
    level = stored(counted.groupBy("gram").agg(F.sum("n").alias("n")).withColumn("mass", F.col("n")), "grams")
    number = F.shiftright("gram", _BYTES_BITS).alias("number")
    least = F.greatest(F.lit(2.0), F.pow(F.sum("mass"), 2 / 3) / detail)
    limits = stored(level.groupBy(number).agg(least.alias("least")), "limits")
    tables = {ORDER: level}
    for size in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit(_suffix(size))).alias("gram")
        # A shorter n-gram counts once for every byte found before it.
        level = stored(level.groupBy(suffix).agg(F.count("*").alias("n"), F.sum("mass").alias("mass")), "grams")
        tables[size] = level

    def frequent(rows: DataFrame, key: str, bits: int) -> DataFrame:
        """The rows whose mass reaches the limit of their language."""
        mine = F.shiftright(key, bits) == F.col("number")
        return rows.join(F.broadcast(limits), mine).where("mass >= least").drop("mass", "number", "least")

    stored_grams, stored_contexts = [], []
    below_keys = np.arange(len(languages), dtype=np.uint64) << np.uint64(_BYTES_BITS)
    below = np.full(len(languages), 1 / 256)
    for size in range(1, ORDER + 1):
        rows = tables[size]
        seen: list[dict[int, int]] = [{} for _ in range(len(languages))]
        for r in rows.where("n <= 4").groupBy(number, "n").agg(F.count("*").alias("k")).collect():
            seen[r["number"]][r["n"]] = r["k"]
        discount = np.array([_discounts(s) for s in seen]).reshape(-1, 4)
        ctx = rows.groupBy(F.shiftright("gram", 8).alias("ctx")).agg(
            F.sum("n").alias("n"), *(F.count_if(F.least("n", F.lit(3)) == i).alias(f"n{i}") for i in (1, 2, 3)), F.sum("mass").alias("mass")
        )
        ctx = frequent(ctx, "ctx", _BYTES_BITS - 8).toArrow()
        kept = frequent(rows, "gram", _BYTES_BITS).select("gram", "n").toArrow()
        ctx_keys = ctx["ctx"].to_numpy().view(np.uint64)
        by_key = np.argsort(ctx_keys)
        ctx_keys, total = ctx_keys[by_key], ctx["n"].to_numpy()[by_key]
        off = discount[ctx_keys >> np.uint64(_BYTES_BITS - 8)]
        spare = sum(off[:, i] * ctx[f"n{i}"].to_numpy()[by_key] for i in (1, 2, 3)) / np.maximum(total, 1)
        keys, n = kept["gram"].to_numpy().view(np.uint64), kept["n"].to_numpy()
        by_key = np.argsort(keys)
        keys, n = keys[by_key], n[by_key]
        at = np.searchsorted(ctx_keys, keys >> np.uint64(8))
        shorter = np.searchsorted(below_keys, keys & np.uint64(_suffix(size - 1) % (1 << 64)))
        off = discount[keys >> np.uint64(_BYTES_BITS), np.minimum(n, 3)]
        p = (n - off) / total[at] + spare[at] * below[shorter] if len(keys) else np.zeros(0)
        stored_grams.append(HashArrays.build(keys, -np.log2(p)))
        stored_contexts.append(HashArrays.build(ctx_keys, -np.log2(np.clip(spare, 1e-9, 1))))
        below_keys, below = keys, p
    return ByteModel(stored_grams, stored_contexts, languages)


def measured(documents: DataFrame, name: str, text: str = "text", language: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """Append the counts of each text, and its bits per byte under its language's model, as one struct column."""
    model = documents.sparkSession.sparkContext.broadcast(fit(documents, text, language))
    both = free_name(documents.columns, "both")
    documents = documents.withColumn(both, F.struct(F.col(text).alias("text"), _tongue(language).alias("tongue")))

    def compute(rows: pa.StructArray) -> dict[str, np.ndarray]:
        texts, tongues = rows.flatten()
        number, found = numbers(tongues, model.value.languages), []
        for block in text_blocks(texts):
            bits = block.per_doc_sum(model.value.bits(language_grams(block, number)))
            found.append(measure_block(block) | {"bits": bits / np.maximum(np.diff(block.bounds), 1)})
        return {c: np.concatenate([f[c] for f in found]) if found else np.zeros(0) for c in MEASURE_FIELDS.names}

    return with_struct(documents, name, MEASURE_FIELDS, both, compute, keep)


def judged(documents: DataFrame, text: str = "text", language: str = "lang", keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """Append a struct of counts, bits per byte, ``base_failed`` and ``kept``; returns also the struct's name."""
    carried = list(dict.fromkeys([*(documents.columns if keep is None else keep), language]))
    name = free_name(documents.columns, "quality")
    rows = stored(measured(documents, name, text, language, carried), "quality")
    tongue = _tongue(language).alias(free_name(rows.columns, "tongue"))
    rows = rows.withColumn(name, F.col(name).withField("base_failed", _failed(F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words"))))
    middle = free_name(rows.columns, "middle")
    bands = stored(
        rows.where(~F.col(f"{name}.base_failed")).groupBy(tongue)
        .agg(F.percentile_approx(f"{name}.bits", 0.5, 10_000).alias(middle)),
        "bands",
    )
    key = bands.columns[0]
    joined = rows.join(bands, _tongue(language) == bands[key], "left")
    inside = F.col(f"{name}.bits").between(LOWER * F.col(middle), UPPER * F.col(middle))
    kept = ~F.col(f"{name}.base_failed") & F.coalesce(inside, F.lit(False))
    return joined.withColumn(name, F.col(name).withField("kept", kept)).drop(key, middle), name


def filter_quality(documents: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The rows of ``documents`` whose text passes the counting rules and its language's band."""
    rows, name = judged(documents, text, language)
    return rows.where(F.col(f"{name}.kept")).select(*documents.columns)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and counts of every document."""
    rows, name = judged(table(spark, data_dir, "documents"), keep=["doc_id"])
    return rows.select(
        "doc_id", *(f"{name}.{c}" for c in MEASURES), f"{name}.base_failed", f"{name}.kept",
        F.col(f"{name}.bits").alias("bits_per_byte"), F.pow(F.lit(2.0), f"{name}.bits").alias("perplexity"),
    )
