"""SimHash near-duplicates: fingerprints of word shingles, compared around the anchors of a covering code.

A 64-bit fingerprint is read as four parts of 16 bits.  Two fingerprints that
differ in at most three bits differ in at most one bit on some pair of parts,
so each of the six pairs of parts is searched for a distance of one.

On such a 32-bit word the anchors are the codewords of the perfect Hamming code
of length 31, with the last bit as it is.  The code covers every word within
radius one.  A fingerprint lives at its nearest anchor and is copied to every
anchor within covering radius plus threshold, that is two, which always includes
the home of any fingerprint within the threshold.  Each anchor then compares
the fingerprints at home there with the copies sent to it.

Equal fingerprints are compared once, whatever the number of their documents.
At most 43,744 fingerprints lie within three bits of another, so links between
different fingerprints cannot grow with the square of a group.

Defined results: a null or empty text has fingerprint zero; rows that repeat an
id share its group only if their fingerprints do; a group made of rows without
an id has no component id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeacon.llm.components import smallest_members
from logbeacon.llm.frames import free_name, stored, table, with_struct
from logbeacon.llm.texts import IS_SPACE, TextBlock, text_blocks, word_spans

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SLICE = 50_000

PRINT_FIELDS = T.StructType([T.StructField("fingerprint", T.LongType())])


def _single_spaced(block: TextBlock) -> TextBlock:
    """The lower-cased words of each document, with one space after each."""
    data = _LOWER[block.data]
    space = IS_SPACE[data]
    after_word = np.zeros(len(data), dtype=bool)
    after_word[1:] = space[1:] & ~space[:-1]
    # White space that opens a document follows no word of it.
    opening = block.bounds[:-1][np.diff(block.bounds) > 0]
    after_word[opening] = False
    keep = ~space | after_word
    data = np.where(space, np.uint8(0x20), data)[keep]
    total = np.concatenate([[0], np.cumsum(keep)])
    return TextBlock(block.first, data, total[block.bounds])


def block_fingerprints(block: TextBlock, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """One unsigned 64-bit fingerprint per document."""
    n = block.n_docs
    out = np.zeros(n, dtype=np.uint64)
    if not len(block.data):
        return out
    plain = _single_spaced(block)
    starts, ends = word_spans(plain)
    if not len(starts):
        return out
    words = np.bincount(plain.doc_of(starts), minlength=n)
    first = np.cumsum(words) - words
    shingles = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(n), shingles)
    begin = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[doc]
    last = np.minimum(begin + shingle, (first + words)[doc]) - 1
    raw, digest = plain.data.tobytes(), xxhash.xxh64_intdigest
    votes = np.zeros((n, 64), dtype=np.int64)
    for lo in range(0, len(doc), _SLICE):
        cut = slice(lo, lo + _SLICE)
        spans = zip(starts[begin[cut]].tolist(), ends[last[cut]].tolist(), strict=True)
        hashes = np.array([digest(raw[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        edges = np.flatnonzero(np.diff(doc[cut], prepend=-1))
        votes[doc[cut][edges]] += np.add.reduceat(bits, edges, axis=0, dtype=np.int64)
    set_bits = 2 * votes > shingles[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8")[:, 0]


# Anchors ----------------------------------------------------------------------

_PART_PAIRS = list(combinations(range(4), 2))
_POSITIONS = np.arange(1, 32, dtype=np.int64)


def _section_words(prints: np.ndarray) -> np.ndarray:
    """The six 32-bit words of each fingerprint, one per pair of its parts."""
    parts = [(prints >> np.uint64(16 * i)).astype(np.int64) & 0xFFFF for i in range(4)]
    return np.stack([parts[i] << 16 | parts[j] for i, j in _PART_PAIRS], axis=1)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The exclusive or of the positions (1 to 31) of the set bits above the last one."""
    out = np.zeros_like(words)
    for position in _POSITIONS:
        out ^= (words >> position & 1) * position
    return out


def _flip(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flip the bit at each position; position 0 means none."""
    return words ^ np.where(positions > 0, np.int64(1) << positions, 0)


def _tag(anchors: np.ndarray, pair: int) -> np.ndarray:
    return anchors | np.int64(pair) << 32


def homes(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest anchor of each fingerprint on each pair of parts: anchors, and which fingerprint."""
    words = _section_words(prints)
    near = _flip(words, _syndromes(words))
    anchors = np.concatenate([_tag(near[:, k], k) for k in range(len(_PART_PAIRS))])
    return anchors, np.tile(np.arange(len(prints)), len(_PART_PAIRS))


def reaches(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within covering radius plus threshold: anchors, and which fingerprint."""
    words = _section_words(prints)
    anchors, owners = [], []
    who = np.arange(len(prints))
    for k in range(len(_PART_PAIRS)):
        word, syndrome = words[:, k], _syndromes(words[:, k])
        near = _flip(word, syndrome)
        # Two flips lead to a codeword when their positions combine to the syndrome.
        partner = _POSITIONS ^ syndrome[:, None]
        row, col = np.nonzero(_POSITIONS < partner)
        second = word[row] ^ np.int64(1) << _POSITIONS[col] ^ np.int64(1) << partner[row, col]
        anchors += [_tag(near, k), _tag(near ^ 1, k), _tag(second, k)]
        owners += [who, who, row]
    return np.concatenate(anchors), np.concatenate(owners)


def _at_anchors(prints: DataFrame, place) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for lo in range(0, len(values), 1000):
                some = values[lo : lo + 1000]
                anchors, owners = place(some.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(some[owners])], names=["anchor", "print"])

    return prints.mapInArrow(run, "anchor long, print long")


def close_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most ``max_bits`` bits; ``prints`` has one column."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors find distances up to {MAX_BITS} bits, not {max_bits}")
    left = _at_anchors(prints, homes).withColumnRenamed("print", "a")
    right = _at_anchors(prints, reaches).withColumnRenamed("print", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Spark takes the copies to be as few as the fingerprints they come from and would broadcast them; they are about 100 times as many.
    return left.hint("merge").join(right.hint("merge"), "anchor").where((F.col("a") < F.col("b")) & near).select("a", "b")


# Groups -----------------------------------------------------------------------


def grouped(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    keep: list[str] | None = None,
) -> tuple[DataFrame, DataFrame, str]:
    """Fingerprint all rows and group them.

    Returns the rows with a struct of ``fingerprint`` and ``row`` (a number of
    its own for each), a table of ``node`` (fingerprint) and ``top`` (the
    group's first row: smallest ``id``, then smallest ``row``), and the name
    of the struct.
    """
    name = free_name(documents.columns, "simhash")

    def compute(texts: pa.Array) -> dict[str, np.ndarray]:
        found = [block_fingerprints(block, shingle) for block in text_blocks(texts)]
        return {"fingerprint": np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)}

    rows = with_struct(documents, name, PRINT_FIELDS, text, compute, keep)
    rows = stored(rows.withColumn(name, F.col(name).withField("row", F.monotonically_increasing_id())), "fingerprints")
    first = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), F.col(f"{name}.row").alias("row"))
    nodes = stored(rows.groupBy(F.col(f"{name}.fingerprint").alias("node")).agg(F.min(first).alias("first")), "prints")
    return rows, smallest_members(nodes, close_prints(nodes.select("node"), max_bits)), name


def one_of_each(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of every group of near-duplicates: the one with the smallest id."""
    rows, tops, name = grouped(documents, key, text, shingle, max_bits)
    chosen = free_name(rows.columns, "chosen")
    first = tops.select(F.col("top.row").alias(chosen)).distinct()
    return rows.join(first, rows[name]["row"] == first[chosen], "left_semi").select(*documents.columns)


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    rows, tops, name = grouped(table(spark, data_dir, "documents"), keep=["doc_id"])
    digits = F.lpad(F.lower(F.hex(f"{name}.fingerprint")), 16, "0")
    return rows.join(tops, F.col(f"{name}.fingerprint") == tops["node"]).select(
        "doc_id", digits.alias("fingerprint"), F.col("top.id").alias("component_id")
    )
