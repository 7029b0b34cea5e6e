"""Quality score of texts from a byte-level convolutional network.

Filters eight bytes wide move over the whole text in steps of four.  Their
strongest responses are pooled over chunks of 512 bytes that overlap by half,
each chunk gets a score, and the mean of all chunk scores gives the probability.
Beside the bytes, the filters see which bytes belong to a word that repeats one
of the two words before it.

The network is trained in numpy on a bounded sample of labelled texts, with as
many of each label as there are.

Defined results: an empty or null text is scored as one blank chunk; with
only one label, or none, every score is 0.5; repeated rows are treated alike; an
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeacon.llm.frames import free_name, stored, table, with_struct
from logbeacon.llm.language import fold
from logbeacon.llm.texts import TextBlock, span_hashes, text_blocks, word_spans

FILTERS = 12
WIDTH, STEP = 8, 4
HALF_CHUNK = 256

#: The training sample: so many texts of each label, long ones with their first characters.
SAMPLE_PER_LABEL = 1200
MAX_TRAIN_CHARS = 20_000

EPOCHS, BATCH, RATE = 10, 64, 0.01

_WINDOWS = HALF_CHUNK // STEP
_SLICE = 1024
FIELDS = T.StructType([T.StructField("score", T.DoubleType())])


def _repeating(block: TextBlock) -> np.ndarray:
    """Mark the bytes of words equal to one of the two words before them."""
    mark = np.zeros(len(block.data) + 1, dtype=np.int8)
    starts, ends = word_spans(block)
    words, doc = span_hashes(block.data, starts, ends), block.doc_of(starts)
    same = np.zeros(len(starts), dtype=bool)
    for back in (1, 2):
        same[back:] |= (words[back:] == words[:-back]) & (doc[back:] == doc[:-back])
    mark[starts[same]] += 1
    mark[ends[same]] -= 1
    return np.cumsum(mark[:-1], dtype=np.int8)


@dataclass
class Signal:
    """Half-chunks of all documents: bytes and repeat marks, each row with the start of the next."""

    data: np.ndarray
    repeat: np.ndarray
    halves: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> Signal:
        sizes = np.diff(block.bounds)
        halves = np.maximum(1, -(-sizes // HALF_CHUNK))
        to = (np.cumsum(halves) - halves) * HALF_CHUNK
        at = np.arange(len(block.data)) + np.repeat(to - block.bounds[:-1], sizes)
        rows = []
        for values in (block.data, _repeating(block)):
            flat = np.zeros((halves.sum() + 1) * HALF_CHUNK, dtype=np.uint8)
            flat[at] = values
            flat = flat.reshape(-1, HALF_CHUNK)
            rest = flat[1:, : WIDTH - STEP].copy()
            # What follows a document's last half-chunk is blank.
            rest[np.cumsum(halves) - 1] = 0
            rows.append(np.concatenate([flat[:-1], rest], axis=1))
        return cls(*rows, halves)


@dataclass
class QualityNet:
    """Filter weights per place and byte, per place for repeats, and the weights of the pooled responses."""

    byte_weights: np.ndarray
    repeat_weights: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, seed: int = 1) -> QualityNet:
        rng = np.random.default_rng(seed)
        shapes = (WIDTH, 256, FILTERS), (WIDTH, FILTERS), FILTERS
        byte_weights, repeat_weights, out = (rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        return cls(byte_weights, repeat_weights, out * 5, np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.byte_weights, self.repeat_weights, self.out, self.bias]

    def pooled(self, signal: Signal, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The strongest response of each filter in each half-chunk, and in which window it was."""
        n = len(signal.data)
        best = np.zeros((n, FILTERS), dtype=np.float32)
        at = np.zeros((n, FILTERS), dtype=np.int64) if where else None
        for lo in range(0, n, _SLICE):
            data, repeat = signal.data[lo : lo + _SLICE], signal.repeat[lo : lo + _SLICE]
            found = np.zeros((len(data), _WINDOWS, FILTERS), dtype=np.float32)
            for place in range(WIDTH):
                cut = slice(place, place + HALF_CHUNK - STEP + 1, STEP)
                found += self.byte_weights[place][data[:, cut]]
                if repeat.any():
                    found += repeat[:, cut, None] * self.repeat_weights[place]
            best[lo : lo + _SLICE] = found.max(axis=1)
            if where:
                at[lo : lo + _SLICE] = found.argmax(axis=1)
        return best, at

    def chunks(self, best: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pool neighbouring half-chunks: responses, the half-chunk each came from, and the document of each chunk."""
        ends = np.cumsum(halves)
        own = np.arange(len(best))
        after = own + 1
        after[ends - 1] = ends - 1
        later = best[after] > best
        source = np.where(later, after[:, None], own[:, None])
        # A document's last half-chunk is covered by the chunk before it, unless it is the only one.
        keep = np.ones(len(best), dtype=bool)
        keep[ends[halves > 1] - 1] = False
        return np.maximum(best, best[after])[keep], source[keep], np.repeat(np.arange(len(halves)), halves)[keep]

    def logits(self, signal: Signal) -> np.ndarray:
        pooled, _, doc = self.chunks(self.pooled(signal)[0], signal.halves)
        score = np.maximum(pooled, 0) @ self.out + self.bias
        return np.bincount(doc, score, len(signal.halves)) / np.bincount(doc, minlength=len(signal.halves))

    def gradients(self, signal: Signal, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss with respect to all parameters."""
        best, at = self.pooled(signal, where=True)
        pooled, source, doc = self.chunks(best, signal.halves)
        active = np.maximum(pooled, 0)
        per_doc = np.bincount(doc, minlength=len(labels))
        logit = np.bincount(doc, active @ self.out + self.bias, len(labels)) / per_doc
        error = (sigmoid(logit) - labels) / len(labels)
        step = (error / per_doc)[doc]
        back = (step[:, None] * self.out * (pooled > 0)).astype(np.float32)
        filters = np.broadcast_to(np.arange(FILTERS), source.shape)
        first = at[source, filters] * STEP
        to_bytes, to_repeat = np.zeros_like(self.byte_weights), np.zeros_like(self.repeat_weights)
        for place in range(WIDTH):
            np.add.at(to_bytes[place], (signal.data[source, first + place], filters), back)
            to_repeat[place] = (back * signal.repeat[source, first + place]).sum(axis=0)
        return [to_bytes, to_repeat, active.T @ step, np.array([step.sum()])]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(texts: list[str], labels: np.ndarray, seed: int = 1) -> QualityNet:
    """Fit the network by stochastic gradient descent with Adam's step sizes."""
    net, rng = QualityNet.new(seed), np.random.default_rng(seed)
    means = [np.zeros_like(p) for p in net.parameters()]
    squares = [np.zeros_like(p) for p in net.parameters()]
    steps = 0
    batches = -(-len(texts) // BATCH)
    while steps < max(EPOCHS * batches, 200):
        order = rng.permutation(len(texts))
        for lo in range(0, len(order), BATCH):
            some = order[lo : lo + BATCH]
            block = next(text_blocks(pa.array([texts[i] for i in some], pa.string()), block_bytes=1 << 40))
            steps += 1
            for p, g, m, s in zip(net.parameters(), net.gradients(Signal.of(block), labels[some]), means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= RATE * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.99**steps)) + 1e-8)
    return net


def fit(labelled: DataFrame, text: str = "text", label: str = "label") -> QualityNet | None:
    """Train on a bounded sample of texts labelled 0 or 1; None when one of the labels is missing."""
    sample = labelled.select(text, label).toArrow()
    labels = sample[label].to_numpy().astype(np.float64)
    return train(sample[text].to_pylist(), labels) if len(set(labels)) == 2 else None


def label_sample(labels: DataFrame, label: str) -> DataFrame:
    """Up to about ``SAMPLE_PER_LABEL`` rows of each of the labels 0 and 1."""
    known = labels.where(F.col(label).isin(0, 1))
    sizes = known.groupBy(label).count().collect()
    return known.sampleBy(label, {r[0]: min(1.0, SAMPLE_PER_LABEL / r["count"]) for r in sizes}, seed=1)


def with_quality(documents: DataFrame, net: QualityNet | None, text: str = "text", keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """Append a struct with the ``score`` of each text; returns also its name."""
    name = free_name(documents.columns, "quality")
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def compute(texts: pa.Array) -> dict[str, np.ndarray]:
        found = [
            sigmoid(shared.value.logits(Signal.of(b))) if shared.value else np.full(b.n_docs, 0.5) for b in text_blocks(texts)
        ]
        return {"score": np.concatenate(found) if found else np.zeros(0)}

    return with_struct(documents, name, FIELDS, text, compute, keep), name


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of fold 1 take no part in training."""
    documents = table(spark, data_dir, "documents")
    chosen = stored(label_sample(table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1), "quality"), "labels")
    opening = documents.select("doc_id", F.left("text", F.lit(MAX_TRAIN_CHARS)).alias("text"))
    net = fit(opening.join(chosen, "doc_id"), label="quality")
    found, name = with_quality(documents, net, keep=["doc_id"])
    score = F.col(f"{name}.score")
    return found.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
