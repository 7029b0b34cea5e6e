"""Language identification by averaged subword embeddings.

A text is the mean of the vectors of its byte n-grams, hashed into buckets, and
a linear softmax on that mean gives the language.  Both are trained by
stochastic gradient descent on a bounded, stratified sample of labelled
documents.  For prediction the two linear steps are multiplied out, which
leaves one row of scores per bucket.

A temperature fitted on documents held back from training turns scores into
probabilities, and a limit on them says when to reject a prediction.

Defined results: a null text, or one without a letter, is ``und`` with score
zero; with no labelled document every text is ``und``; repeated rows are
treated alike; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeacon.llm.frames import free_name, table, with_struct
from logbeacon.llm.texts import IS_SPACE, TextBlock, mix, text_blocks

UNKNOWN = "und"
GRAM_SIZES = (3, 4)
BUCKETS = 1 << 15
DIMENSIONS = 16

#: The training sample: so many documents of each label, fewer when there are many labels so that the whole stays
#: near SAMPLE_SIZE, but LEAST_PER_LANGUAGE at least.  A long text takes part with its first characters.
SAMPLE_PER_LANGUAGE = 600
SAMPLE_SIZE = 120_000
LEAST_PER_LANGUAGE = 50
MAX_TRAIN_CHARS = 50_000

EPOCHS, BATCH, RATE = 12, 32, 0.05
ACCEPTED_PRECISION = 0.99

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[IS_SPACE] = 0x20
_LETTER = np.isin(np.arange(256), np.frombuffer(bytes(range(65, 91)) + bytes(range(97, 123)), np.uint8))
_SLICE = 1 << 17

FIELDS = T.StructType(
    [T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
)


def buckets(data: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte; a document's last few are cut short at its end."""
    key = np.full(len(data), size, dtype=np.uint64)
    for ahead in range(min(size, len(data))):
        key[: len(data) - ahead] |= data[ahead:].astype(np.uint64) << np.uint64(8 * ahead + 8)
    for left in range(1, size):
        at = bounds[1:] - left
        key[at[at >= bounds[:-1]]] &= np.uint64((1 << 8 * left + 8) - 1)
    return (mix(key) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


def _exact(scores: np.ndarray) -> np.ndarray:
    """Scores in steps of 2**-16, whose sums have no rounding and so do not depend on their order."""
    return np.rint(scores.astype(np.float64) * 65536) / 65536


@dataclass
class LanguageModel:
    """Scores of each bucket for each language, with the calibration of their softmax."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def logits(self, block: TextBlock) -> np.ndarray:
        """Mean score of each document's n-grams, plus bias."""
        total = np.zeros((block.n_docs, len(self.languages)))
        data = _FOLD[block.data]
        doc = np.repeat(np.arange(block.n_docs), np.diff(block.bounds))
        step = max(1, _SLICE // (1 + len(self.languages) // 200))
        for size in GRAM_SIZES:
            found = buckets(data, block.bounds, size)
            for lo in range(0, len(data), step):
                at = doc[lo : lo + step]
                edges = np.flatnonzero(np.diff(at, prepend=-1))
                total[at[edges]] += np.add.reduceat(self.scores[found[lo : lo + step]], edges, axis=0)
        return total / np.maximum(len(GRAM_SIZES) * np.diff(block.bounds), 1)[:, None] + self.bias

    def probabilities(self, block: TextBlock) -> np.ndarray:
        return softmax(self.logits(block) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def has_letter(block: TextBlock) -> np.ndarray:
    """Whether each document holds a letter of any script."""
    found = block.per_doc(_LETTER[block.data]) > 0
    for i in np.flatnonzero(~found & (np.diff(block.bounds) > 0)):
        text = block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().decode(errors="replace")
        found[i] = any(map(str.isalpha, text))
    return found


def train(texts: pa.Array, labels: list[str], seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax to labelled texts by stochastic gradient descent."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    bags = []
    for block in text_blocks(texts):
        for i in range(block.n_docs):
            data = _FOLD[block.data[block.bounds[i] : block.bounds[i + 1]]]
            found, n = np.unique(np.concatenate([buckets(data, np.array([0, len(data)]), s) for s in GRAM_SIZES]), return_counts=True)
            bags.append((found, (n / max(1, n.sum())).astype(np.float32)))
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    order = rng.permutation(len(bags))
    # One text of each language is always learned from.
    held = np.arange(len(order)) < len(order) // 5
    held[np.unique(target[order], return_index=True)[1]] = False
    checked, learned = order[held], order[~held]
    # A mean over many n-grams moves each little, so the embeddings take larger steps.
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for lo in range(0, len(learned), BATCH):
            some = learned[lo : lo + BATCH]
            hidden = np.stack([w @ embedding[b] for b, w in (bags[i] for i in some)])
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(some)), target[some]] -= 1
            back = error @ weights.T
            weights -= rate * 10 * hidden.T @ error
            bias -= rate * error.mean(axis=0)
            for i, step in zip(some, back, strict=True):
                embedding[bags[i][0]] -= rate * 100 * bags[i][1][:, None] * step
        learned = rng.permutation(learned)
    model = LanguageModel(languages, _exact(embedding @ weights), bias)
    return _calibrated(model, [bags[i] for i in checked], target[checked])


def _calibrated(model: LanguageModel, bags: list, target: np.ndarray) -> LanguageModel:
    """Choose the temperature that makes held-back labels likeliest, and the least score that is precise enough."""
    if not bags:
        return model
    logits = np.stack([w @ model.scores[b] for b, w in bags]) + model.bias
    known = np.arange(len(target))
    choices = np.geomspace(0.05, 20, 60)
    model.temperature = float(min(choices, key=lambda t: -np.log(softmax(logits / t)[known, target] + 1e-12).sum()))
    p = softmax(logits / model.temperature)
    order = np.argsort(-p.max(axis=1))
    precision = np.cumsum((p.argmax(axis=1) == target)[order]) / (known + 1)
    good = np.flatnonzero(precision >= ACCEPTED_PRECISION)
    model.least = float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return model


def fit(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Train on a stratified sample of ``labelled``; None when there is nothing to learn from."""
    usable = labelled.where(F.col(language).isNotNull() & (F.length(text) > 0))
    sizes = usable.groupBy(language).count().collect()
    if not sizes:
        return None
    each = max(LEAST_PER_LANGUAGE, min(SAMPLE_PER_LANGUAGE, SAMPLE_SIZE // len(sizes)))
    shares = {r[0]: min(1.0, each / r["count"]) for r in sizes}
    sample = usable.select(F.left(text, F.lit(MAX_TRAIN_CHARS)).alias(text), language).sampleBy(language, shares, seed=1).toArrow()
    return train(sample[text], sample[language].to_pylist()) if len(sample) else None


def with_language(documents: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """Append a struct of ``lang``, ``score`` and ``accepted``; returns also its name."""
    name = free_name(documents.columns, "language")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> dict[str, object]:
        langs, scores = [], []
        for block in text_blocks(texts):
            if shared.value is None:
                langs.append(np.full(block.n_docs, UNKNOWN, dtype=object))
                scores.append(np.zeros(block.n_docs))
                continue
            p, letters = shared.value.probabilities(block), has_letter(block)
            best = np.array(shared.value.languages, dtype=object)[p.argmax(axis=1)]
            langs.append(np.where(letters, best, UNKNOWN))
            scores.append(np.where(letters, p.max(axis=1), 0.0))
        lang = np.concatenate(langs) if langs else np.zeros(0, dtype=object)
        score = np.concatenate(scores) if scores else np.zeros(0)
        least = shared.value.least if shared.value else 1.0
        return {"lang": pa.array(lang, pa.string()), "score": score, "accepted": (score >= least) & (lang != UNKNOWN)}

    return with_struct(documents, name, FIELDS, text, compute, keep), name


def fold(key: str, n: int) -> Column:
    """A stable fold number of each row, from the checksum of its key's text."""
    return F.crc32(F.col(key).cast("string")) % n


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; those of fold 0 take no part in training."""
    documents = table(spark, data_dir, "documents")
    model = fit(documents.where(fold("doc_id", 5) != 0))
    found, name = with_language(documents, model, keep=["doc_id"])
    return found.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
        F.col(f"{name}.lang").alias("lang_pred"), F.col(f"{name}.score").alias("score"), F.col(f"{name}.accepted").alias("accepted"),
    )
