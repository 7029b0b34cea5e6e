"""How far the sources of a language differ in their terms, and which terms set each apart.

A task folds its documents into stripes: for each term of a language, the number
of documents that hold it and how often each source uses it.  When its table of
stripes is full the task writes them out and starts anew.  Stripes of one term
meet by key and are added up.  The merged stripes then give the divergences
directly: a task adds up the parts of its own terms for every pair of sources,
and keeps the terms that stand out most.

A language keeps the terms that occur in ``min_documents`` of its documents.
Frequencies are whole numbers of billionths, smoothed by one occurrence a term,
so every result is exact and the same however the rows are cut.  The divergence
of p from q adds ``(p - q)^2 / q``, rounded down, over the kept terms.

Defined results: a null or empty text has no terms; a null language or source is
the empty one; a source without terms is compared like any other; a language
without kept terms has divergence zero between all its sources; repeated rows
count each time; an empty table gives an empty result.

The result has one row for every two sources of a language, and a task holds one
number for each of them.  A task also holds the distinct terms of one text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeacon.llm.frames import stored, table
from logbeacon.llm.terms import LETTER_RUNS, pieces, raw_texts

MIN_DOCUMENTS = 3
TOP_TERMS = 200

#: A task writes its stripes out when they hold so many counts.
STRIPE_COUNTS = 300_000

_DIGIT = 1000
_DIGITS = 3

STRIPE_SCHEMA = "lang string, term string, source string, documents long, uses long"
PART_SCHEMA = "lang string, at int, other int, term string, value long"


class Stripes:
    """Terms of each language with their number of documents and their uses by source."""

    def __init__(self) -> None:
        self.uses: dict[str, dict[bytes, dict[str, int]]] = defaultdict(dict)
        self.documents: dict[str, Counter[bytes]] = defaultdict(Counter)
        self.size = 0

    def fold(self, lang: str, source: str, text: bytes) -> None:
        """Add one whole document."""
        terms: Counter[bytes] = Counter()
        for piece in pieces(text, LETTER_RUNS):
            terms.update(piece)
        self.documents[lang].update(terms.keys())
        stripes, new = self.uses[lang], 0
        for term, n in terms.items():
            stripe = stripes.get(term)
            if stripe is None:
                stripes[term] = {source: n}
                new += 1
            elif source in stripe:
                stripe[source] += n
            else:
                stripe[source] = n
                new += 1
        self.size += new

    def spill(self) -> Iterator[pa.RecordBatch]:
        """One row per count; the first row of a term carries its number of documents."""
        for lang, stripes in self.uses.items():
            documents = self.documents[lang]
            lengths = np.fromiter(map(len, stripes.values()), np.int64, len(stripes))
            firsts = np.cumsum(lengths) - lengths
            held = np.zeros(int(lengths.sum()), np.int64)
            held[firsts] = np.fromiter((documents[t] for t in stripes), np.int64, len(stripes))
            terms = pa.array(stripes, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(pa.scalar(lang, pa.string()), len(held)),
                    terms.take(pa.array(np.repeat(np.arange(len(stripes)), lengths))),
                    pa.array([s for stripe in stripes.values() for s in stripe], pa.string()),
                    pa.array(held),
                    pa.array([n for stripe in stripes.values() for n in stripe.values()], pa.int64()),
                ],
                names=["lang", "term", "source", "documents", "uses"],
            )
        self.__init__()


def term_stripes(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, term, uses)`` of every kept term; ``uses`` maps sources to counts."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Stripes()
        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang, source, text in zip(langs, sources, raw_texts(batch.column(2)), strict=True):
                stripes.fold(lang, source, text)
                if stripes.size >= STRIPE_COUNTS:
                    yield from stripes.spill()
        yield from stripes.spill()

    spilled = documents.mapInArrow(fold, STRIPE_SCHEMA).repartition("lang", "term")
    by_source = spilled.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses"))
    merged = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.map_from_entries(F.collect_list(F.struct("source", "uses"))).alias("uses")
    )
    return merged.where(F.col("documents") >= min_documents).select("lang", "term", "uses")


def billionths(uses: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (uses + 1) / (total + terms)), by long division so that no product overflows."""
    rest, whole = uses + 1, total + terms
    out = rest // whole
    for _ in range(_DIGITS):
        rest = rest % whole * _DIGIT
        out = out * _DIGIT + rest // whole
    return out + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term adds to the divergence of p from q."""
    return (p - q) ** 2 // q


def _divergences(stripes: DataFrame, top: int) -> DataFrame:
    """Divergences summed over each task's terms, and its ``top`` terms of every source.

    ``stripes`` has the language, its number of terms, the uses of all its
    sources, the term, and that term's uses in the same order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        best: dict[tuple[str, int], list[tuple[int, str]]] = defaultdict(list)
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            which = names.indices.to_numpy()
            for k, lang in enumerate(names.dictionary.to_pylist()):
                rows = batch.take(pa.array(np.flatnonzero(which == k)))
                totals = np.array(rows.column(2)[0].as_py(), dtype=np.int64)
                uses = rows.column(4).flatten().to_numpy().reshape(-1, len(totals))
                terms, vocabulary = rows.column(3), rows.column(1)[0].as_py()
                p = billionths(uses, totals, vocabulary)
                all_p = billionths(uses.sum(axis=1), int(totals.sum()), vocabulary)
                pairs = sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
                for i in range(len(totals)):
                    pairs[:, i] += apart(p, p[:, i : i + 1]).sum(axis=0)
                    found = np.flatnonzero((uses[:, i] > 0) & (p[:, i] > all_p))
                    value = apart(p[found, i], all_p[found])
                    if len(found) > top:
                        high = value >= np.partition(value, -top)[-top]
                        found, value = found[high], value[high]
                    known = best[lang, i]
                    known += zip((-value).tolist(), terms.take(pa.array(found)).to_pylist(), strict=True)
                    known.sort()
                    del known[top:]
        rows = [(lang, i, j, None, int(v)) for lang, pairs in sums.items() for (i, j), v in np.ndenumerate(pairs) if i != j]
        rows += [(lang, i, None, term, -value) for (lang, i), known in best.items() for value, term in known]
        if rows:
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "at", "other", "term", "value"])

    return stripes.mapInArrow(run, PART_SCHEMA)


def source_divergence(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top: int = TOP_TERMS,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` has the divergence from each other source of the language;
    part ``term`` has the ``top`` terms that the source uses more than its language does.
    """
    name = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(alias) for c, alias in ((lang, "lang"), (source, "source"))]
    documents = documents.select(*name, F.col(text).alias("text"))
    kept = stored(term_stripes(documents, min_documents), "stripes")
    totals = kept.select("lang", F.explode("uses").alias("source", "uses")).groupBy("lang", "source").agg(F.sum("uses").alias("uses"))
    known = F.struct("source", F.coalesce("uses", F.lit(0)).alias("uses"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(known)).alias("sources"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    langs = stored(langs.join(sizes, "lang", "left"), "languages")

    uses = F.transform("sources", lambda s: F.coalesce(F.try_element_at("uses", s["source"]), F.lit(0)))
    rows = kept.join(langs, "lang").select("lang", "terms", F.col("sources.uses").alias("totals"), "term", uses.alias("uses"))
    places = F.sequence(F.lit(0), F.size("sources") - 1)
    none = langs.select("lang", F.explode(places).alias("at"), "sources").select("lang", "at", F.explode(places).alias("other"))
    none = none.where("at <> other").select("lang", "at", "other", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("value"))
    parts = _divergences(rows, top).union(none).groupBy("lang", "at", "other", "term").agg(F.sum("value").alias("value"))

    item = F.coalesce("term", F.col("sources")[F.col("other")]["source"])
    part = F.when(F.col("other").isNull(), "term").otherwise("pair")
    named = parts.join(langs, "lang").select(
        "lang", F.col("sources")[F.col("at")]["source"].alias("source"), part.alias("part"), item.alias("item"), "value"
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return named.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences and telling terms of every source of ``documents``."""
    return source_divergence(table(spark, data_dir, "documents"))
