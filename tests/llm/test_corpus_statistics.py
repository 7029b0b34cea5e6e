"""Source divergence, importance sampling and shards against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logbeacon.llm import divergence, importance, shards
from logbeacon.llm.ranks import numbered
from logbeacon.llm.terms import WORD_RUNS
from tests.llm.conftest import prose


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_divergence(rows, min_documents, top):
    """All parts for rows of (text, lang, source)."""
    documents, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang].add(source)
        documents[lang].update(set(terms))
        uses[lang, source].update(terms)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        counts = {s: [uses[lang, s][t] for t in kept] for s in sources}
        counts[None] = [sum(c) for c in zip(*counts.values())] if kept else []
        p = {s: [1 + 10**9 * (n + 1) // (sum(c) + len(kept)) for n in c] for s, c in counts.items()}
        for s in sources:
            apart = {o: sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])) for o in sources if o != s}
            terms = {t: (a - b) ** 2 // b for t, n, a, b in zip(kept, counts[s], p[s], p[None]) if n and a > b}
            for part, values, most in (("pair", apart, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("top", [200, 3])
def test_divergence_matches_plain_python(odd_documents, top, monkeypatch):
    monkeypatch.setattr(divergence, "STRIPE_COUNTS", 50)
    rows = [(r["text"], r["lang"], r["source"]) for r in odd_documents.collect()]
    got = divergence.source_divergence(odd_documents, top=top).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_divergence(rows, 3, top)


def test_divergence_of_few_rows(spark, no_documents):
    assert divergence.source_divergence(no_documents).count() == 0
    rows = spark.createDataFrame([("Only one.", "aa", "x"), (None, "aa", "y")], "text string, lang string, source string")
    got = sorted(map(tuple, divergence.source_divergence(rows).collect()))
    assert got == [("aa", "x", "pair", "y", 0, 1), ("aa", "y", "pair", "x", 0, 1)]


def test_frequencies_do_not_overflow():
    total = 3 * 10**14
    uses = np.array([0, 1, total // 3, total])
    want = [1 + 10**9 * (int(n) + 1) // (total + 7) for n in uses]
    assert divergence.billionths(uses, total, 7).tolist() == want


def plain_runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_ranks(documents, target, percent=5):
    """(doc_id, n_features, weight, score, rank) of rows of (doc_id, text)."""
    corpus, wanted = Counter(), Counter()
    for counts, texts in ((corpus, [t for _, t in documents]), (wanted, target)):
        for text in texts:
            counts.update(plain_runs(text)[1])
    s, t = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)}
    out = []
    for key, text in documents:
        words, runs = plain_runs(text)
        weight = sum(gain[b] for b in runs)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for k, r in enumerate(able[: percent * len(able) // 100], 1):
        r[4] = k
    return sorted(tuple(r[:5]) for r in out)


@pytest.mark.parametrize("small", [False, True])
def test_importance_matches_plain_python(spark, odd_documents, small, monkeypatch):
    if small:
        # Small limits, so that blocks end inside texts and most words are rare.
        for name, value in {"BLOCK_WORDS": 7, "PAIR_WORDS": 3, "COUNTED_WORDS": 5}.items():
            monkeypatch.setattr(importance, name, value)
        odd_documents = odd_documents.where("length(text) < 5000 or text is null")
    odd_documents = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    target = [prose("aa", 200, 900), None, "", "one"]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    rows, name = importance.importance_ranks(odd_documents, benchmark, percent=20)
    assert rows.columns == [*odd_documents.columns, name]
    got = rows.select("doc_id", *[F.col(name)[c] for c in ("n_features", "weight", "score", "rank")]).collect()
    want = plain_ranks([(r["doc_id"], r["text"]) for r in odd_documents.collect()], target, percent=20)
    assert sorted(map(tuple, got)) == want
    drawn = importance.resample(odd_documents, benchmark, percent=20)
    assert drawn.columns == odd_documents.columns
    assert {r["doc_id"] for r in drawn.collect()} == {r[0] for r in want if r[4]}


def test_importance_of_odd_tables(odd_documents, no_documents):
    rows, name = importance.importance_ranks(odd_documents, no_documents)
    assert rows.count() == odd_documents.count()
    rows, name = importance.importance_ranks(no_documents, odd_documents)
    assert rows.count() == 0


def test_crc_of_joined_texts():
    rng = random.Random(4)
    parts = [(rng.randbytes(rng.randint(0, 90)), rng.randbytes(rng.choice([0, 1, 63, 64, 65, 5000, 300_000]))) for _ in range(60)]
    crc = np.array([[zlib.crc32(a), zlib.crc32(b), len(b)] for a, b in parts])
    assert importance.appended(crc[:, 0], crc[:, 1], crc[:, 2]).tolist() == [zlib.crc32(a + b) for a, b in parts]
    assert len(WORD_RUNS) == 256


def test_numbers_have_no_gaps(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v"), (F.col("id") % 3).alias("part"))
    got = numbered(rows, "place", F.desc("v")).orderBy("place").collect()
    assert [r["place"] for r in got] == list(range(5000))
    assert [r["v"] for r in got] == sorted((r["v"] for r in got), reverse=True)


@pytest.mark.parametrize(("sizes", "most_split"), [([1] * 50 + [2] * 40 + [3] * 20 + [9, 11], 0), ([300] + [1] * 500 + [2] * 50, 1), ([2] * 100, 20), ([40], 1)])
def test_shards_are_even_and_keep_groups(spark, sizes, most_split):
    values = [f"g{g}" for g, n in enumerate(sizes) for _ in range(n)]
    random.Random(1).shuffle(values)
    rows = spark.createDataFrame(list(enumerate(values)), "doc_id long, same string").repartition(5)
    got = shards.place_in_shards(rows, ["same"]).select("doc_id", "same", "place.*").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(values)))
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        homes[r["same"]].add(r["shard"])
    held = [len(slots[k]) for k in range(8)]
    assert max(held) - min(held) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= most_split
    largest = max(sizes)
    assert len(homes[f"g{sizes.index(largest)}"]) <= max(1, math.ceil(largest / min(held)))


def test_quotas_hold():
    rng = random.Random(2)
    for _ in range(200):
        wishes = [[0 if s == t else rng.choice([0, 0, 3, 50, 1000]) for t in range(5)] for s in range(5)]
        room = [rng.choice([0, 0, 2, 100]) for _ in range(5)]
        granted = shards.within_quotas(wishes, room)
        for t in range(5):
            assert sum(granted[s][t] for s in range(5)) <= room[t] + sum(granted[t])
            assert all(0 <= granted[s][t] <= wishes[s][t] for s in range(5))


def test_shards_of_odd_rows(odd_documents, no_documents):
    assert shards.place_in_shards(no_documents, ["text"]).count() == 0
    placed = shards.place_in_shards(odd_documents, ["text", "source"], shards=3)
    # The column ``place`` is taken, so the result has another name.
    assert placed.columns == [*odd_documents.columns, "_place"]
    held = Counter(r["shard"] for r in placed.select("_place.shard").collect())
    assert sum(held.values()) == odd_documents.count() and max(held.values()) - min(held.values()) <= 1
