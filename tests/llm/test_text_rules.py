"""Perplexity rules and personal data against plain Python, on built rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logbeacon.llm import perplexity, pii
from logbeacon.llm.texts import text_blocks
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]


TEXTS = ["a b c a b c", "x\nx\n\nx", "", " ", "é ü é ü é", "a #|\n a #|\na #|", "one", "a b c d", "a a a a", "q\n", "\nq\nq"]


@pytest.mark.parametrize("block_bytes", [1, 8, 1 << 20])
def test_measures_match_plain_python(block_bytes):
    texts = [*TEXTS, prose("aa", 400, 1), prose("bb", 300, 2) + "\n" + prose("bb", 300, 2)]
    found = [perplexity.measure_block(b) for b in text_blocks(pa.array(texts), block_bytes)]
    got = np.stack([np.concatenate([f[c] for f in found]) for c in perplexity.MEASURES], axis=1)
    assert got.tolist() == [plain_measures(t) for t in texts]


def test_hash_arrays_find_only_what_they_hold():
    arrays = perplexity.HashArrays.build(np.array([5, 7, 9], dtype=np.uint64), np.array([1.0, 2.0, 3.0]))
    values, hit = arrays.find(np.array([7, 6, 9, 0, 2**63], dtype=np.uint64))
    assert hit.tolist() == [True, False, True, False, False]
    assert values[hit].tolist() == [2.0, 3.0]


def test_smoothed_probabilities_sum_to_one(spark):
    model = perplexity.fit(spark.createDataFrame([(prose("aa", 300, i),) for i in range(20)], "text string"))
    for context in (b"lo m", b"zzzz", b"ten "):
        old = int.from_bytes(context, "big") << 8
        bits = model.bits(np.arange(256, dtype=np.uint64) + np.uint64(old))
        assert np.exp2(-bits.astype(np.float64)).sum() == pytest.approx(1, abs=0.01)


def test_model_grows_with_the_corpus_within_its_bound(spark):
    sizes = []
    for n in (10, 80):
        texts = [prose("aa", 300, i) for i in range(n)]
        model = perplexity.fit(spark.createDataFrame([(t,) for t in texts], "text string"), detail=20)
        # Each array ends with one entry that stands for none.
        sizes.append(max(len(g.values) - 1 for g in model.grams))
        assert sizes[-1] <= 20 * sum(map(len, texts)) ** (1 / 3)
    assert sizes[1] > sizes[0] > 0


def test_quality_filter_keeps_prose_and_rejects_junk(spark, odd_documents):
    junk = " ".join(f"K{i % 7}X{i}Q##" for i in range(120))
    docs = odd_documents.union(odd_documents.limit(1).withColumn("text", F.lit(junk)).withColumn("doc_id", F.lit(999).cast("long")))
    kept = perplexity.filter_quality(docs)
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[999] == ids[102] == ids[103] == ids[104] == ids[105] == 0
    assert ids[5] == 3 and ids[None] == 1 and all(ids[i] for i in [*range(60), 100, 101, 106])


def test_quality_filter_learns_tables(spark):
    """Price lists, full of symbols and capitals, are part of the corpus like any other text."""
    texts = [prose("aa", 200, i) for i in range(40)]
    texts += ["\n".join(f"| ART-{i * 97 + k * 7919} | $ {k * 31 % 89}.{i + 10} | QTY {k * i % 53} |" for k in range(60)) for i in range(1, 13)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert perplexity.filter_quality(docs).count() == len(texts)


def test_small_language_is_judged_by_its_own_model(spark):
    """Texts in another language change neither the bits nor the verdicts of a small one."""
    # Random letters stand for a corrupted text, made up for this test.
    noise = " ".join("".join(np.random.default_rng(i).choice(list("bcdfghjkqwxyz"), 6)) for i in range(150))
    small = [(i, prose("bb", 100, i), "bb") for i in range(15)] + [(99, noise, "bb")]
    large = [(1000 + i, prose("aa", 400, i), "aa") for i in range(300)]
    found = []
    for rows in (small, small + large):
        judged, name = perplexity.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        found.append({r[0]: (round(r[1], 4), r[2]) for r in judged.where("lang = 'bb'").select("doc_id", f"{name}.bits", f"{name}.kept").collect()})
    assert found[0] == found[1]
    assert [i for i, (_, kept) in found[1].items() if not kept] == [99]


def test_quality_filter_of_nothing(no_documents):
    assert perplexity.filter_quality(no_documents).count() == 0


# Personal data below is made up for these tests.
SAMPLES = {
    "mail ann.b@mail.example.org, x": ["email:5:27"],
    "a@b.com_x@y.zz": ["email:0:7", "email:7:14"],
    "no@domain and @x.y": [],
    "é 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8": ["ip:2:10", "ip:21:28", "ip:29:36"],
    "card 4111 1111 1111 1111 or 4111111111111112": ["card:5:24"],
    "ring +1 (555) 010-9999). or +12": ["phone:5:22"],
    "DE89 3704 0044 0532 0130 00": ["iban:0:27"],
    "DE88 3704 0044 0532 0130 00": [],
    "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": ["iban:0:27"],
    "DE89 3704 0044 0532 0130 00 2024": ["iban:0:27"],
    "GB82WEST12345698765432 EUR 50": ["iban:0:22"],
    "ssn 123-45-6789": ["ssn:4:15"],
    "part 123-45-6789": [],
}


def test_spans_and_masks(spark):
    docs = spark.createDataFrame([*((t, "mine") for t in SAMPLES), (None, "mine"), ("", "mine")], "text string, hits string")
    rows = pii.find_personal_data(docs).collect()
    got = {r["text"]: [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"]] for r in rows}
    assert got == SAMPLES | {None: [], "": []}
    for r in rows:
        assert all(r["text"][s["start"] : s["end"]] == s["text"] for s in r["spans"])
    masked = {r["text"] for r in pii.mask_personal_data(docs).collect()}
    assert {None, "", "mail <EMAIL>, x", "card <CARD> or 4111111111111112", "ring <PHONE>). or +12", "ssn <SSN>"} <= masked


def test_long_runs_take_no_longer(spark):
    """Runs of digits, letters and separators on which a naive pattern would go back and forth."""
    runs = ["1" * 300_000, "a" * 300_000, "a.b" * 100_000, "a@" + "b." * 150_000, "1 " * 150_000, "+1" + "(" * 300_000]
    docs = spark.createDataFrame([(r,) for r in runs], "text string")
    assert pii.find_personal_data(docs).agg(F.sum(F.size("spans"))).first()[0] == 1
