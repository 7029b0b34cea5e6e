"""Main text, classifiers, mixing, packing, token files and the whole pipeline."""

from __future__ import annotations

import itertools
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logbeacon.llm import language, main_text, mixing, quality_net, token_files
from logbeacon.llm.texts import mix, text_blocks
from tests.llm.conftest import prose

PAGE = """<html><body><header><a href=/>Shop</a></header><div class="cookie-notice">We use cookies on this site.</div>
<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>First   long paragraph,<br> which goes on.<p>Ti.
<div class="ad">Buy now, best prices in town.</div><p>Last <b>pa</b>ra&lt;1&gt;<!-- no --></article><form>Name <input></form>
<div id="comments"><article><p>I think that this is a great article.</p></article></div><script>var t="</p>";</script>
<footer>(c) all rights</footer>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE) == "A & B\n\nFirst long paragraph, which goes on.\n\nTi.\n\nLast para<1>"
    assert main_text.main_text("<p>Plain words.") == "Plain words."
    assert main_text.main_text(None) == main_text.main_text("<!-- open") == main_text.main_text("<script>x") == ""


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="site has-sidebar"', "form", 'div id="search-page"'])
def test_main_text_inside_a_layout_wrapper(wrapper):
    page = PAGE.replace("<body>", f"<body><{wrapper}>") + f"</{wrapper.split()[0]}>"
    assert main_text.main_text(page.replace("<form>Name <input></form>", "")) == main_text.main_text(PAGE)


def test_formulas_stay_and_open_controls_end():
    formula = "<article><p>The area is <math><mi>a</mi><mo>=</mo><msup><mi>r</mi><mn>2</mn></msup></math> here.</p></article>"
    assert main_text.main_text(formula) == "The area is a=r2 here."
    for tag in ("button", "select", "object"):
        page = f"<article><{tag}>Share<p>A first paragraph.</p><{tag}><div>Print</div></{tag}><p>The last one.</p></article>"
        assert main_text.main_text(page) == "A first paragraph.\n\nThe last one."


def test_cut_is_minimal():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 1.5) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5}

        def cost(labels, scores=scores, edges=edges):
            denied = sum(abs(s) for s, label in zip(scores, labels, strict=True) if (s > 0) != label)
            return denied + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])

        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_main_text_keeps_rows(spark):
    pages = spark.createDataFrame([(1, PAGE, "m"), (1, PAGE, "m"), (2, None, None)], "page_id long, html string, main string")
    found, name = main_text.with_main_text(pages)
    assert [len(r[name]["text"]) for r in found.orderBy("page_id").collect()] == [len(main_text.main_text(PAGE))] * 2 + [0]


def test_language_on_texts_not_learned(odd_documents, no_documents):
    model = language.fit(odd_documents.where("doc_id < 60"))
    found, name = language.with_language(odd_documents, model)
    rows = {r["doc_id"]: (r["lang"], r[name]) for r in found.collect()}
    assert all(got["lang"] == want for i, (want, got) in rows.items() if i not in (102, 103, 104, 105))
    assert {rows[i][1]["lang"] for i in (102, 103, 104, 105)} == {"und"}
    assert all(0 <= got["score"] <= 1 for _, got in rows.values())
    untrained, name = language.with_language(odd_documents, language.fit(no_documents))
    assert untrained.select(f"{name}.lang").distinct().collect() == [("und",)]


def test_every_language_is_learned(spark):
    """More labels than usual, one with a single text and one with a very long text only."""
    rows = [(prose("aa", 30, i), f"l{i % 230:03}") for i in range(460)]
    rows += [(prose("bb", 30, 1), "rare"), (prose("bb", 12_000, 2), "long")]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == sorted({label for _, label in rows})


def test_quality_network_on_texts_not_learned():
    good = [prose("aa", 60 + i, i) for i in range(80)]
    bad = [" ".join(w + "***" for w in t.split()) if i % 2 else " ".join(w for w in t.split()[:9] for _ in range(9)) for i, t in enumerate(good)]
    net = quality_net.train(good[:60] + bad[:60], np.repeat([1.0, 0.0], 60))
    block = next(text_blocks(pa.array([*good[60:], *bad[60:], ""])))
    logits = net.logits(quality_net.Signal.of(block))
    assert (logits[:20] > 0).mean() >= 0.9 and (logits[20:40] < 0).mean() >= 0.9 and np.isfinite(logits[40])


def test_quality_gradients_match_differences():
    net = quality_net.QualityNet.new()
    for p in net.parameters():
        p.setflags(write=True)
    block = next(text_blocks(pa.array([prose("aa", 200, 1), "ka ka ka lo", ""])))
    signal, labels = quality_net.Signal.of(block), np.array([1.0, 0.0, 1.0])

    def loss():
        p = quality_net.sigmoid(net.logits(signal))
        return -np.log(np.where(labels == 1, p, 1 - p)).mean()

    gradients = net.gradients(signal, labels)
    for p, g in zip(net.parameters(), gradients, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept, step = p[at], 1e-3
        p[at] = kept + step
        above = loss()
        p[at] = kept - step
        assert g[at] == pytest.approx((above - loss()) / (2 * step), rel=0.05, abs=1e-4)
        p[at] = kept


def test_quality_without_labels(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality_net.label_sample(labels, "label").count() == 0
    found, name = quality_net.with_quality(odd_documents, None)
    assert found.select(f"{name}.score").distinct().collect() == [(0.5,)]


def test_exponent_meets_its_targets():
    tokens, sources = np.array([1000.0, 100.0, 10.0]), np.array([1, 3, 2])
    exponent = mixing.find_exponent(tokens, sources, max_repeats=2)
    assert 0.01 ** (exponent - 1) == pytest.approx(2)
    exponent = mixing.find_exponent(tokens, sources, target_entropy=0.9, max_repeats=1e9)
    assert mixing.entropy(tokens, sources, exponent) == pytest.approx(0.9)
    assert mixing.find_exponent(np.array([5.0]), np.array([4])) == 0


def test_mix_meets_budgets_and_loses_nothing(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 8 else "small", 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, total int")
    mixed = mixing.mix_sources(docs, max_repeats=1.5)
    assert mixed.columns == docs.columns
    copies = Counter((r["source"], r["doc_id"]) for r in mixed.collect())
    assert len(copies) == 4000 and {n for (s, _), n in copies.items() if s == "big"} == {1}
    small = [(i, n) for (s, i), n in copies.items() if s == "small"]
    whole = sum(1 + i % 7 for i, _ in small)
    assert 0 <= 1.5 * whole - sum(n * (1 + i % 7) for i, n in small) <= 0.05 * whole


def test_a_tiny_source_does_not_set_the_mix(spark):
    sizes = np.array([1e9, 1e8, 1e3])
    assert mixing.find_exponent(sizes, np.ones(3)) == mixing.find_exponent(sizes[:2], np.ones(2))
    rows = [(i, "w " * 50, "big" if i % 10 else "small") for i in range(3000)] + [(3000, "w", "tiny")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    copies = Counter(r["source"] for r in mixed.collect())
    assert copies["big"] == 2700 and 598 <= copies["small"] <= 600 and 1 <= copies["tiny"] <= 2


def test_mix_of_odd_rows(odd_documents, no_documents):
    before, after = (Counter(r["doc_id"] for r in d.collect()) for d in (odd_documents, mixing.mix_sources(odd_documents)))
    assert before.keys() == after.keys() and all(before[i] <= after[i] <= 2 * before[i] for i in before)
    assert mixing.mix_sources(no_documents).count() == 0


def test_token_files_round_trip(spark, odd_documents, scratch):
    definition = token_files.tokenizer_file()
    extra = [(200, "Don't stop—it's 42!", None), (201, "<|endoftext|> É é  中文 x.)", None)]
    docs = odd_documents.select("doc_id", "text", "lang").union(spark.createDataFrame(extra, "doc_id long, text string, lang string"))
    token_files.write_tokens(docs, f"{scratch}/t", definition)
    rows = sorted(token_files.read_tokens(spark, f"{scratch}/t").collect(), key=lambda r: r["start"])
    whole = Tokenizer.from_str(definition)
    want = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in docs.collect()))
    assert [r["tokens"] for r in rows] == [whole.encode(t, add_special_tokens=False).ids + [1] for _, _, t in want]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows[:-1])]).tolist()
    plan = token_files.read_tokens(spark, f"{scratch}/t").where("doc_id = 3").select("n_tokens")
    assert "tokens:array" not in plan._jdf.queryExecution().toString().split("ReadSchema")[1]


def test_pipeline_handles_odd_rows(spark, odd_documents, no_documents, scratch):
    import corpus_pipeline

    for name, docs in (("odd", odd_documents), ("none", no_documents)):
        os.makedirs(f"{scratch}/{name}")
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert (packed.agg(F.sum("n_tokens")).first()[0] or 0) > 0 or name == "none"


def plain_buckets(text: bytes, size: int) -> list[int]:
    """The n-gram at each byte, cut at the end of the text, one at a time."""
    grams = [text[i : i + size] for i in range(len(text))]
    keys = [size | int.from_bytes(g, "little") << 8 for g in grams]
    return (mix(np.array(keys, dtype=np.uint64)) >> np.uint64(64 - language.BUCKETS.bit_length() + 1)).astype(int).tolist()


def test_language_scores_do_not_depend_on_neighbours():
    """Texts of a few bytes, learned and predicted beside others, score as when each stands alone."""
    short = ["", "o", "ok", "é", "su", "abc", "él ", "ab12"]
    learned = short[1:] * 3 + [prose("aa", 60, i) for i in range(20)] + [prose("bb", 60, i) for i in range(20)]
    labels = ["aa" if i % 2 else "bb" for i in range(21)] + ["aa"] * 20 + ["bb"] * 20
    model = language.train(pa.array(learned), labels)
    texts = [t for pair in itertools.product(short, repeat=2) for t in pair] + learned
    scores = {}
    for block in text_blocks(pa.array(texts)):
        for i, logits in enumerate(model.logits(block)):
            scores.setdefault(texts[block.first + i], set()).add(tuple(logits))
    for text, found in scores.items():
        raw = text.lower().encode() if text.isascii() else "".join(c.lower() if c.isascii() else c for c in text).encode()
        total = sum((model.scores[b] for size in language.GRAM_SIZES for b in plain_buckets(raw, size)), np.zeros(len(model.languages)))
        assert found == {tuple(total / max(1, 2 * len(raw)) + model.bias)}


def test_language_of_short_labelled_documents(spark, odd_documents):
    short = spark.createDataFrame([(500 + i, "ok", "aa") for i in range(30)] + [(600, "é", "bb")], "doc_id long, text string, lang string")
    both = odd_documents.select("doc_id", "text", "lang").union(short)
    found, name = language.with_language(both, language.fit(both))
    assert found.count() == both.count()
    assert found.where("text = 'ok'").select(f"{name}.*").distinct().count() == 1


def test_quality_learns_a_label_of_long_texts_only(spark, scratch):
    rows = [(i, prose("aa", 40, i), 1) for i in range(60)] + [(100 + i, "12 #$ " * 5000, 0) for i in range(12)]
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    truth = {r[0]: r[2] for r in rows}
    got = quality_net.run_quality_scores(spark, scratch).collect()
    assert {r["doc_id"]: r["predicted"] for r in got} == truth


PROSE = "<p>" + "A first long sentence of the page, which has words and a point. " * 6 + "</p><p>" + "Another paragraph, with commas. " * 9 + "</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form>{PROSE}</form>",
        f"<body><div class='content-sidebar-wrap'>{PROSE}</div><div class=sidebar><a href=x>Other pages</a></div>",
        f"<article><div class='nav-history'>{PROSE}</div></article>",
        f"<main><div class='search-friendly'>{PROSE}</div></main><div class=search>Search this site</div>",
        f"<article><section id='related-work'>{PROSE}</section><div class=related>More to read</div></article>",
    ],
)
def test_names_alone_do_not_remove_the_article(page):
    assert main_text.main_text(page) == main_text.main_text(f"<article>{PROSE}</article>") != ""


def test_stray_tags_take_time_in_proportion():
    def seconds(n):
        start = time.perf_counter()
        assert main_text.main_text("<div>" * n + "text" + "</section></p></div>" * n) is not None
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 20 * seconds(5_000)
