"""Near-duplicate groups against brute force, on built rows."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from logbeacon.llm import simhash, vectors
from logbeacon.llm.components import connected_components, local_roots


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(300, 380)] + [(7, 7), (1, 2), (2, 1)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    names = sorted({x for link in links for x in link})
    at = {x: i for i, x in enumerate(names)}
    a, b = (np.array([at[link[k]] for link in links]) for k in (0, 1))
    want = {x: names[r] for x, r in zip(names, local_roots(len(names), a, b), strict=True) if x != 7}
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {x: got.get(x, x) for x in want} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_python(odd_documents):
    rows, _, name = simhash.grouped(odd_documents)
    for r in rows.select("text", f"{name}.fingerprint").collect():
        assert r["fingerprint"] % (1 << 64) == plain_fingerprint(r["text"])


def test_anchors_miss_no_pair_within_three_bits(spark):
    rng = random.Random(5)
    base = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(60))]
    prints = set(base)
    for x in base:
        for flips in (1, 2, 3, 3, 3, 4):
            prints.add(x ^ sum(1 << b for b in rng.sample(range(64), flips)))
    unsigned = np.array(sorted(prints), dtype=np.uint64)
    near = np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= 3
    values = unsigned.view(np.int64)
    want = {(int(a), int(b)) for i, a in enumerate(values) for b in values[near[i]] if a < b}
    found = simhash.close_prints(spark.createDataFrame([(int(v),) for v in values], "node long")).collect()
    assert {(r["a"], r["b"]) for r in found} == want


def test_copies_sent_to_anchors_never_pass_through_one_machine(spark, capsys):
    """They are a hundred times as many as the fingerprints, which Spark's size estimate does not see."""
    simhash.close_prints(spark.range(50).withColumnRenamed("id", "node")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(odd_documents, no_documents):
    kept = simhash.one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    # The repeated row stays once, copies go to the smaller id, and blank texts are one group.
    assert ids.count(5) == 1 and ids.count(102) == 1
    assert not {None, 100, 103, 104} & set(ids)
    assert set(range(60)) <= set(ids)
    assert simhash.one_of_each(no_documents).count() == 0


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * rng.choice([0.02, 0.2])).tolist()) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(30)] + [(450, [2 * x for x in rows[3][1]])]
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.nonzero(x @ x.T >= 0.95)
    ids = np.array([i for i, _ in rows])
    want = dict(zip(ids.tolist(), zip((np.bincount(a) - 1).tolist(), ids[local_roots(len(x), a, b)].tolist(), strict=True), strict=True))
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(900 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.linked_vectors(table, miss=1e-9).collect()}
    assert got == want | {900 + i: (0, 900 + i) for i in range(len(odd))}
    assert vectors.linked_vectors(table.where("false")).count() == 0


def test_large_buckets_are_compared_in_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 20)
    rng = np.random.default_rng(4)
    rows = [(i, (np.ones(8) + rng.normal(size=8) * 0.01).tolist()) for i in range(150)]
    got = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(149, 0)}
