"""Made-up rows shared by the operator tests: every odd case a text table may hold."""

from __future__ import annotations

import random

import pytest

SYLLABLES = {"aa": "ka lo mi ten sur val".split(), "bb": "écht über schön gau rüm wöl".split()}


def prose(lang: str, words: int, seed: int) -> str:
    """Invented prose: sentences of random words made of a language's syllables."""
    rng = random.Random(seed)
    out = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(w.capitalize() + ("." if i % 9 == 8 else "") if i % 9 == 0 else w for i, w in enumerate(out)) + "."


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, quality string, tokens int, simhash int, place int, hits int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Prose in two invented languages, copies, a repeated row, nulls in every column, blank and very long texts.

    The last columns clash with names that operators use themselves.
    """
    rows = [(i, prose("aa" if i % 3 else "bb", 80 + i, i), "aa" if i % 3 else "bb", f"s{i % 4}") for i in range(60)]
    rows += [(100, rows[1][1], "aa", "s0"), (101, rows[1][1] + " ka", "aa", "s0"), (102, None, None, None), (None, rows[2][1], "aa", None)]
    rows += [(103, "", "aa", "s1"), (104, " \n\t ", "aa", "s1"), (105, "12 34", None, "s1"), (106, prose("aa", 60_000, 7), "aa", "s2")]
    rows += [rows[5], rows[5]]
    return spark.createDataFrame([(*r, None, "x", 1, 2, 3, 4) for r in rows], COLUMNS)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
