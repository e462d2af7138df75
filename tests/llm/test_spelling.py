"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from wharf.llm.spelling import document_words, spelling_variants


def near(a: str, b: str) -> bool:
    """One code point inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: list[str]) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    neighbours = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in neighbours.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(neighbours[w]), n.get(form.get(w))))
    return rows


def found(spark, words: list[str | None]) -> set[tuple]:
    rows = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string").repartition(3)).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("letters", ["ab", "aéz𝒳"])
def test_same_as_comparing_all_pairs(spark, letters):
    """Few letters make many neighbours, runs of equal letters and ties."""
    rng = np.random.default_rng(8)
    made = {"".join(rng.choice(list(letters), rng.integers(4, 9))) for _ in range(250)}
    words = [w for w in sorted(made) for _ in range(int(2 ** rng.integers(1, 7)))]
    assert found(spark, words) == expected(words)


def test_a_chain_of_forms_ends_at_its_root(spark):
    chain = ["abcdef", "abcdeg", "abcdhg", "abcihg", "abjihg", "akjihg"]
    words = [w for i, w in enumerate(chain) for _ in range(3 * 2**i)]
    rows = found(spark, words)
    assert rows == expected(words) and {r[2] for r in rows} == {"akjihg"}


def test_odd_words(spark):
    long = "ab" * 30000
    words = [None, "", "abcd", "rare", *["a" * 40] * 3, *["a" * 41] * 6, *[long] * 3, *[long + "c"] * 9]
    rows = {r[0]: r[1:] for r in found(spark, words)}
    assert rows["a" * 40] == ("a" * 41, "a" * 41, 3, 1, 6)
    assert rows[long] == (long + "c", long + "c", 3, 1, 9) and len(rows) == 4
    assert found(spark, []) == set()


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Éa-ÉA é", "x"), (2, None, "y"), (3, "", "z")], "doc_id int, text string, word string")
    assert [tuple(r) for r in document_words(docs).collect()] == [(1, "Éa"), (1, "Éa"), (1, "é")]
