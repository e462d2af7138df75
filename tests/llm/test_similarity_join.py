"""The similarity join against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

from wharf.llm.similarity_join import join_similar

SCHEMA = "doc_id long, text string, grams string, band string"


def grams(text: str | None) -> frozenset:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows: list[tuple]) -> dict:
    """doc_id -> class, links, group; rows without words stand alone."""
    sets = {g: min(r[0] for r in rows if grams(r[1]) == g) for g in {grams(r[1]) for r in rows} if g}
    similar = {a: {b for b in sets if a != b and len(a & b) >= 0.8 * len(a | b)} for a in sets}
    group = dict(sets)
    for _ in sets:
        group = {a: min(group[a], *(group[b] for b in similar[a])) if similar[a] else group[a] for a in sets}
    return {
        r[0]: (sets[g], len(similar[g]), group[g]) if (g := grams(r[1])) else (r[0], 0, r[0])
        for r in rows
    }


def corpus() -> list[tuple]:
    """Made-up texts: copies, edited copies, short and empty ones."""
    rng, rows = random.Random(5), []
    for group in range(12):
        words = [f"w{rng.randint(0, 400)}é" for _ in range(rng.choice([3, 30, 120, 200]))]
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"Edit{rng.random()}"
            rows.append((len(rows) * 2 + 1, rng.choice(["  ", " "]).join(copy), "x", "y"))
    rows += [(500, None, "x", "y"), (501, "", "x", "y"), (502, "?!", "x", "y"), (503, "One", "x", "y"), (504, "one.", None, None)]
    return rows


def test_matches_all_pairs(spark, monkeypatch):
    rows = corpus()
    for block in (1024, 5):  # a small block size splits groups over several tasks
        monkeypatch.setattr("wharf.llm.similarity_join.BLOCK_DOCS", block)
        got = join_similar(spark.createDataFrame([*rows, rows[3]], SCHEMA)).collect()
        assert len(got) == len(rows) + 1
        assert {r.doc_id: (r.class_id, r.n_links, r.group_id) for r in got} == expected(rows)


def test_blocks_without_members_on_one_side(spark, monkeypatch):
    monkeypatch.setattr("wharf.llm.similarity_join.BLOCK_DOCS", 1)
    got = join_similar(spark.createDataFrame(corpus(), SCHEMA)).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.group_id) for r in got} == expected(corpus())


def test_null_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f", None, None), (4, "A b c d e f", None, None), (None, None, None, None)]
    got = join_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in got) == [("4", "4", 0), ("None", "4", 0), ("None", "None", 0)]
    assert join_similar(spark.createDataFrame([], SCHEMA)).collect() == []
