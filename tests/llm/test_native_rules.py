"""Quality rules and decontamination against plain Python."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from wharf.llm.decontamination import contamination, find_phrases
from wharf.llm.line_quality import judge_documents, text_measures

SCHEMA = "doc_id long, text string, source string, words string, key string, host string"


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)


def texts() -> list[str | None]:
    """Made-up texts with repeats, odd spaces and symbols."""
    rng = random.Random(2)
    some = ["a", "the", "日本", "é|", "#x", "\n", "\t", "\x0b", "\x1c", "\xa0", "", "<b>", "end\n", "𝒳"]
    return [None, "", " ", "\n\n", "one", "a a a a a", *(" ".join(rng.choices(some, k=rng.randint(1, 80))) for _ in range(150))]


def test_measures(spark):
    rows = [(i, t, "s", None, None, None) for i, t in enumerate(texts())]
    got = spark.createDataFrame(rows, SCHEMA).select("doc_id", text_measures(F.col("text")).alias("m")).collect()
    assert {r.doc_id: tuple(r.m) for r in got} == {r[0]: measures(r[1]) for r in rows}


def test_common_lines_deplete_documents(spark):
    """Made-up pages of one host under one menu."""
    body = lambda i, n: " ".join(f"word{i}x{j}q" for j in range(n)).replace("0", "o")
    menu = " ".join(f"menu{chr(97 + k)}" for k in range(20))
    rows = [(i, f"{menu.upper()} {i}\nown text {chr(97 + i)} " + " ".join(chr(97 + i) + chr(97 + j) for j in range(26)) * 3, "h", "", "", "") for i in range(26)]
    rows += [(100, f"{menu}\n" * 4 + " ".join(f"u{chr(97 + k)}" for k in range(9)), "h", "", "", ""), (101, body(101, 60), "h", "", "", ""), (102, None, None, None, None, None)]
    rows += [(200, body(200, 70), None, None, None, None)] * 30
    got = judge_documents(spark.createDataFrame(rows, SCHEMA), max_repeated=1.0).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[0].kept and by_id[0].text.startswith("own text") and by_id[0].n_common_words == 21
    assert not by_id[100].kept and not by_id[100].base_failed
    assert by_id[101].kept and by_id[200].kept and by_id[200].text == rows[-1][1]
    assert by_id[102].base_failed and not by_id[102].kept
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def expected(docs: list[tuple], items: list[tuple], window: int) -> dict:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for doc_id, text, *_ in docs:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            own = split(item)
            for a in range(max(1, len(own) - window + 1)):
                phrase = own[a : a + window]
                for b in range(len(words) - len(phrase) + 1) if phrase else ():
                    if words[b : b + len(phrase)] == phrase:
                        hit.update(range(b, b + len(phrase)))
                        found.add(str(item_id))
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def test_contamination(spark):
    """Made-up benchmark items, planted whole, in part and in another case."""
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "of", "É", "日本", *(f"w{k}" for k in range(40))])
    items = [(k, " ".join(word() for _ in range(rng.choice([1, 4, 10, 15, 30])))) for k in range(20)]
    items += [(20, None), (21, "?!"), (22, items[3][1]), (100, items[4][1].upper()), (23, "absent")]
    docs = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30))) for _ in range(2)]
        item = rng.choice(items[:20])[1].split()
        docs.append((i, f"{parts[0]} {', '.join(item[rng.randint(0, 3):]).title()}\n{parts[1]}", None, None, None, None))
    docs += [(60, None, *[None] * 4), (61, "", *[None] * 4), docs[3]]
    for window in (10, 3):
        got = contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), window).collect()
        assert len(got) == len(docs)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected(docs, items, window)
    assert contamination(spark.createDataFrame([], SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect() == []


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "a x b".split()), (2, "a b".split()), (3, "a x y z b".split())], "key long, words array<string>")
    wanted = spark.createDataFrame([(7, ["a", "b"])], "phrase_id long, phrase array<string>")
    assert {r.key for r in find_phrases(docs, wanted).collect()} == {2}
    assert {r.key for r in find_phrases(docs, wanted, slack=1).collect()} == {1, 2}


def test_items_found_by_proximity(spark):
    """Made-up items, planted with words added, left out and swapped."""
    rng, slack = random.Random(5), 2
    items = [(k, [f"w{rng.randrange(30)}" for _ in range(5)]) for k in range(15)]
    docs = [(900, None), (901, "w1")]
    for i in range(80):
        words = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[words[at], "new"], [], ["other"], [words[at]] * 2])
        docs.append((i, " ".join([f"w{rng.randrange(30)}" for _ in range(rng.randint(0, 6))] + words)))

    def near(text: str | None) -> list[str]:
        words = (text or "").split()
        stands = lambda start, item: all(w in words[max(0, start + k - slack) : start + k + slack + 1] for k, w in enumerate(item))
        return sorted(str(i) for i, item in items if any(stands(start, item) for start in range(len(words) + slack)))

    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(x)) for i, x in items], "item_id long, text string")
    got = {r.doc_id: r for r in contamination(*tables, slack=slack).collect()}
    assert {i: r.near_items for i, r in got.items()} == {i: near(text) for i, text in docs}
    assert any(len(r.near_items) > len(r["items"]) for r in got.values())
    assert all(set(r["items"]) <= set(r.near_items) for r in got.values())


def test_rows_of_numbers_are_not_common_lines(spark):
    """Made-up tables: every line is a different number, so no document repeats another's."""
    rows = [(i, "\n".join(f"{i}{k} {k * k}" for k in range(200)), "one host") for i in range(60)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.kept and r.n_common_words == 0 for r in judged)
