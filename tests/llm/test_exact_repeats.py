"""Exact repeats against a direct search for every byte string."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from wharf.llm.exact_repeats import PARTLY, REGION_ROWS, Regions, _compare_regions, remove_repeats

SCHEMA = "doc_id long, text string, part string, key string"


def expected(rows: list[tuple], length: int) -> list[tuple]:
    order = [(i if i is not None else float("inf"), (t or "").encode()) for i, t, *_ in rows]
    first: dict[bytes, float] = {}
    for i, t in order:
        for a in range(len(t) - length + 1):
            s = t[a : a + length]
            first[s] = min(first.get(s, float("inf")), i)
    out = []
    for (i, t), row in zip(order, rows):
        gone = bytearray(len(t))
        for a in range(len(t) - length + 1):
            if first[t[a : a + length]] < i:
                gone[a : a + length] = b"\1" * length
        runs = sum(x and not y for x, y in zip(gone, b"\0" + gone))
        out.append((row[0], len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def actual(spark, rows, length, **how) -> list[tuple]:
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), length, **how).collect()
    return sorted(
        [(r.doc_id, r.n_bytes, sum(e - s for s, e in r.removed), len(r.removed), bytes(r.kept)) for r in got], key=str
    )


def corpus() -> list[tuple]:
    """Made-up texts: copied passages of all lengths around the limit, edits, odd rows."""
    rng = random.Random(3)
    words = ["alpha", "be", "çédille", "日本", "x", "lorem", "\n", "0"]
    passages = [" ".join(rng.choices(words, k=rng.randint(4, 30))) for _ in range(12)]
    rows = []
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 9))) + str(rng.random()) for _ in range(3)]
        rows.append((i * 3, rng.choice(passages).join(parts) + rng.choice(passages)[: rng.randint(10, 90)], "a", "b"))
    rows += [rows[5], rows[5], (7, "", "a", "b"), (8, None, "a", "b"), (None, rows[9][1], "a", "b"), (9, "a" * 300, "a", "b")]
    return [*rows, (10, "a" * 200 + "b", "a", "b"), (11, "xy" * 90, "a", "b"), (-4, rows[20][1], None, None), (12, "ab" * 40, "a", "b")]


def test_matches_direct_search(spark):
    for length in (50, 12, 20):
        assert actual(spark, corpus(), length, part_bytes=2000) == expected(corpus(), length)


def test_regions_differ_by_any_bit_of_their_fingerprint():
    columns = {"doc": [1, 2], "gram": [5, 5], "region": [7, 7 + (1 << 32)]}
    row = {"part": 0, **{name: np.array(x, np.int64).tobytes() for name, x in columns.items()}}
    row |= {name: np.array([3, 3], np.uint32).tobytes() for name in ("before", "after")}
    found = _compare_regions(1)(pa.Table.from_pylist([row], REGION_ROWS))
    assert b"".join(found["found"].to_pylist()) == bytes([PARTLY, PARTLY])


def test_a_shared_gram_alone_is_no_edge():
    """Made-up texts that share 20 bytes, then 60: only the second pair can share a string of 50."""
    rng = random.Random(5)
    noise = ["".join(rng.choices("abcdefghij", k=80)) for _ in range(5)]

    def compared(shared: str) -> int:
        rows = []
        for doc in (1, 2):
            found = Regions([(noise[doc] + shared + noise[doc + 2]).encode()], 50)
            columns = {name: getattr(found, name) for name in ("gram", "region", "before", "after")}
            rows.append({"part": 0, "doc": np.full(len(found.gram), doc).tobytes(), **{k: x.tobytes() for k, x in columns.items()}})
        told = _compare_regions(1)(pa.Table.from_pylist(rows, REGION_ROWS))
        return len(b"".join(told["found"].to_pylist()))

    assert [compared(noise[0][:size]) > 0 for size in (20, 60)] == [False, True]


def test_empty_table(spark):
    assert actual(spark, [], 50) == []
