"""Documents joined by the Jaccard similarity of their word n-grams.

Documents with the same n-grams form a class and are compared once. Classes
that agree on some band of MinHash values are candidates; each band links its
members to one of them, and the connected components of these links bound
where similar pairs can be. Inside a component all pairs are judged, in blocks
of limited size that Spark deals out, by growing evidence: MinHash values are
compared a few at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold is below a tolerance. Pairs that
survive are verified on their full n-gram sets. Pairs never leave a task; only
each document's number of links and a spanning forest do.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.graph import components
from wharf.llm.hashing import Words, mix, pieces, utf8
from wharf.workspace import run_dir

ROWS, BANDS = 6, 32  # at similarity 0.8, all 32 bands of six values miss one pair in 17,000
HASHES = ROWS * BANDS
STEP = 16
TOLERANCE = 1e-7
BLOCK_DOCS, BLOCK_BYTES = 1024, 4 << 20
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = "doc long, text_key long, grams long, signature binary, bands array<long>"
SKETCH_ROWS = pa.schema(
    [("doc", pa.int64()), ("text_key", pa.int64()), ("grams", pa.int64()), ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))]
)


def gram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The distinct word n-grams of each text, as sorted hashes."""
    hashes, bounds = Words(texts).shingles(n)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, 16 bits each."""
    starts, all_ = np.cumsum([0, *map(len, sets)])[:-1], np.concatenate(sets)
    least = np.stack([np.minimum.reduceat(all_ * f, starts) for f in _FACTORS], axis=1)
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def _sketch(n: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            for run in pieces(texts, 1 << 19):
                sets = gram_sets(texts[run], n)
                full = np.flatnonzero([len(s) for s in sets])
                if not len(full):
                    continue
                values = signatures([sets[i] for i in full])
                keys = np.array([mix(sets[i]).sum(dtype=np.uint64) for i in full], np.uint64)
                bands = np.zeros((len(full), BANDS), np.uint64)
                for j in range(ROWS):
                    bands = mix(bands * np.uint64(31) + values[:, j::ROWS]) + np.arange(BANDS, dtype=np.uint64)
                at = pa.array(full + run.start)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc"].take(at),
                        batch["text_key"].take(at),
                        pa.array(keys.view(np.int64)),
                        pa.array([v.tobytes() for v in values], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                    ],
                    schema=SKETCH_ROWS,
                )

    return sketch


@lru_cache
def least_agreement(threshold: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """For each number of compared hashes the fewest agreements that keep a pair.

    With all similarities equally likely beforehand, m agreements among n
    hashes leave a Beta(m + 1, n - m + 1) posterior; its mass above the
    threshold is the chance of at most m successes in n + 1 trials.
    """
    least = np.zeros(HASHES + 1, np.int64)
    for n in range(1, HASHES + 1):
        mass = m = 0
        while m <= n:
            mass += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if mass >= tolerance:
                break
            m += 1
        least[n] = m
    return least


def similar_pairs(
    sets: list[np.ndarray], values: np.ndarray, side: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j, of similarity ``threshold`` or more, in stripes of rows.
    Where ``side`` holds both 0 and 1, only pairs across the two are judged."""
    keep, n, across = least_agreement(threshold), len(sets), side.min() != side.max()
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(n), sizes), count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    width = int(column.max()) + 1 if len(column) else 0
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for top in range(0, n, 256):
        rows = slice(top, min(n, top + 256))
        alive = np.arange(n)[None, :] > np.arange(rows.start, rows.stop)[:, None]
        if across:
            alive &= side[rows, None] != side[None, :]
        agree = np.zeros(alive.shape, np.int64)
        for k in range(STEP):
            agree += values[rows, k, None] == values[None, :, k]
        i, j = np.nonzero(alive & (agree >= keep[STEP]))
        agree = agree[i, j]
        for k in range(STEP, HASHES, STEP):
            agree += (values[rows][i, k : k + STEP] == values[j, k : k + STEP]).sum(axis=1)
            left = agree >= keep[k + STEP]
            i, j, agree = i[left], j[left], agree[left]
        if not len(i):
            continue
        common = np.zeros(alive.shape, np.float32)
        for a in range(0, width, 2048):
            lo, hi = np.searchsorted(column, [a, a + 2048])
            held = np.zeros((n, min(2048, width - a)), np.float32)
            held[row[lo:hi], column[lo:hi] - a] = 1
            common += held[rows] @ held.T
        both = common[i, j].astype(np.int64)
        hit = both >= threshold * (sizes[rows][i] + sizes[j] - both) - 1e-9
        yield i[hit] + top, j[hit]


LINK_ROWS = pa.schema([("grams", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())])


def _judge(n: int, threshold: float) -> Callable:
    def judge(table: pa.Table) -> pa.Table:
        order = np.lexsort((table["grams"].to_numpy(), table["block"].to_numpy(), table["component"].to_numpy()))
        table = table.take(pa.array(order))
        component, block = table["component"].to_numpy(), table["block"].to_numpy()
        grams, side, across = (table[name].to_numpy() for name in ("grams", "side", "across"))
        cuts = np.flatnonzero((np.diff(component, prepend=component[0] - 1) != 0) | (np.diff(block, prepend=-1) != 0))
        found = [(grams[:0], grams[:0], grams[:0])]
        for a, b in zip(cuts, [*cuts[1:], len(grams)]):
            if across[a] and side[a:b].min() == side[a:b].max():
                continue  # the other side has no members, and pairs within this one have their own block
            part = table.slice(a, b - a)
            texts = utf8(part["text"])
            sets = [s for run in pieces(texts, 1 << 19) for s in gram_sets(texts[run], n)]
            values = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
            links, root = np.zeros(b - a, np.int64), np.arange(b - a)
            for i, j in similar_pairs(sets, values, side[a:b], threshold):
                np.add.at(links, i, 1)
                np.add.at(links, j, 1)
                while (root[i] != root[j]).any():  # join the trees of linked documents
                    low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
                    np.minimum.at(root, high, low)
                    while (root[root] != root).any():
                        root = root[root]
            hit = links > 0
            found.append((grams[a:b][hit], grams[a:b][root[hit]], links[hit]))
        return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], schema=LINK_ROWS)

    return judge


def join_similar(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link documents whose word ``n``-grams have a Jaccard similarity of
    ``threshold`` or more.

    Returns one row per input row: ``doc_id``; ``class_id``, the least
    ``doc_id`` with the same n-grams; ``n_links``, how many other classes are
    similar to it; and ``group_id``, the least ``doc_id`` that chains of links
    lead to; ``leads``, true for one text of each group; and ``text_key``, the
    xxhash64 of the text, which tells apart rows with equal ids. A text of fewer than ``n`` words has one n-gram of all of them. A
    text without words is like no other: its class and group are itself. A null
    ``doc_id`` is returned as null and never names a class that has other ids.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("text_key"), "text")
    folder = run_dir(spark, "similarity_join")
    docs.mapInArrow(_sketch(n), SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(SKETCH).parquet(f"{folder}/sketches")
    first = F.min(F.struct(F.col("doc").isNull().alias("last"), "doc", "text_key")).alias("first")
    classes = sketches.groupBy("grams").agg(first, F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.schema(classes.schema).parquet(f"{folder}/classes")

    bands = classes.select("grams", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("grams").alias("leader"), F.count("*").alias("n")).where("n > 1")
    near = components(bands.join(shared, "band").select("leader", "grams"))

    members = classes.drop("bands").join(near.withColumnRenamed("node", "grams"), "grams")
    members = members.select("*", "first.doc", "first.text_key").drop("first")
    texts = docs.where("text is not null").withColumnRenamed("doc", "id").withColumnRenamed("text_key", "key")
    same = F.col("id").eqNullSafe(F.col("doc")) & (F.col("key") == F.col("text_key"))
    members = members.join(texts, same).dropDuplicates(["grams"]).select("grams", "component", "signature", "text")
    members.write.parquet(f"{folder}/members")
    members = spark.read.schema(members.schema).parquet(f"{folder}/members")

    size = members.groupBy("component").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    size = size.select(
        "component", F.ceil(F.greatest(F.col("n") / BLOCK_DOCS, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")
    )
    parts = 1 + (members.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    own, other = F.expr("cast(pmod(xxhash64(grams), blocks) as int)"), F.col("other")
    dealt = (
        members.join(size, "component")
        .select("*", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .withColumn("block", F.greatest("own", other).cast("long") * F.col("blocks") + F.least("own", other))
        .withColumn("side", (F.col("own") > other).cast("int"))
        .withColumn("across", (F.col("own") != other).cast("int"))
        .withColumn("part", F.expr(f"pmod(xxhash64(component, block), {parts}L)"))
    )
    dealt = dealt.select("part", "component", "block", "side", "across", "grams", "signature", "text")
    found = dealt.groupBy("part").applyInArrow(_judge(n, threshold), "grams long, root long, n_links long")
    found.write.parquet(f"{folder}/links")
    found = spark.read.schema("grams long, root long, n_links long").parquet(f"{folder}/links")

    groups = components(found.select("grams", "root")).withColumnRenamed("node", "grams")
    links = found.groupBy("grams").agg(F.sum("n_links").alias("n_links"))
    classes = classes.select("grams", "first").join(links, "grams", "left").join(groups, "grams", "left")
    classes = classes.withColumn("component", F.coalesce("component", "grams"))
    least = classes.groupBy("component").agg(F.min("first").alias("least"))
    classes = classes.join(least, "component").select(
        "grams",
        F.col("first.doc").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("least.doc").alias("group_id"),
        F.col("least.text_key").alias("lead_key"),
    )
    worded = sketches.select("doc", "text_key", "grams").distinct().join(classes, "grams").drop("grams")
    worded = worded.withColumnRenamed("doc", "id").withColumnRenamed("text_key", "key")
    same = F.col("doc").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    leads = F.col("doc").eqNullSafe(F.col("group_id")) & (F.col("text_key") == F.col("lead_key"))
    return docs.drop("text").join(worded, same, "left").select(
        F.col("doc").alias("doc_id"),
        F.coalesce("class_id", "doc").alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("group_id", "doc").alias("group_id"),
        (F.col("lead_key").isNull() | leads).alias("leads"),
        "text_key",
    )
