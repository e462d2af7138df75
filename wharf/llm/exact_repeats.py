"""Exact removal of byte strings that already occur in an earlier document.

A suffix array of the whole corpus would answer this, but it needs every
suffix sorted in one order. Strings of a fixed length need less: suffixes fall
into buckets by their first bytes, and a bucket is refined by the buckets that
its suffixes reach at later offsets until strings of the full length are told
apart (bucket-pointer refinement). It runs here in three steps:

1. Each string of ``length`` bytes goes to the bucket of one q-gram inside it,
   the one with the least hash, so equal strings meet in the same bucket.
   Neighbouring strings mostly share that q-gram and form one *region*.
2. Buckets are split by the fingerprint of the whole region. A region found in
   an earlier document is removed without looking at single strings.
3. What is left are regions that share a q-gram but differ somewhere, the edges
   of copied passages. Every string reaches far beyond its q-gram on one side at
   least, so only regions that share the bytes there too are looked at. Their
   bytes are sorted by refinement: 8-byte buckets, then pairs of bucket numbers
   8, 16 and so on bytes apart, each level reusing the numbers of the one
   before, up to the full length.

Every step deals its rows out by hash, and no task sees more than its share.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.hashing import SpanHasher, mix, pieces, sliding_min, utf8
from wharf.llm.packing import pack_by, part_count, unpack
from wharf.workspace import run_dir

GRAM = 16
PART_BYTES = 8 << 20
PIECE = 1 << 19
NO_ID = (1 << 63) - 1
REGION = "part int, doc binary, gram binary, region binary, before binary, after binary"
EDGE = "part int, doc binary, key binary, sizes binary, bytes binary"
VERDICT = "part int, doc binary, key binary, found binary"
REGION_ROWS, EDGE_ROWS, VERDICT_ROWS = (
    pa.schema([(name, pa.int32() if name == "part" else pa.binary()) for name in re.findall(r"(\w+) \w+", columns)])
    for columns in (REGION, EDGE, VERDICT)
)

#: Verdicts on a region: an earlier document has all of it; or some string of it may occur earlier.
WHOLE, PARTLY = 1, 2


class Regions:
    """Runs of strings of ``length`` bytes that share their least q-gram.

    Region i holds the strings starting at ``first[i]`` to ``last[i]`` of the
    joined bytes ``data``, all inside text ``text[i]``. ``before[i]`` and ``after[i]``
    stand for the q-gram with the bytes beside it that some strings of the region
    hold, 0 if none does; each string holds those of one side.
    """

    def __init__(self, texts: list[bytes], length: int):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.cumsum([0, *map(len, texts)])
        gram = min(GRAM, length)
        width = length - gram + 1
        if len(self.data) < length:
            self.first = self.last = self.text = np.zeros(0, np.int64)
            self.gram, self.region = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
            self.before = self.after = np.zeros(0, np.uint32)
            return
        hasher = SpanHasher(self.data)
        grams = hasher.grams(gram)
        # The low bits of a hash make way for the position, so the first of equal q-grams is chosen.
        slots = (1 << len(grams).bit_length()) - 1
        least = sliding_min((grams & np.uint64(~slots & (1 << 64) - 1)) | np.arange(len(grams), dtype=np.uint64), width)
        chosen = (least & np.uint64(slots)).astype(np.int64)
        for end in self.offsets[1:].tolist():  # strings do not cross texts
            chosen[max(0, end - length + 1) : end] = -1
        cuts = np.flatnonzero(np.diff(chosen, prepend=-2))
        inside = chosen[cuts] >= 0
        self.first = cuts[inside]
        self.last = np.append(cuts[1:], len(chosen))[inside] - 1
        self.text = np.searchsorted(self.offsets, self.first, "right") - 1
        chosen = chosen[self.first]
        self.gram = grams[chosen]
        shape = (chosen - self.first) << 20 | (self.last - self.first)
        self.region = mix(hasher.spans(self.first, self.last + length) ^ mix(shape.astype(np.uint64)))
        half = (width - 1) // 2
        before = hasher.spans(np.maximum(chosen - half, 0), chosen + gram)
        after = hasher.spans(chosen, np.minimum(chosen + gram + half, len(self.data)))
        self.before = np.where(chosen - self.first >= half, before | np.uint64(1), 0).astype(np.uint32)
        self.after = np.where(chosen - self.last < half, after | np.uint64(1), 0).astype(np.uint32)

    def keys(self, ids: np.ndarray) -> np.ndarray:
        return region_keys(ids[self.text], self.gram, self.region)


def region_keys(doc: np.ndarray, gram: np.ndarray, region: np.ndarray) -> np.ndarray:
    """One number that stands for a region of a document."""
    return mix(gram ^ mix(doc.astype(np.uint64) ^ mix(region)))


def _home(doc: np.ndarray, parts: int) -> np.ndarray:
    """The part a document belongs to; ``_home_column`` says the same in SQL."""
    return ((doc ^ (doc >> 7) ^ (doc >> 17)) % parts).astype(np.int32)


def _home_column(parts: int) -> Column:
    return F.expr(f"cast(pmod(doc ^ shiftright(doc, 7) ^ shiftright(doc, 17), {parts}L) as int)")


def _send_regions(length: int, parts: int) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc"].to_numpy(), utf8(batch["text"])
            found = []
            for run in pieces(texts, PIECE):
                r = Regions(texts[run], length)
                found.append((ids[run][r.text], r.gram, r.region, r.before, r.after))
            if found:
                columns = dict(zip(("doc", "gram", "region", "before", "after"), map(np.concatenate, zip(*found))))
                rows = pack_by((columns["gram"] % np.uint64(parts)).astype(np.int32), columns)
                yield pa.RecordBatch.from_pylist(list(rows), REGION_ROWS)

    return send


def _differ(key: np.ndarray, region: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows share their key with another region and another document."""
    if not len(key):
        return np.zeros(0, bool)
    order = np.argsort(key)
    starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    several = np.ones(len(starts), bool)
    for values in (region[order], doc[order]):
        several &= np.minimum.reduceat(values, starts) < np.maximum.reduceat(values, starts)
    found = np.empty(len(key), bool)
    found[order] = np.repeat(several, np.diff(np.append(starts, len(key))))
    return found


def _compare_regions(parts: int) -> Callable:
    def compare(table: pa.Table) -> pa.Table:
        doc, gram = unpack(table["doc"], np.int64), unpack(table["gram"], np.uint64)
        region = unpack(table["region"], np.uint64)
        edge = np.zeros(len(doc), bool)
        for side in ("before", "after"):
            beside = unpack(table[side], np.uint32).astype(np.uint64)
            some = np.flatnonzero(beside)
            edge[some] |= _differ(mix(gram[some] ^ mix(beside[some])), region[some], doc[some])
        order = np.lexsort((doc, region, gram))
        doc, gram, region = doc[order], gram[order], region[order]
        new = np.append(True, (gram[1:] != gram[:-1]) | (region[1:] != region[:-1]))
        earliest = doc[new][np.cumsum(new) - 1]
        found = np.where(doc > earliest, WHOLE, edge[order] * PARTLY).astype(np.uint8)
        told = found > 0
        doc, key = doc[told], region_keys(doc[told], gram[told], region[told])
        rows = pack_by(_home(doc, parts), {"doc": doc, "key": key, "found": found[told]})
        return pa.Table.from_pylist(list(rows), VERDICT_ROWS)

    return compare


class Answers:
    """Verdicts that came back to a part's documents, looked up by region key."""

    def __init__(self, table: pa.Table, dtype: type, width: int = 1):
        keys = unpack(table["key"], np.uint64)
        self.keys, first = np.unique(keys, return_index=True)
        self.found = unpack(table["found"], dtype).reshape(-1, width)[first]

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys have a verdict, and those verdicts."""
        at = np.searchsorted(self.keys, keys)
        hit = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] == keys)
        hit = hit[at[hit] < len(self.keys)]
        return hit, self.found[at[hit]]


def _send_edges(length: int, parts: int) -> Callable:
    def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = docs["doc"].to_numpy(), utf8(docs["text"])
        touched = np.isin(ids, unpack(answers["doc"], np.int64))
        ids, texts = ids[touched], [t for t, x in zip(texts, touched) if x]
        verdicts, rows = Answers(answers, np.uint8), []
        for run in pieces(texts, PIECE):
            regions = Regions(texts[run], length)
            keys = regions.keys(ids[run])
            hit, found = verdicts.of(keys)
            edge = hit[found[:, 0] == PARTLY]
            edge = edge[np.unique(keys[edge], return_index=True)[1]]
            part = (regions.gram[edge] % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            edge, part = edge[order], part[order]
            first, end = regions.first[edge], regions.last[edge] + length
            strings = [regions.data[a:b].tobytes() for a, b in zip(first.tolist(), end.tolist())]
            cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            packed = pack_by(part, {"doc": ids[run][regions.text[edge]], "key": keys[edge], "sizes": end - first})
            for row, a, b in zip(packed, cuts, [*cuts[1:], len(part)]):
                rows.append(row | {"bytes": b"".join(strings[a:b])})
        return pa.Table.from_pylist(rows, EDGE_ROWS)

    return send


def refine(data: np.ndarray, length: int) -> np.ndarray:
    """A bucket number for each position of ``data``; positions share one
    exactly if the ``length`` bytes from there on are equal. Positions too close
    to the end are compared as if zeros followed."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    reach = min(8, length)
    first = np.zeros(len(data), np.uint64)
    for j in range(reach):
        first = first << np.uint64(8) | padded[j : j + len(data)]
    bucket = np.unique(first, return_inverse=True)[1]
    while reach < length:
        step = min(reach, length - reach)
        later = np.append(bucket[step:], np.full(step, len(data)))
        bucket = np.unique(bucket.astype(np.int64) * (len(data) + 1) + later, return_inverse=True)[1]
        reach += step
    return bucket


def _compare_edges(length: int, parts: int) -> Callable:
    def compare(table: pa.Table) -> pa.Table:
        doc, key = unpack(table["doc"], np.int64), unpack(table["key"], np.uint64)
        sizes, data = unpack(table["sizes"], np.int64), unpack(table["bytes"], np.uint8)
        strings = sizes - length + 1
        owner = np.repeat(np.arange(len(key)), strings)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        bucket = refine(data, length)[np.repeat(np.cumsum(sizes) - sizes, strings) + inner]
        earliest = np.full(len(data) + 1, NO_ID)
        np.minimum.at(earliest, bucket, doc[owner])
        hit = doc[owner] > earliest[bucket]
        found = np.zeros((len(key), length), bool)
        found[owner[hit], inner[hit]] = True
        told = found.any(axis=1)
        rows = pack_by(_home(doc[told], parts), {"doc": doc[told], "key": key[told], "found": np.packbits(found[told], axis=1)})
        return pa.Table.from_pylist(list(rows), VERDICT_ROWS)

    return compare


RESULT = "doc long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
RESULT_ROWS = pa.schema(
    [
        ("doc", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)


def _cut(length: int) -> Callable:
    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = docs["doc"].to_numpy(), utf8(docs["text"])
        regions_found = Answers(answers.filter(pc.invert(answers["edge"])), np.uint8)
        strings_found = Answers(answers.filter(answers["edge"]), np.uint8, (length + 7) // 8)
        removed: list[list[dict]] = [[] for _ in texts]
        kept = list(texts)
        touched = np.flatnonzero(np.isin(ids, unpack(answers["doc"], np.int64)))
        for run in pieces([texts[i] for i in touched], PIECE):
            some = touched[run]
            regions = Regions([texts[i] for i in some], length)
            keys = regions.keys(ids[some])
            change = np.zeros(len(regions.data) + 1, np.int32)
            hit, found = regions_found.of(keys)
            whole = hit[found[:, 0] == WHOLE]
            np.add.at(change, regions.first[whole], 1)
            np.add.at(change, regions.last[whole] + length, -1)
            hit, found = strings_found.of(keys)
            owner, inner = np.nonzero(np.unpackbits(found, axis=1))
            np.add.at(change, regions.first[hit[owner]] + inner, 1)
            np.add.at(change, regions.first[hit[owner]] + inner + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            for i, a, b in zip(some.tolist(), regions.offsets, regions.offsets[1:]):
                if gone[a:b].any():
                    turns = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
                    removed[i] = [{"start": s, "end": e} for s, e in zip(turns[::2], turns[1::2])]
                    kept[i] = regions.data[a:b][~gone[a:b]].tobytes()
        sizes = [len(t) for t in texts]
        return pa.Table.from_pydict({"doc": ids, "n_bytes": sizes, "removed": removed, "kept": kept}, RESULT_ROWS)

    return cut


def remove_repeats(docs: DataFrame, length: int = 50, part_bytes: int = PART_BYTES) -> DataFrame:
    """Cut from every text the bytes covered by a string of ``length`` bytes
    that also starts in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal
    removed runs as byte positions) and ``kept`` (the other bytes, joined).
    Strings are judged on the input, so overlapping ones all count. A null text
    is empty; a null ``doc_id`` comes after all others; rows with equal
    ``doc_id`` do not remove each other's text. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    parts = part_count(docs, "text", part_bytes)
    verdicts = run_dir(spark, "exact_repeats")
    regions = docs.mapInArrow(_send_regions(length, parts), REGION).groupBy("part")
    regions.applyInArrow(_compare_regions(parts), VERDICT).write.parquet(verdicts)
    answers = spark.read.schema(VERDICT).parquet(verdicts)
    dealt = docs.withColumn("part", _home_column(parts)).groupBy("part")
    edges = dealt.cogroup(answers.groupBy("part")).applyInArrow(_send_edges(length, parts), EDGE).groupBy("part")
    strings = edges.applyInArrow(_compare_edges(length, parts), VERDICT)
    both = answers.withColumn("edge", F.lit(False)).unionByName(strings.withColumn("edge", F.lit(True)))
    cut = dealt.cogroup(both.groupBy("part")).applyInArrow(_cut(length), RESULT)
    return cut.select(F.expr(f"nullif(doc, {NO_ID})").alias("doc_id"), "n_bytes", "removed", "kept")
