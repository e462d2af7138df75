"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One linear classifier over hashed
character trigrams predicts each bit, and the language whose codeword costs
the least, weighted by how reliable each bit proved to be, is chosen. A few
wrong bits are thereby outvoted, and a small lead over the second language
marks a text as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.hashing import LOWER, pieces, utf8

BUCKETS = 1 << 12
#: Letters in lower case and bytes outside ASCII stand for themselves, all else for a gap.
_LETTER = np.where((LOWER >= 0x61) & (LOWER <= 0x7A) | (LOWER >= 0x80), LOWER, 0).astype(np.uint32)


def trigram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each trigram that begins in a letter, and where each text's begin."""
    data = _LETTER[np.frombuffer(b"\0\0".join([*texts, b""]), np.uint8)]
    grams = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    at = np.flatnonzero(data[:-2])
    return grams[at], np.searchsorted(at, np.cumsum([0, *(len(t) + 2 for t in texts)]))


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 for each of n languages. Up to six languages get
    every way to split them in two; more get fixed random bits."""
    if n <= 6:
        splits = [[1, *rest] for rest in itertools.product([1, -1], repeat=n - 1) if -1 in rest]
        return np.array(splits, np.float32).reshape(-1, n).T
    return np.random.default_rng(n).choice(np.float32([1, -1]), (n, 15 * n.bit_length()))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # bucket x bit
    reliability: np.ndarray  # by bit
    ambiguous_below: float

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the language's number, its score and whether it is ambiguous."""
        bits = [np.zeros((0, self.codes.shape[1]), np.float32)]
        for run in pieces(texts, 1 << 18):
            buckets, bounds = trigram_buckets(texts[run])
            sums = np.add.reduceat(np.concatenate([self.weights[buckets], self.weights[:1] * 0]), bounds[:-1], axis=0)
            counts = np.diff(bounds)[:, None]
            bits.append(np.where(counts > 0, sums / np.maximum(counts, 1), 0))
        margins = np.concatenate(bits)[:, None, :] * self.codes
        loss = (np.maximum(0, 1 - margins) * self.reliability).sum(axis=2)
        chance = np.exp(4 * (loss.min(axis=1, keepdims=True) - loss))
        chance /= chance.sum(axis=1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        second = ranked[:, -2] if len(self.languages) > 1 else 0
        return chance.argmax(axis=1), ranked[:, -1], ranked[:, -1] - second < self.ambiguous_below


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, bounds = trigram_buckets(utf8(batch["text"]))
        rows = [(np.bincount(buckets[a:b], minlength=BUCKETS) / max(b - a, 1)).astype(np.float32) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "profile"])


def fit_languages(
    docs: DataFrame, per_language: int = 400, ambiguous_below: float = 0.1, most_texts: int = 6000
) -> LanguageModel | None:
    """Learn from the ``text`` and ``lang`` of ``docs``; None if no row has both.

    At most ``per_language`` texts of each language are used, those with the
    least hash, and at most ``most_texts`` of all languages, dealt evenly: the driver
    holds a matrix of that many rows and columns (0.3 GB for 6000). Only the texts'
    trigram frequencies reach it.
    """
    docs = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    picked = docs.select("lang", "key").withColumn("rank", rank).where(F.col("rank") <= per_language)
    picked = picked.groupBy("lang", "key").agg(F.min("rank").alias("rank")).orderBy("rank", "lang").limit(most_texts).drop("rank")
    rows = docs.join(F.broadcast(picked), ["lang", "key"]).dropDuplicates(["lang", "key"]).select("lang", "text")
    rows = sorted(rows.mapInArrow(_profiles, "lang string, profile binary").collect())
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    x = np.frombuffer(b"".join(r.profile for r in rows), np.float32).reshape(-1, BUCKETS).astype(np.float64)
    codes = codewords(len(languages))
    wanted = codes[[languages.index(r.lang) for r in rows]]
    # Ridge regression in its dual form: as many unknowns as texts, not buckets.
    likeness = x @ x.T
    inverse = np.linalg.inv(likeness + np.eye(len(x)) * (1e-3 * np.trace(likeness) / len(x)))
    weights = x.T @ (inverse @ wanted)
    # Each text judged by a model that did not see it: the leave-one-out residual.
    unseen = wanted - (inverse @ wanted) / np.diag(inverse)[:, None]
    right = (np.sign(unseen) == wanted).mean(axis=0).clip(0.5, 0.999)
    reliability = np.log(right / (1 - right)) + 1e-3
    return LanguageModel(
        languages, codes, weights.astype(np.float32), (reliability / max(reliability.sum(), 1e-9)).astype(np.float32), ambiguous_below
    )


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang`` (``und`` if the text is null or has no letter),
    ``score`` from 0 to 1, and ``ambiguous``."""
    kind = "struct<lang:string,score:double,ambiguous:boolean>"
    unknown = F.expr(f"cast(named_struct('lang', 'und', 'score', 0.0, 'ambiguous', true) as {kind})")
    if model is None:
        return unknown

    @F.arrow_udf(kind)
    def predict(column: pa.Array) -> pa.Array:
        best, score, ambiguous = model.predict(utf8(column))
        names = pa.array(model.languages).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [names, pa.array(score.astype(np.float64)), pa.array(ambiguous)], ["lang", "score", "ambiguous"]
        )

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
