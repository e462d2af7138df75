"""Benchmark passages found in training text through a positional index.

The index lists where a term stands: (term, document, position). A phrase is
found by intersecting the lists of its terms, each shifted by the term's offset
in the phrase. Common terms have long lists and tell little, so each phrase is
looked up by its rarest terms in the corpus, and only those terms are indexed.
The few places where they agree are then compared with the phrase word by word.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.expressions import ascii_lower, covered, let, matches
from wharf.llm.tables import sized, stored
from wharf.workspace import run_dir

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return matches(ascii_lower(text), WORD)


def phrases(items: DataFrame, window: int) -> DataFrame:
    """``phrase`` (words) and ``item_id`` for every ``window`` consecutive words
    of each item; an item of fewer, but not none, is one phrase."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return words.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, window))).alias("phrase")).distinct()


def find_phrases(docs: DataFrame, wanted: DataFrame, rarest: int = 2, slack: int = 0) -> DataFrame:
    """Where phrases may begin: ``key``, ``phrase_id`` and ``start``, a word
    position from 0.

    ``docs`` has a ``key`` and its ``words``; ``wanted`` has a ``phrase_id`` and
    the words of the ``phrase``. A place counts if the ``rarest`` terms of the
    phrase, or all if it has fewer, stand at their offsets, each within
    ``slack`` words: 0 for exact phrases, more for proximity matches.
    """
    folder = run_dir(docs.sparkSession, "phrases")
    terms = wanted.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    tokens = docs.select("key", F.posexplode("words").alias("at", "term"))
    known = sized(stored(terms.select("term").distinct(), f"{folder}/terms"))
    counts = tokens.select("term").join(known, "term").groupBy("term").agg(F.count("*").alias("n"))
    terms = terms.join(counts, "term", "left").groupBy("phrase_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset"))), 1, rarest).alias("rare")
    )
    # A phrase with a term that the corpus lacks cannot occur.
    terms = terms.where("rare[0].n > 0").select("phrase_id", F.size("rare").alias("needed"), F.posexplode("rare").alias("rank", "x"))
    terms = terms.select("phrase_id", "needed", F.expr("shiftleft(1L, rank)").alias("bit"), "x.term", "x.offset")
    places = tokens.join(sized(stored(terms, f"{folder}/rare")), "term").withColumn("start", F.col("at") - F.col("offset"))
    if slack:
        near = F.sequence(F.col("start") - slack, F.col("start") + slack)
        places = places.withColumn("start", F.explode(near))
    places = places.where("start >= 0").groupBy("key", "phrase_id", "start", "needed").agg(F.bit_or("bit").alias("found"))
    return places.where("found = shiftleft(1L, needed) - 1").select("key", "phrase_id", "start")


def near_phrases(words: DataFrame, wanted: DataFrame, slack: int) -> DataFrame:
    """``held``, the key of a text, and ``near_items``: the items with a phrase of which
    every word stands in the text at most ``slack`` words from its place."""
    places = find_phrases(words, wanted, slack=slack).join(sized(wanted), "phrase_id").join(words, "key")

    def stands(offset: Column) -> Column:
        first = F.greatest(F.col("start") + offset - slack, F.lit(0))
        reach = F.slice("words", (first + 1).cast("int"), (F.col("start") + offset + slack - first + 1).cast("int"))
        return F.array_contains(reach, F.col("phrase")[offset])

    places = places.where(F.forall(F.sequence(F.lit(0), F.size("phrase") - 1), stands))
    found = places.select(F.col("key").alias("held"), F.explode("items").alias("item"))
    return found.groupBy("held").agg(F.array_sort(F.collect_set("item")).alias("near_items"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Which documents hold which benchmark items, and how much of their text.

    A word is hit if it lies in any occurrence of ``window`` consecutive words
    of an item. Words are runs of letters, digits and characters outside ASCII,
    compared without regard to ASCII case.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``,
    ``items`` (the ``item_id`` of items found, as sorted strings) and ``spans``
    (start and end of hit words, one for each occurrence), and ``text_key``, the
    xxhash64 of the text, which tells apart rows with equal ids. A null text has no
    words; items without an id or words are never found.

    With a ``slack``, ``near_items`` also names the items found by proximity: every
    word of a window stands at most that many words from its place.
    """
    folder = run_dir(docs.sparkSession, "contamination")
    docs = docs.select("text", F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"))
    wanted = phrases(items.where("item_id is not null"), window).groupBy("phrase").agg(F.collect_set("item_id").alias("items"))
    wanted = stored(wanted.withColumn("phrase_id", F.xxhash64("phrase")), f"{folder}/phrases")
    words = stored(docs.select("key", words_of(F.col("text")).alias("words")), f"{folder}/words")
    places = find_phrases(words, wanted).join(sized(wanted), "phrase_id")
    places = stored(places.groupBy("key").agg(F.collect_list(F.struct("start", "phrase", "items")).alias("places")), f"{folder}/places")

    held = docs.where("text is not null").join(sized(places), "key").dropDuplicates(["key"])
    exact = let(
        words_of(F.col("text")),
        lambda words: F.filter("places", lambda x: F.slice(words, x["start"] + 1, F.size(x["phrase"])) == x["phrase"]),
    )
    found = stored(held.select(F.col("key").alias("held"), exact.alias("found")).where("size(found) > 0"), f"{folder}/found")

    spans = F.transform(
        "found",
        lambda x: F.struct(x["start"].cast("long").alias("start"), (x["start"] + F.size(x["phrase"])).cast("long").alias("end")),
    )
    found = found.select("held", F.array_sort(F.array_distinct(F.flatten(F.col("found.items")))).alias("items"), F.array_sort(spans).alias("spans"))
    counted = words.select("key", F.size("words").cast("long").alias("n_words")).join(found, F.col("key") == F.col("held"), "left")
    near = []
    if slack:
        close = near_phrases(words, wanted, slack).withColumnRenamed("held", "close")
        counted = counted.join(close, F.col("key") == F.col("close"), "left")
        near = [F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items")]
    return counted.select(
        "key.doc_id",
        "n_words",
        F.coalesce(covered(F.col("spans")), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
        F.col("key.text").alias("text_key"),
        *near,
    )
