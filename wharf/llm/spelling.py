"""Spelling variants: words that differ from a more frequent one by one letter.

The beginnings of all words form a trie, their endings another. A word without
its i-th letter is a pair of nodes, one for the letters before and one for those
after it. Two words with a pair in common differ in that letter alone, and a word
that is the two parts joined lacks it. Nodes are numbered, so grouping by two
numbers finds the exact neighbours, and no two words are ever compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.expressions import ascii_lower, matches
from wharf.llm.tables import stored
from wharf.workspace import run_dir

#: Letters with and without accents, as Western European languages use them.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Nodes of up to three letters are numbered by their letters, 21 bits each.
SHORT, LETTER_BITS = 3, 21


def document_words(docs: DataFrame, text: str = "text", pattern: str = WORD) -> DataFrame:
    """``docs`` with one row for each ``word`` of their texts, A-Z in lower case,
    instead of the text. A null or empty text has none."""
    return docs.withColumn("word", F.explode(matches(ascii_lower(F.col(text)), pattern))).drop(text)


def _number_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes on the way through each word, the empty one first. Words
    come in order, so those with a beginning in common follow each other."""
    path, before, made = [0], "", 0
    for batch in batches:
        nodes, ends = [], [0]
        first = -1 - (batch["part"][0].as_py() << 40) if len(batch) else 0
        for word in batch["word"].to_pylist():
            shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            del path[shared + 1 :]
            for depth in range(shared, len(word)):
                if depth < SHORT:
                    path.append(path[-1] << LETTER_BITS | ord(word[depth]))
                else:
                    path.append(first - made)
                    made += 1
            before = word
            nodes += path
            ends.append(len(nodes))
        yield pa.RecordBatch.from_arrays([batch["no"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(nodes, pa.int64()))], ["no", "nodes"])


def _trie(words: DataFrame) -> DataFrame:
    """``no`` and ``nodes`` of each word. Words that share a numbered node are in one
    partition, which is read in order and never held."""
    stem = F.substring("word", 1, SHORT)
    sorted_words = words.repartition(stem).sortWithinPartitions("word").withColumn("part", F.spark_partition_id())
    return sorted_words.mapInArrow(_number_nodes, "no long, nodes array<long>")


def _node_pairs(words: DataFrame) -> DataFrame:
    """The nodes ``before`` and ``after`` each letter of a word, with the letter
    ``left_out``, and around each gap, with none. Without either of two equal letters
    in a row a word is the same; the later one is marked as ``again``."""
    ahead = _trie(words).withColumnRenamed("nodes", "ahead")
    behind = _trie(words.withColumn("word", F.reverse("word"))).select("no", F.reverse("nodes").alias("behind"))
    size, letters = F.length("word"), F.split("word", "")
    again = F.zip_with(letters, F.slice(F.concat(F.array(F.lit("")), letters), 1, size), lambda a, b: a == b)
    parts = [
        ("before", F.concat(F.slice("ahead", 1, size), "ahead")),
        ("after", F.concat(F.slice("behind", 2, size), "behind")),
        ("left_out", F.concat(F.array_repeat(F.lit(True), size), F.array_repeat(F.lit(False), size + 1))),
        ("again", F.concat(again, F.array_repeat(F.lit(False), size + 1))),
    ]
    rows = words.join(ahead, "no").join(behind, "no")
    return rows.select("no", "n", F.inline(F.arrays_zip(*(value.alias(name) for name, value in parts))))


def _neighbours(pairs: DataFrame) -> DataFrame:
    """For each word with neighbours their number ``n_near`` and the ``best`` of them.

    A group holds the words that have one more letter at one place, so no more
    than there are letters, and perhaps the word without it. Each of them adds one
    row, however many neighbours it has there.
    """
    member = F.struct((-F.col("n")).alias("order"), "no", "again")
    shared = pairs.withColumn("size", F.count("*").over(Window.partitionBy("before", "after"))).where("size > 1")
    groups = shared.groupBy("before", "after").agg(
        F.sort_array(F.collect_list(F.when(F.col("left_out"), member))).alias("longer"),
        F.max(F.when(~F.col("left_out"), member)).alias("shorter"),
    )
    longer, shorter = F.col("longer"), F.col("shorter")
    once = F.filter(longer, lambda m: ~m["again"])

    def row(no, near, best):
        return F.struct(no.alias("no"), near.cast("long").alias("n_near"), F.struct(best["order"].alias("order"), best["no"].alias("no")).alias("best"))

    replaced = F.transform(longer, lambda m: row(m["no"], F.size(longer) - 1, F.get(longer, F.when(m["no"] == longer[0]["no"], 1).otherwise(0))))
    deleted = F.when(shorter.isNotNull(), F.transform(once, lambda m: row(m["no"], F.lit(1), shorter)))
    inserted = F.when(shorter.isNotNull(), F.array(row(shorter["no"], F.size(once), F.get(once, F.lit(0)))))
    found = groups.select(F.explode(F.array(replaced, deleted, inserted)).alias("rows")).select(F.inline("rows")).where("n_near > 0")
    return found.groupBy("no").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame, path: str) -> DataFrame:
    """Follow ``form`` from each ``no`` to its end. Every step doubles the way covered,
    and a form is at least twice as frequent as its variant, so there are few."""
    ways = forms.select("no", F.col("form").alias("root"))
    for step in range(64):
        ways = stored(ways, f"{path}/roots-{step}")
        further = ways.select(F.col("no").alias("root"), F.col("root").alias("next"))
        moved = ways.join(further, "root")
        if moved.isEmpty():
            break
        ways = ways.join(further, "root", "left").select("no", F.coalesce("next", "root").alias("root"))
    return ways


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Each different ``word`` of ``words`` (one row for each time it occurs) with its
    count ``n`` and the more frequent spelling that it varies.

    Words of fewer than ``min_letters`` code points or ``min_count`` occurrences, and
    nulls, are left out. Two words are near if they differ by one inserted, deleted
    or replaced code point; ``n_near`` counts these. The ``form`` of a word is the
    most frequent near one, the first in code-point order of equally frequent ones,
    if that is ``ratio`` times as frequent (more than once) or more; ``form_n`` is its
    count. Both are null if there is none. ``root`` is where following the forms ends.
    """
    if ratio <= 1:
        raise ValueError("forms have to be more frequent than their variants")
    path = run_dir(words.sparkSession, "spelling")
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    # Numbers follow the order of the words, so that ties can be settled by number.
    counts = stored(counts, f"{path}/counts").orderBy("word").select(F.monotonically_increasing_id().alias("no"), "word", "n")
    counts = stored(counts, f"{path}/words")
    near = stored(_neighbours(_node_pairs(counts)), f"{path}/near")
    forms = near.join(counts, "no").where(-F.col("best.order") >= ratio * F.col("n")).select("no", F.col("best.no").alias("form"))
    roots = _roots(forms, path)
    names = counts.select(F.col("no").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    root_names = counts.select(F.col("no").alias("root"), F.col("word").alias("root_word"))
    rows = counts.join(near.select("no", "n_near"), "no", "left").join(forms, "no", "left").join(roots, "no", "left")
    return rows.join(names, "form", "left").join(root_names, "root", "left").select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n",
    )
