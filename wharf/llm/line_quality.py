"""Quality rules for crawled documents, led by how often a host repeats a line.

Menus, licence notes and cookie banners stand on many pages of a host. Lines
are normalised and hashed, the distinct documents that hold each one are
counted for every host, and lines above the host's limit are removed. A
document of which too little remains is rejected, as are very short texts and
texts that mostly repeat themselves. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.expressions import ascii_lower, let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
INDEX_BITS = 24


def spaced_words(text: Column) -> Column:
    """The runs of characters between white space, in order; none for null."""
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.filter(F.split(F.coalesce(text, F.lit("")), " "), lambda word: word != "")


def repeated_words(words: Column, n: int = 3) -> Column:
    """How many words stand in an n-word window that the text has twice or more.

    Window hashes are sorted with their positions in the low bits, as plain
    numbers, so that repeats become neighbours; neighbours are then compared in
    full. Texts of over 16 million words sort pairs of hash and position.
    """
    low = (1 << INDEX_BITS) - 1

    def windows(words: Column) -> Column:
        first = F.slice(words, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(0)))
        return F.transform(first, lambda word, at: F.xxhash64(word, *(F.get(words, at + j) for j in range(1, n))))

    def places(grams: Column) -> Column:
        """Positions of repeated windows."""

        def twins(ranked: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                alike = F.shiftright(x, INDEX_BITS) == F.shiftright(y, INDEX_BITS)
                return alike & (F.get(grams, x.bitwiseAND(low).cast("int")) == F.get(grams, y.bitwiseAND(low).cast("int")))

            twice = F.filter(ranked, lambda x, k: same(x, F.get(ranked, k + 1)) | same(x, F.get(ranked, k - 1)))
            return F.transform(twice, lambda x: x.bitwiseAND(low).cast("int"))

        def wide_twins(ranked: Column) -> Column:
            same = lambda x, k: x["gram"] == F.get(ranked, k)["gram"]
            return F.transform(F.filter(ranked, lambda x, k: same(x, k + 1) | same(x, k - 1)), lambda x: x["at"])

        packed = F.transform(grams, lambda gram, at: gram.bitwiseAND(~low).bitwiseOR(at.cast("long")))
        pairs = F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")))
        return F.when(F.size(grams) <= low, let(F.sort_array(packed), twins)).otherwise(let(F.sort_array(pairs), wide_twins))

    def count(grams: Column) -> Column:
        inside = F.transform(places(grams), lambda at: F.array(*(at + j for j in range(n))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(F.size(F.array_distinct(F.flatten(inside))))

    return let(words, lambda words: let(windows(words), count))


def text_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))


def text_measures(text: Column) -> Column:
    """A struct of the text's words, their characters, symbols, repeated lines
    and repeated words; all 0 for null."""

    def measure(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit(SYMBOL)), F.lit(0)).cast("long").alias("n_symbols"),
            let(text_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return let(spaced_words(text), measure)


def line_key(line: Column) -> Column:
    """One number for a line in lower case, without digits and outer spaces. A line
    of nothing else, such as a row of a table, keeps its digits."""
    rest = F.trim(F.regexp_replace(ascii_lower(line), r"[0-9\s]+", " "))
    return F.xxhash64(F.when(rest == "", F.trim(line)).otherwise(rest))


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeated: float = 0.5,
    line_share: float = 0.02,
    line_documents: int = 20,
    max_removed: float = 0.5,
) -> DataFrame:
    """Measure each text and decide whether to keep it.

    A line is common if it stands in more than ``line_documents`` documents of
    its ``host`` and in more than ``line_share`` of them. Lines are compared in
    lower case, without digits and outer spaces, unless they are all digits; copies
    of one text count as one document. A document is kept unless ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeated`` of them in repeated three-word windows)
    or common lines hold more than ``max_removed`` of its words.

    Returns one row per input row: ``doc_id``, the measures of
    ``text_measures``, ``n_common_words``, ``base_failed``, ``kept``, and
    ``text`` without its common lines. A null text has no words and fails; null
    hosts form one host of their own.
    """
    own = docs.select(
        "doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("text_key")
    )
    keyed = F.transform(text_lines(F.col("text")), lambda line: F.struct(line_key(line).alias("line"), F.size(spaced_words(line)).alias("words")))
    lines = own.select("host", "text_key", F.explode(keyed).alias("x")).select("host", "text_key", "x.*")
    lines = lines.groupBy("host", "text_key", "line").agg(F.sum("words").alias("words"), F.count("*").alias("copies"))

    hosts = own.groupBy("host").agg(F.count_distinct("text_key").alias("documents"))
    common = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > line_documents)
    common = common.join(hosts, "host").where(F.col("n") > line_share * F.col("documents")).select("host", "line")
    held = lines.join(common, ["host", "line"]).groupBy("host", "text_key")
    held = held.agg(F.sum("words").alias("n_common_words"), F.collect_set("line").alias("common_lines"))

    judged = own.withColumn("m", text_measures(F.col("text"))).join(held, ["host", "text_key"], "left")
    judged = judged.select("doc_id", "text", "m.*", F.coalesce("n_common_words", F.lit(0).cast("long")).alias("n_common_words"), "common_lines")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("common_lines", line_key(line)))
    return judged.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("n_common_words") <= max_removed * F.col("n_words")),
            "text": F.when(F.col("common_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")),
        }
    ).drop("common_lines")
