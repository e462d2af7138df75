"""Allow and block lists for page addresses, looked up without a join.

Rules on hosts and paths come first. Every other address is looked up in a list
of blocked ones, held as a cascade of Bloom filters: the first holds the listed
addresses, the second those others of the corpus that the first takes for
listed, the third the listed ones that the second takes for others, and so on
until a filter errs on none. As the cascade is built over every address that it
will be asked for, its answers are exact. DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.expressions import ascii_lower
from wharf.llm.tables import free_name, stored
from wharf.workspace import run_dir

HASHES = 7
#: The first filter errs on about 1 key in 120; the later ones hold few keys, and err on 1 in 15,000.
FIRST_BITS, LATER_BITS = 10, 24
#: Listed keys of one cascade; its filters then take 10 MB, so tasks can hold them.
SLICE_KEYS = 8_000_000


class Rule(NamedTuple):
    """``verdict`` for the pages below ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host of ``url``, with A-Z in lower case, and its path without query or
    fragment; both are empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return ascii_lower(host), path


def fitting_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (its host and path) and
    ``verdict``; of rules of one length that with the longer host. Null if none fits."""
    ranked = sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host)), reverse=True)
    answers = [F.when(r.fits(host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ranked]
    return F.coalesce(*answers, F.lit(None).cast("struct<rule string, verdict string>"))


def _slots(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(64 * words)) for i in range(HASHES)]


def _holds(bits: Column, words: int, key: Column, level: int) -> Column:
    tests = [F.getbit(bits[F.shiftright(s, 6).cast("int")], s.bitwiseAND(63).cast("int")) == 1 for s in _slots(key, level, words)]
    return reduce(Column.__and__, tests)


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe``. Both have one
    column of texts, ``key``; repeats and nulls do not matter. Building compares
    whole keys, but only of those that the first filter lets through."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.path, self.words = run_dir(listed.sparkSession, "url-cascade"), []
        held = stored(listed.dropna().distinct(), f"{self.path}/listed")
        self.filters = self._filter(held, held.count() * FIRST_BITS)
        passed = self._passing(universe).select("key", F.lit(False).alias("listed"))
        both = passed.union(held.select("key", F.lit(True))).groupBy("key").agg(F.max("listed").alias("listed"))
        wrong = stored(both.where("not listed").select("key"), f"{self.path}/wrong-0")
        while count := wrong.count():
            self.filters = self.filters.union(self._filter(wrong, count * LATER_BITS))
            held, wrong = wrong, stored(self._passing(held), f"{self.path}/wrong-{len(self.words)}")

    def _filter(self, keys: DataFrame, size: int) -> DataFrame:
        """One row: the next ``level``, and a Bloom filter of ``keys`` in 64-bit
        ``words``, which have ``size`` bits together or a few more."""
        level, words = len(self.words), 1 + size // 64
        slot = keys.select(F.explode(F.array(*_slots(F.col("key"), level, words))).alias("slot"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63).cast("int"))
        bits = slot.select(F.shiftright("slot", 6).alias("word"), bit.alias("bits"))
        empty = keys.sparkSession.range(words).select("id", F.lit(0).cast("long"))
        bits = bits.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        row = bits.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("all"))
        self.words.append(words)
        return stored(row.select(F.lit(level).alias("level"), F.col("all.bits").alias("words")), f"{self.path}/filter-{level}")

    def _passing(self, keys: DataFrame) -> DataFrame:
        """The ``keys`` that the last filter holds or takes for held."""
        level = len(self.words) - 1
        bits = self.filters.where(F.col("level") == level).select("words").scalar()
        return keys.withColumn("_bits", bits).where(_holds(F.col("_bits"), self.words[level], F.col("key"), level)).drop("_bits")

    def mark(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """``rows`` with a column ``name``: whether ``key`` is listed; false for null."""
        filters, held = free_name(rows, "_filters"), free_name(rows, "_key")
        every = self.filters.agg(F.array_sort(F.collect_list(F.struct("level", "words"))).alias("all"))
        answer = F.lit(len(self.words) % 2 == 1)
        for level in reversed(range(len(self.words))):
            bits = F.col(filters)[level]["words"]
            answer = F.when(_holds(bits, self.words[level], F.col(held), level), answer).otherwise(level % 2 == 1)
        rows = rows.withColumns({filters: every.scalar(), held: key})
        return rows.withColumn(name, F.col(held).isNotNull() & answer).drop(filters, held)


def _judge(pages: DataFrame, listed: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """``pages`` has ``host`` and ``path`` already."""
    address, fits = F.concat("host", "path"), fitting_rule(F.col("host"), F.col("path"), rules)
    pages = Cascade(listed, pages.select(address.alias("key"))).mark(pages, address, "verdict")
    verdict = F.coalesce(fits["verdict"], F.when(F.col("verdict"), "block").otherwise("allow"))
    return pages.withColumns({"rule": fits["rule"], "verdict": verdict})


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Iterable[Rule] = (), url: str = "url", slice_keys: int = SLICE_KEYS) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decided, if any, and the
    ``verdict``: the rule's, else ``block`` for addresses in ``listed``.

    ``listed`` has one column of addresses: host and path, as ``host_and_path``
    gives them, joined. Columns of ``pages`` with the names of new ones are
    replaced. A page without a url has an empty address; repeated pages are all
    judged. The addresses are split by their hash into slices of about
    ``slice_keys`` listed ones, each with filters of its own, so that these stay
    small however long the list is.
    """
    host, path = host_and_path(F.col(url))
    pages, listed = pages.withColumns({"host": host, "path": path}), listed.toDF("key")
    slices = 1 + listed.count() // slice_keys

    def own(rows: DataFrame, key: Column, i: int) -> DataFrame:
        return rows.where(F.pmod(F.xxhash64(key), F.lit(slices)) == i)

    address = F.concat("host", "path")
    return reduce(
        DataFrame.union,
        (_judge(own(pages, address, i), own(listed, F.col("key"), i), rules) for i in range(slices)),
    )
