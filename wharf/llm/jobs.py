"""Ready-made jobs over the corpus tables ``documents``, ``pages``,
``benchmark`` and ``labels`` of a folder, one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.decontamination import contamination
from wharf.llm.exact_repeats import remove_repeats
from wharf.llm.language import fit_languages, predict_language
from wharf.llm.line_quality import judge_documents
from wharf.llm.passages import remove_repeated_passages
from wharf.llm.pieces import add_pieces
from wharf.llm.similarity_join import join_similar
from wharf.llm.token_files import read_tokens, write_tokens
from wharf.llm.toxicity import fit_toxicity, sample_labels, toxicity_score
from wharf.llm.url_filter import Rule, host_and_path, judge_urls
from wharf.llm.warc import read_archives, write_archives
from wharf.llm.whitening import whiten
from wharf.workspace import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's share of the data, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages of 50 words or more that an earlier one
    nearly repeats: their places, the documents they come from, and the rest."""
    return remove_repeated_passages(table(spark, folder, "documents")).select("doc_id", "passages", "sources", "text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of copies, number of similar classes, and group."""
    return join_similar(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without 50-byte strings of earlier ones."""
    cut = remove_repeats(table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    path = run_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels.where(~held_out))), "doc_id")
    model = fit_toxicity(labelled, fit_languages(docs.where(~held_out)))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    return judge_documents(table(spark, folder, "documents")).drop("text")


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then list its documents from them."""
    path = run_dir(spark, "tokens")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        write_tokens(table(spark, folder, "documents"), path, file.read(), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def with_pieces(docs: DataFrame) -> DataFrame:
    """Documents with their SentencePiece ids, and whether these spell the text again."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return add_pieces(docs, file.read())


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    return with_pieces(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = predict_language(F.col("text"), fit_languages(docs.where(~held_out)))
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found.alias("found"))
    return docs.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


#: Words that name unwanted sites.
UNWANTED_SITES = ("ads", "adult", "bets", "casino", "escort", "pills", "poker", "porn", "spam", "torrent", "viagra", "xxx")
SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be kept, by its address. Rules decide first; of the
    others, the pages of hosts with an unwanted word in their name are listed
    by address and blocked."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    unwanted = F.arrays_overlap(F.split(host, "[^a-z0-9]"), F.array(*map(F.lit, UNWANTED_SITES)))
    return judge_urls(pages, pages.where(unwanted).select(F.concat(host, path)), SITE_RULES).drop("url")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on its first four whitened components, one row for each."""
    whitened = whiten(table(spark, folder, "embeddings"), components=4)
    return whitened.select(
        "vec_id",
        F.posexplode("whitened").alias("component", "whitened"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "explained",
        "identity_error",
    ).select(
        "vec_id",
        (F.col("component") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.col("explained")[F.col("component")].alias("explained"),
        "identity_error",
    )
