"""The transducer against the library that the model was made for."""

from __future__ import annotations

import os
import random

import sentencepiece
from pyspark.sql import functions as F

from wharf.llm.pieces import Transducer, add_pieces, decode_pieces, encode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts() -> list[str]:
    """Made-up texts from syllables, odd characters and runs of spaces."""
    rng = random.Random(10)
    some = ["th", "e", "ing", "er", "str", "ou", "a", "aa", "lle", "é", "ñ", "ß", "日本", "𝒳", "😀", "\n", "\t", "12", "▁", "ll", "n", "tion"]
    some += [" ", "  ", ", ", " S", " Th", "    "]
    return ["", " ", "▁", "aaaaaaaaa", "hello world", "\x00", *("".join(rng.choices(some, k=rng.randint(1, 40))) for _ in range(5000))]


def test_same_ids_as_the_library():
    library, own = sentencepiece.SentencePieceProcessor(model_file=PATH), Transducer.compile(open(PATH, "rb").read())
    for text in texts():
        assert own.encode(text).tolist() == library.encode(text), text
        assert own.decode(own.encode(text).tolist()) == text.replace("▁", " ")


def test_columns(spark):
    model, rows = open(PATH, "rb").read(), [(t,) for t in [None, *texts()[:200]]]
    ids = spark.createDataFrame(rows, "text string").withColumn("ids", encode_pieces(F.col("text"), model))
    for r in ids.withColumn("back", decode_pieces(F.col("ids"), model)).collect():
        assert r.back == (r.text or "").replace("▁", " ") and bool(r.ids) == bool(r.text)
    for r in add_pieces(ids.withColumn("piece_ids", F.lit("old")), model).collect():
        assert r.piece_ids == r.ids and r.spells_text
    assert ids.limit(0).collect() == []


def test_long_runs_of_spaces():
    library, own = sentencepiece.SentencePieceProcessor(model_file=PATH), Transducer.compile(open(PATH, "rb").read())
    for text in (" " * 60_000 + "the", "the" + " " * 60_001, "a " * 3 + " " * 777 + "aaaa"):
        assert own.encode(text).tolist() == library.encode(text)


def test_frequent_words_outlive_a_full_cache():
    own = Transducer.compile(open(PATH, "rb").read())
    own.paths.limit, composed = 20, []
    own.paths.compose = lambda word: composed.append(word) or own.word_ids(word)
    for i in range(200):
        own.encode(f"often w{i}")
    assert composed.count("▁often") == 1 and len(own.paths) + len(own.paths.older) <= 20
