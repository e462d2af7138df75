"""Token ids of a corpus in compact binary files.

Ids are coded by a range asymmetric numeral system: frequent ids take few bits.
A file has one frequency table, counted over all its ids and shared by its
blocks. A block codes a fixed number of ids in interleaved lanes, which numpy
advances together, and opens with a checkpoint (how many ids precede it, the
state of each lane) and a checksum, so blocks can be decoded apart.

A file is: ``TOKR``; the numbers of documents, blocks and distinct ids; for each
document its id and its number of ids; the table of ids and frequencies; then
the blocks. All numbers are little-endian.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wharf.llm.files import read_files, write_files
from wharf.llm.hashing import pieces, utf8
from wharf.llm.packing import part_count

MAGIC = b"TOKR"
LANES, BLOCK = 2048, 1 << 18
SCALE = 20
FILE_BYTES = 16 << 20
NO_ID = (1 << 63) - 1
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to sum to 2 ** SCALE, each at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    share = np.maximum(1, counts * ((1 << SCALE) - len(counts)) // max(counts.sum(), 1))
    if len(share):
        share[np.argmax(share)] += (1 << SCALE) - share.sum()
    return symbols.astype(np.uint32), share.astype(np.uint64)


def encode_block(places: np.ndarray, freq: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final lane states and 32-bit words of a block of table places."""
    state, words = np.full(LANES, _LOW), []
    for at in range((len(places) - 1) // LANES * LANES, -1, -LANES):
        place = places[at : at + LANES]
        f, x = freq[place], state[: len(place)]
        full = x >= f << np.uint64(63 - SCALE)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        turns = x // f
        state[: len(place)] = (turns << np.uint64(SCALE)) + x - turns * f + start[place]
    return state, np.concatenate(words[::-1])


def decode_block(n: int, state: np.ndarray, words: np.ndarray, freq: np.ndarray, start: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The n table places of a block; ``slots`` maps each share of the scale to its place."""
    places, state, read = np.empty(n, slots.dtype), state.copy(), 0
    for at in range(0, n, LANES):
        x = state[: min(LANES, n - at)]
        slot = x & np.uint64((1 << SCALE) - 1)
        place = places[at : at + LANES] = slots[slot]
        x = freq[place] * (x >> np.uint64(SCALE)) + slot - start[place]
        low = np.flatnonzero(x < _LOW)
        x[low] = x[low] << _WORD | words[read : read + len(low)]
        read += len(low)
        state[: len(x)] = x
    return places


def encode_file(docs: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    symbols, freq = frequency_table(ids)
    start = np.cumsum(freq) - freq
    place_of = np.zeros(int(symbols[-1]) + 1 if len(symbols) else 0, np.int32)
    place_of[symbols] = np.arange(len(symbols))
    places = place_of[ids]
    parts = [
        MAGIC, np.array([len(docs), -(-len(ids) // BLOCK), len(symbols)], "<u8").tobytes(),
        docs.astype("<i8").tobytes(), sizes.astype("<u8").tobytes(), symbols.astype("<u4").tobytes(), freq.astype("<u4").tobytes(),
    ]
    for at in range(0, len(ids), BLOCK):
        state, words = encode_block(places[at : at + BLOCK], freq, start)
        block = ids[at : at + BLOCK].astype("<u4")
        head = np.array([at, len(block), len(words), zlib.crc32(block)], "<u8")
        parts += [head.tobytes(), state.astype("<u8").tobytes(), words.astype("<u4").tobytes()]
    return b"".join(parts)


def decode_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of ids, and all ids; raises ValueError if a
    checkpoint or checksum does not match."""
    at = len(MAGIC)

    def take(n: int, kind: str) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, int(n), at)
        at += found.nbytes
        return found

    if data[:at] != MAGIC:
        raise ValueError("not a token file")
    n_docs, n_blocks, n_symbols = take(3, "<u8")
    docs, sizes, symbols = take(n_docs, "<i8"), take(n_docs, "<u8"), take(n_symbols, "<u4")
    freq = take(n_symbols, "<u4").astype(np.uint64)
    start, slots = np.cumsum(freq) - freq, np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    ids = np.empty(int(sizes.sum()), "<u4")
    for _ in range(int(n_blocks)):
        first, n, n_words, checksum = map(int, take(4, "<u8"))
        state = take(LANES, "<u8")
        block = ids[first : first + n] = symbols[decode_block(n, state, take(n_words, "<u4"), freq, start, slots)]
        if zlib.crc32(block) != checksum:
            raise ValueError(f"the block at id {first} is damaged")
    return docs, sizes, ids


SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and the word after it: a byte-level tokenizer never joins two of these.
PIECES = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
SPACED = re.compile(f" [^{SPACE}]+")


class CachedTokenizer:
    """A tokenizer that keeps the ids of pieces of text for when they come up again.

    When half of ``limit`` is full, the pieces become the ``older`` ones. Those that come
    up again move back, so frequent pieces are never encoded anew.
    """

    def __init__(self, definition: str, limit: int = 400_000):
        self.tokenizer, self.limit = Tokenizer.from_str(definition), limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that begin with a space
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True

    def ids_of(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def learn(self, words: list[str]) -> None:
        """Encode new words that each begin with their only space, many as one text."""
        for a in range(0, len(words), 1000):
            some = words[a : a + 1000]
            ids = np.frombuffer(self.ids_of(["".join(some)])[0], np.uint32)
            cuts = np.flatnonzero(self.opens[ids]).tolist()
            if len(cuts) == len(some):
                self.known.update(zip(some, [ids[i:j].tobytes() for i, j in zip(cuts, [*cuts[1:], len(ids)])]))
            else:
                self.known.update(zip(some, self.ids_of(some)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes. Texts that spell a special token are
        given to the tokenizer whole."""
        whole = [any(s in text for s in self.special) for text in texts]
        parts = [[text] if w else PIECES.findall(text) for text, w in zip(texts, whole)]
        if len(self.known) >= self.limit // 2:
            self.older, self.known = self.known, {}
        new = set().union(*parts).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((x, self.older[x]) for x in again)
        new -= again
        words = [x for x in new if SPACED.fullmatch(x)]
        self.learn(words)
        new = list(new.difference(words))
        self.known.update(zip(new, self.ids_of(new)))
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]


@lru_cache(maxsize=2)
def cached(definition: str) -> CachedTokenizer:
    """A tokenizer that a Python worker keeps, with its pieces, from task to task."""
    return CachedTokenizer(definition)


def _files(definition: str, end_id: int) -> Callable:
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = cached(definition), np.uint32(end_id).tobytes()
        docs, ids = [], []
        for batch in batches:
            docs += batch["doc"].to_pylist()
            texts = utf8(batch["text"])
            for run in pieces(texts):
                ids += [x + end for x in tokenizer.encode([text.decode() for text in texts[run]])]
        if docs:
            sizes = np.array([len(x) // 4 for x in ids])
            data = encode_file(np.array(docs), sizes, np.frombuffer(b"".join(ids), np.uint32))
            yield pa.RecordBatch.from_pydict({"value": [data]})

    return files


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, file_bytes: int = FILE_BYTES) -> None:
    """Tokenize every ``text`` and write the ids in ascending ``doc_id`` order.

    ``tokenizer`` is the JSON definition of a byte-level tokenizer that splits
    texts at white space; ``end_id`` closes each document. A null text is empty,
    and a null ``doc_id`` comes last.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    ordered = docs.repartitionByRange(part_count(docs, "text", file_bytes), "doc").sortWithinPartitions("doc", "text")
    write_files(ordered.mapInArrow(_files(tokenizer, end_id), "value binary"), path)


DOCUMENT = "path string, doc_id long, at long, n_tokens long, ids binary"


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, data in zip(batch["path"], batch["content"]):
            docs, sizes, ids = decode_file(data.as_py())
            ends = np.cumsum(sizes).astype(np.int64)
            starts = ends - sizes.astype(np.int64)
            for a in range(0, len(docs), 500):
                some = slice(a, a + 500)
                each = [ids[s:e].tobytes() for s, e in zip(starts[some], ends[some])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(each)), pa.array(docs[some]), pa.array(starts[some]), pa.array(sizes[some].astype(np.int64)), pa.array(each, pa.binary())],
                    ["path", "doc_id", "at", "n_tokens", "ids"],
                )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (how many ids all documents
    before it have), ``n_tokens``, and ``ids`` as little-endian 32-bit numbers."""
    found = read_files(spark, path).mapInArrow(_documents, DOCUMENT)
    files = read_files(spark, path).mapInArrow(_totals, "path string, first long, n long")
    before = F.sum("n").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    found = found.join(files, "path")
    return found.select(F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's first document and number of ids, from its head alone."""
    for batch in batches:
        for path, data in zip(batch["path"], batch["content"]):
            data, at = data.as_py(), len(MAGIC) + 24
            n = int.from_bytes(data[len(MAGIC) : len(MAGIC) + 8], "little")
            total = int(np.frombuffer(data, "<u8", n, at + 8 * n).sum())
            first = int.from_bytes(data[at : at + 8], "little", signed=True)
            yield pa.RecordBatch.from_pydict({"path": [path.as_py()], "first": [first], "n": [total]})
