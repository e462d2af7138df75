"""SentencePiece encoding and decoding as a weighted transducer.

The model compiles into three relations: the normaliser (spaces become ``▁``,
with one in front), the pieces, and a fallback that spells any other character
by its bytes. Composed with a text they form a lattice whose arcs are pieces.
In a merge-trained (BPE) model an arc may follow another at no cost if merging
by rank keeps the border between them, and at infinite cost otherwise. Exactly
one path to each position is then finite, so the shortest path in the tropical
semiring is what merging would give. The search tries long pieces first and
never enters a position again from which the end was out of reach.

No piece spans the border of two words, so each word is composed alone and its
path is kept for the next time the word comes up.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from wharf.llm.hashing import utf8
from wharf.llm.packing import give_back, tidy

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NEVER = float("inf")
ROWS = 200


class Paths(dict):
    """The ids of words met before, as bytes; a new word is composed when first asked for.

    When half of ``limit`` is full, its words become the ``older`` ones. Those that
    come up again move back, so frequent words are never composed anew.
    """

    limit = 300_000
    compose = None

    def __init__(self):
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        self[word] = found = self.compose(word) if found is None else found
        return found


@dataclass
class Transducer:
    """A compiled model. ``ranks`` orders merges (less is earlier), ``left`` and
    ``right`` chain a piece to the symbols at its edges before each merge."""

    ids: dict[str, int]
    ranks: dict[str, float]
    spelled: list[bytes]
    bytes_: list[int]
    prefix: bool
    begun: dict[str, int]  # all that pieces begin with: the piece itself, or -1
    names: list[str]
    sizes: list[int]  # characters of each piece; the last is that of -1
    left: dict[str, tuple] = field(default_factory=dict)
    right: dict[str, tuple] = field(default_factory=dict)
    paths: Paths = field(default_factory=lambda: Paths())
    borders: dict[int, bool] = field(default_factory=dict)  # whether one piece can follow another

    @classmethod
    def compile(cls, model: bytes) -> Transducer:
        proto = model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
            raise ValueError("only merge-trained models with byte fallback and plain spaces are supported")
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece spans two words")
        spelled = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else b"" if p.type == CONTROL else p.piece.replace(SPACE, " ").encode()
            for p in proto.pieces
        ]
        bytes_ = [i for i, p in enumerate(proto.pieces) if p.type == BYTE]
        ranks = {p: -proto.pieces[i].score for p, i in pieces.items()}
        begun = {p[:k]: pieces.get(p[:k], -1) for p in pieces for k in range(1, len(p) + 1)}
        names = [p.piece for p in proto.pieces]
        made = cls(pieces, ranks, spelled, bytes_, rules.add_dummy_prefix, begun, names, [*map(len, names), 1])
        made.paths.compose = made.word_ids
        return made

    def merge(self, text: str, below: float = NEVER) -> list[str]:
        """Merge neighbours by rank, the leftmost of equals first, up to rank ``below``.
        A queue holds the merges that are open, so long runs take little more than linear time."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ranks = self.ranks.get
        todo = [(rank, k, a + b) for k, (a, b) in enumerate(zip(text, text[1:])) if (rank := ranks(a + b, NEVER)) < below]
        heapq.heapify(todo)
        while todo:
            _, at, whole = heapq.heappop(todo)
            other = after[at]
            if parts[at] is None or other >= len(parts) or parts[at] + parts[other] != whole:
                continue  # one of the two was merged with another part since
            parts[at], parts[other], after[at] = whole, None, after[other]
            if after[at] < len(parts):
                before[after[at]] = at
            for left in (before[at], at):
                right = after[left] if left >= 0 else len(parts)
                if right < len(parts) and (rank := ranks(parts[left] + parts[right], NEVER)) < below:
                    heapq.heappush(todo, (rank, left, parts[left] + parts[right]))
        return [part for part in parts if part is not None]

    def _chain(self, piece: str) -> None:
        """Record the edge symbols of ``piece``, the last merge first."""
        if piece in self.left:
            return
        halves = self.merge(piece, self.ranks[piece]) if len(piece) > 1 else []
        if len(halves) == 2:
            for half in halves:
                self._chain(half)
            self.left[piece] = (piece, *self.left[halves[0]])
            self.right[piece] = (piece, *self.right[halves[1]])
        else:
            self.left[piece] = self.right[piece] = (piece,)

    def survives(self, before: int, after: int) -> bool:
        """Whether the border between two pieces outlives all merges: the arc then costs
        nothing, otherwise it is infinitely long."""
        before, after = self.names[before], self.names[after]
        self._chain(before)
        self._chain(after)
        ends, begins, ranks = self.right[before], self.left[after], self.ranks.get
        i, j = len(ends) - 1, len(begins) - 1
        while True:
            next_end = ranks(ends[i - 1]) if i else NEVER
            next_begin = ranks(begins[j - 1]) if j else NEVER
            across = ranks(ends[i] + begins[j], NEVER)
            if across < next_end and across <= next_begin:
                return False
            if not i and not j:
                return True
            if next_end <= next_begin:
                i -= 1
            else:
                j -= 1

    def shortest_path(self, word: str) -> list[int]:
        """The arcs of a word: piece ids, or -1 for a character that no piece spells."""
        if word.startswith(SPACE * 2):  # runs of spaces tie in rank, so position decides
            return [self.ids.get(piece, -1) for piece in self.merge(word)]
        path, todo, closed, at, end, before = [], [], set(), 0, len(word), -1
        sizes, borders, begun, count = self.sizes, self.borders, self.begun.get, len(self.sizes)
        while at < end:
            # The pieces that begin here, the longest last, or else the character alone.
            arcs = []
            for to in range(at + 1, end + 1):
                piece = begun(word[at:to])
                if piece is None:
                    break
                if piece >= 0:
                    arcs.append(piece)
            todo.append(arcs or [-1])
            while True:
                if not todo[-1]:  # no way on from here
                    closed.add(at)
                    todo.pop()
                    at -= sizes[path.pop()]
                    before = path[-1] if path else -1
                    continue
                arc = todo[-1].pop()
                if closed and at + sizes[arc] in closed:
                    continue
                if before >= 0 <= arc:
                    pair = before * count + arc
                    free = borders.get(pair)
                    if free is None:
                        if len(borders) >= self.paths.limit:
                            borders.clear()
                        borders[pair] = free = self.survives(before, arc)
                    if not free:
                        continue
                path.append(arc)
                at += sizes[arc]
                before = arc
                break
        return path

    def word_ids(self, word: str) -> bytes:
        path = self.shortest_path(word)
        if -1 in path:
            ids, at = [], 0
            for arc in path:
                ids += [arc] if arc >= 0 else [self.bytes_[b] for b in word[at].encode()]
                at += self.sizes[arc]
            path = ids
        return array("i", path).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if text and self.prefix:
            text = " " + text
        words = WORDS.findall(text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.paths.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids))
        return (text[1:] if self.prefix and text[:1] == b" " else text).decode("utf-8", "replace")


WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model; a Python worker keeps it, and its paths, from task to task."""
    return Transducer.compile(model)


def _id_lists(found: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


def encode_pieces(text: Column, model: bytes) -> Column:
    """The piece ids of each text, an array of int; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return _id_lists([compiled(model).encode(t.decode()) for t in utf8(column)])

    return encode(text)


def add_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the piece ids of each text as ``piece_ids``, and as ``spells_text``
    whether these give the text again (the word mark is spelled as the space it stands
    for). A null text has no pieces. Columns of these names are replaced."""
    docs = docs.drop("piece_ids", "spells_text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):  # so that few texts are held in several forms
                rows = batch.slice(at, ROWS)
                texts = [t.decode() for t in utf8(rows[text])]
                ids = [transducer.encode(t) for t in texts]
                spells = [transducer.decode(i.tolist()) == t.replace(SPACE, " ") for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([*rows.columns, _id_lists(ids), pa.array(spells, pa.bool_())], [*rows.schema.names, "piece_ids", "spells_text"])
            batch = rows = texts = ids = spells = None  # the next batch is read before these names are used again
            give_back()

    schema = T.StructType([*docs.schema, T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("spells_text", T.BooleanType())])
    return docs.mapInArrow(tidy(add), schema)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text that piece ids spell; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        column = column.fill_null([])
        values = column.flatten().to_numpy(zero_copy_only=False)
        bounds = np.cumsum([0, *column.value_lengths().to_pylist()]).tolist()
        return pa.array([compiled(model).decode(values[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())

    return decode(ids)
