"""Packing documents into as few training sequences as possible.

Documents become pieces of at most a sequence's length. Only the number of pieces of each
length decides how they fit together, so the plan is made on that small table, whatever the
size of the corpus. First it is reduced by dominance: a piece that nothing else fits beside,
or a pair that no other company of its longer piece could beat, is packed for good. Best fit
places the remainder, longest first, in the sequence with the least room. The plan says how
often each filling occurs. Spark numbers the pieces by length, and each takes the place that
the plan has for its number.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.bpe import VOCABULARY, byte_letters
from comercia.llm.common import read_corpus, staged, tokenizer_file
from comercia.operators.ids import with_dense_ids

CAPACITY = 4096
END = 1
PIECE = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, found when first asked for.

    For a word of ASCII characters the tokenizer's merges are asked directly, piece by piece.
    Words with other characters or special tokens take the tokenizer's whole way.
    """

    def __init__(self, path: str, remembered: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or b"(?!)").search
        self.remembered = remembered

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > self.remembered:
            self.clear()
        if word.isascii() and not self.special(word):
            pieces = PIECE.findall(word.lower())
            ids = [t.id for piece in pieces for t in self.merge(piece.decode().translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found


def cut_into_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end: int = END, remembered: int = 600_000) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids`` for each piece of each row of ``docs``.

    A document is its token ids, by the vocabulary file ``path``, and the id ``end``. Only those
    of more than ``capacity`` ids are cut, into pieces of that length and a rest. ``start``
    counts the document's ids before the piece, and ``ids`` holds little-endian 32-bit numbers.
    A null text is empty, so its one piece is the end. Repeated rows are cut each; other columns
    are ignored. ``remembered`` bounds the words a task keeps the ids of.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(path, remembered)
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            keys = batch["doc_id"].to_pylist()
            for at in range(0, batch.num_rows, 500):  # small batches, as texts can be long
                rows = []
                for key, text in zip(keys[at : at + 500], batch["text"][at : at + 500]):
                    # On bytes, split() parts at the six ASCII blanks only, and no token spans those.
                    ids = b"".join(map(ids_of.__getitem__, (text.as_py() or b"").split())) + last
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        rows.append((key, piece, start // 4, len(part) // 4, part))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class Plan:
    """How pieces of given lengths fill sequences: which lengths each holds, and how many are alike."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.fillings: list[tuple[tuple[int, ...], int]] = []

    def fix(self, lengths: tuple[int, ...], times: int) -> None:
        self.fillings.append((lengths, times))
        for length in lengths:
            self.left[length] -= times

    def fix_dominant(self) -> None:
        """Pack what some best packing has in a sequence of its own.

        The longest piece ``a`` that fits beside ``b`` can stand for any company of ``b`` that is
        no longer in sum: in any packing, the two can change places. That covers all company if
        ``a`` fills the sequence, or if no two pieces fit beside ``b``. Fixing a set takes short
        pieces away, which can make another one dominant, so this goes on until nothing changes.
        """
        changed = True
        while changed:
            changed = False
            for b in np.flatnonzero(self.left)[::-1].tolist():
                while self.left[b]:
                    some = np.flatnonzero(self.left)
                    beside = some[(some <= self.capacity - b) & ((some != b) | (self.left[b] > 1))]
                    if not len(beside):
                        self.fix((b,), int(self.left[b]))
                    elif (a := int(beside[-1])) == self.capacity - b or 2 * int(some[0]) > self.capacity - b:
                        self.fix((b, a), int(self.left[b]) // 2 if a == b else int(min(self.left[a], self.left[b])))
                    else:
                        break
                    changed = True

    def fix_best(self) -> None:
        """Place the remaining pieces, longest first, each in the sequence with the least room for it.

        Sequences filled alike are one entry, so this takes as many steps as there are different
        fillings, not pieces.
        """
        open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by room
        rooms: list[int] = []
        for length in np.flatnonzero(self.left)[::-1].tolist():
            count = int(self.left[length])
            # Rooms of at least this length, least first. What is left of one may hold another piece.
            rooms = sorted(r for r in open_ if r >= length)
            heapq.heapify(rooms)
            while count:
                if not rooms:
                    lengths, times, room = (), -(-count // (self.capacity // length)), self.capacity
                else:
                    room = rooms[0]
                    lengths, times = open_[room].pop()
                    if not open_[room]:
                        del open_[heapq.heappop(rooms)]
                # A sequence takes pieces until none fits, before the next one is begun.
                each = min(room // length, count)
                full = min(times, count // each)
                count -= full * each
                parts = [(lengths + (length,) * each, full, room - length * each), (lengths, times - full, room)]
                for filling, some, rest in parts:
                    if some and filling:
                        if rest not in open_ and rest >= length:
                            heapq.heappush(rooms, rest)
                        open_.setdefault(rest, []).append((filling, some))
        self.fillings += [filling for same in open_.values() for filling in same]
        self.left[:] = 0

    def places(self) -> tuple[np.ndarray, ...]:
        """Runs of places, in order of length: where each starts in that order, its first sequence, and its offset.

        Pieces numbered by length take the places in turn; those of one run lie in sequences that
        follow one another.
        """
        runs, first = [], 0
        for lengths, times in self.fillings:
            offset = 0
            for length in lengths:
                runs.append((length, first, offset, times))
                offset += length
            first += times
        found = np.array(sorted(runs), np.int64).reshape(-1, 4)
        return np.cumsum(found[:, 3]) - found[:, 3], found[:, 1], found[:, 2]


def pack(pieces: DataFrame, order_by: list[str], capacity: int = CAPACITY, rows_per_range: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Each row lies in one sequence, whose rows follow one another from offset 0 and have at
    most ``capacity`` in sum. ``order_by`` names columns that tell the rows apart; rows equal in
    all of them are placed in any order. At most ``capacity`` counts, one for each length,
    reach the driver. An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = Plan(counts, capacity)
    plan.fix_dominant()
    plan.fix_best()
    places = pieces.sparkSession.sparkContext.broadcast(plan.places())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, firsts, offsets = places.value
        for batch in batches:
            nth = batch["__nth"].to_numpy() - 1
            run = np.searchsorted(starts, nth, side="right") - 1
            found = [pa.array(firsts[run] + nth - starts[run]), pa.array(offsets[run])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = with_dense_ids(pieces, ["length", *order_by], "__nth", rows_per_range=rows_per_range)
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(place, schema)


def join_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids``: the ids of each sequence's pieces, one after another."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = cut_into_pieces(read_corpus(spark, root), tokenizer_file(VOCABULARY)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(staged(pieces, "token-pieces"), ["doc_id", "piece", "ids_crc32"])
