"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

A word's merges are found with a segment tree over the ranks of its adjacent pairs.
The root holds the leftmost pair of the lowest rank; merging it changes three leaves,
each a path to the root. The trees of many words are rows of one array, so a step of
all of them is a few array operations.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.common import WORD, read_corpus, tokenizer_file
from comercia.llm.token_counts import byte_batches

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
# How the vocabulary cuts a word into the pieces that merges stay within.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
NO_PAIR = np.int64(1) << 60


def byte_letters() -> list[str]:
    """The letter a byte-level vocabulary writes for each byte: itself if it prints, else one from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


class MergeTrees:
    """The vocabulary's merges, applied to many pieces at a time."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(ids.values()) + 1
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.rank_of = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank_of]

    def keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank of each pair, then its place, as one number; ``NO_PAIR`` where nothing merges."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.rank_of[at] * width + place, NO_PAIR)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
        """The final ids of pieces, whose bytes' ids follow one another in ``symbols``."""
        found: list[list[int]] = [[]] * len(sizes)
        starts = np.cumsum(sizes) - sizes
        widths = 1 << np.frexp(sizes)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            # At most about 2^22 cells are worked on at a time, however long the pieces are.
            for part in np.array_split(rows, -(-len(rows) * width >> 22) or 1):
                filled = np.arange(width) < sizes[part, None]
                grid = np.full(filled.shape, -1, dtype=np.int64)
                grid[filled] = symbols[(starts[part, None] + np.arange(width))[filled]]
                merged = self._merge_grid(grid)
                ids = merged[merged >= 0].tolist()
                end = 0
                for row, count in zip(part.tolist(), (merged >= 0).sum(axis=1).tolist(), strict=True):
                    found[row] = ids[end : end + count]
                    end += count
        return found

    def _merge_grid(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row of ``ids`` in place; -1 marks cells without a symbol, the last cell always."""
        n, width = ids.shape
        place = np.arange(width)
        following = np.tile(place + 1, (n, 1))
        previous = np.tile(place - 1, (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR)
        tree[:, width:-1] = self.keys(ids[:, :-1], ids[:, 1:], place[:-1], width)
        for level in (width >> k for k in range(1, width.bit_length())):
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        rows = np.arange(n)

        def update(at: np.ndarray, key: np.ndarray) -> None:
            node = at + width
            tree[rows, node] = key
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        while len(rows := rows[tree[rows, 1] < NO_PAIR]):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = following[rows, at]
            after = np.minimum(following[rows, gone], width - 1)
            before = previous[rows, at]
            ids[rows, at] = self.merged[rank]
            ids[rows, gone] = -1
            following[rows, at] = after
            previous[rows, after] = at
            update(gone, np.full(len(rows), NO_PAIR))
            update(at, self.keys(ids[rows, at], ids[rows, after], at, width))
            # Without a symbol before, the leaf of the unused last cell is written instead.
            left = np.where(before >= 0, ids[rows, before], -1)
            key = self.keys(left, ids[rows, at], before, width)
            update(np.where(before >= 0, before, width - 1), np.where(before >= 0, key, NO_PAIR))
        return ids


class Vocabulary:
    """A word-level BPE vocabulary file: lower case, white space dropped, word ends marked."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ids = parts["model"]["vocab"]
        self.trees = MergeTrees(ids, [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]])
        self.inner = np.array([ids[c] for c in byte_letters()], dtype=np.int64)
        self.last = np.array([ids[c + WORD_END] for c in byte_letters()], dtype=np.int64)
        by_id = {i: token for token, i in (ids | self.special).items()}
        self.tokens = pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)])
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split_special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")").split if self.special else None

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of each word; a special token written in a word counts as that token."""
        plan: list[list[int]] = []
        pieces: dict[str, int] = {}

        def add(piece: str) -> int:
            return -1 - pieces.setdefault(piece, len(pieces))

        for word in words:
            if word.isascii() and word.isalpha():  # most words are one piece as they stand
                plan.append([add(word.lower())])
                continue
            parts: list[int] = []  # ids of special tokens as they are, others as -1 - place in pieces
            for text in self.split_special(word) if self.split_special else [word]:
                if text in self.special:
                    parts.append(self.special[text])
                    continue
                # Letter by letter, a final sigma has no lower case of its own.
                parts += map(add, PIECE.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()))
            plan.append(parts)
        encoded = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        raw = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        merged = self.trees.merge(symbols, sizes)
        return [
            tuple(merged[-1 - parts[0]])
            if len(parts) == 1 and parts[0] < 0
            else tuple(chain.from_iterable([p] if p >= 0 else merged[-1 - p] for p in parts))
            for parts in plan
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list, joined by spaces; the vocabulary names no other decoder."""
        tokens = self.tokens.take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), " ")


def _encoder(path: str, batch_bytes: int, remembered: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(path)
        split = re.compile(WORD).findall
        known: dict[str, tuple[int, ...]] = {}
        for rows in batches:
            keys = iter(rows["doc_id"].to_pylist())
            texts = ((t, len(t)) for t in (t.as_py() or "" for t in rows["text"]))
            for batch in byte_batches(texts, batch_bytes):
                if len(known) > remembered:
                    known.clear()
                split_texts = [split(text) for text in batch]
                new = list({word for text in split_texts for word in text if word not in known})
                known.update(zip(new, vocabulary.encode_words(new), strict=True))
                ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, text)), np.int32) for text in split_texts]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate(ids)
                lists = pa.ListArray.from_arrays(offsets, flat)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(keys) for _ in batch], pa.int64()), lists, vocabulary.decode(lists)],
                    ["doc_id", "ids", "decoded"],
                )

    return encode


def encode_documents(docs: DataFrame, path: str, batch_bytes: int = 1 << 21, remembered: int = 600_000) -> DataFrame:
    """Return ``doc_id, ids, decoded`` for each row of ``docs``: its token ids, and the text these decode to.

    ``path`` is a vocabulary file that every executor can open. ``remembered`` bounds
    the words a task keeps the ids of. A null text counts as empty: no ids, and the
    empty text decoded. Repeated rows are encoded each; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_encoder(path, batch_bytes, remembered), "doc_id long, ids array<int>, decoded string")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add the number of tokens, and SHA-256 digests of the ids and of the decoded text."""
    return encoded.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(F.array_join("ids", " "), 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def encode_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' token ids and decoded texts."""
    encoded = encode_documents(read_corpus(spark, root), tokenizer_file(VOCABULARY))
    return with_digests(encoded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
