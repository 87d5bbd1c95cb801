"""Scoring texts with a log-bilinear neural language model.

The model predicts a word's class from the class of the word before. Each word seen often
enough to learn from is a class of its own, so their number grows with the texts; the
others are grouped by their last letters. All have vectors, and a pair's score is bilinear
in them. Spark counts the pairs of all training documents, which hold all that the
objective asks of the texts. Noise-contrastive estimation fits the vectors to parts of the
pairs side by side, and the results are averaged, several times over. Inside a group,
words have their smoothed share of the group's count.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.common import read_corpus, staged, training_row

FOLDS, HELD_OUT = 7, 2
GROUPS = 256


def split(text: str | None) -> list[bytes]:
    """The words, A-Z in lower case; on bytes, both methods know ASCII only."""
    return (text or "").encode().lower().split()


def group_of(word: bytes) -> int:
    """A group of words that end alike, which mostly are of one language."""
    return zlib.crc32(word[-3:]) % GROUPS


def count_words(texts: DataFrame, remembered: int = 500_000) -> DataFrame:
    """``word, group, n`` over all rows of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(map(group_of, counts)), pa.int32())]
            batch = pa.RecordBatch.from_arrays([*columns, pa.array(list(counts.values()), pa.int64())], ["word", "group", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch["text"]:
                counts.update(split(text.as_py()))
                if len(counts) > remembered:
                    yield flush()
        yield flush()

    return texts.select("text").mapInArrow(count, "word binary, group int, n long").groupBy("word", "group").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """Tables about the most frequent words, and what scoring needs of the rest.

    Classes are the first ``own`` words, then the groups, then the end of a text, which
    also stands before its first word.
    """

    places: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    own: int
    families: np.ndarray  # the group that each class is, or would be in by its ending
    group_totals: np.ndarray  # log10 of words and kinds in each group, and one for the unseen

    @property
    def end(self) -> int:
        return self.own + GROUPS

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Place of each word in the lexicon or -1, its class, and the words of -1."""
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        classes = self.classes[places] if len(self.classes) else np.zeros(len(words), np.int64)
        unknown = np.flatnonzero(places < 0)
        rare = [words[i] for i in unknown]
        classes[unknown] = self.own + np.fromiter(map(group_of, rare), np.int64, len(rare))
        return places, classes, rare


def build_lexicon(words: DataFrame, frequent: int, own: int) -> Lexicon:
    """Take the ``frequent`` most frequent words to the driver; the first ``own`` become classes."""
    top = words.orderBy(F.desc("n"), "word").limit(max(frequent, own)).toPandas()
    own = min(own, len(top))
    totals = words.groupBy("group").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toPandas()
    sizes = np.zeros(GROUPS)
    sizes[totals["group"]] = totals["n"] + totals["kinds"]
    np.subtract.at(sizes, top["group"][:own], top["n"][:own] + 1)
    classes = np.concatenate([np.arange(own), own + top["group"][own:]]).astype(np.int64)
    families = np.concatenate([top["group"][:own], np.arange(GROUPS + 1)]).astype(np.int64)
    names = [bytes(w) for w in top["word"]]
    places = dict(zip(names, range(len(names)), strict=True))
    return Lexicon(places, top["n"].to_numpy(np.float64), classes, own, families, np.log10(sizes + 1))


def count_pairs(texts: DataFrame, lexicon) -> DataFrame:
    """``before, after, n``: how often each class follows each other one, over all rows of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lexicon(**lexicon.value)
        pending, held = [], 0

        def flush() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate([np.empty(0, np.int64), *pending]), return_counts=True)
            pending.clear()
            columns = [pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32)), pa.array(n.astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["before", "after", "n"])

        for batch in batches:
            for text in batch["text"]:
                classes = np.append(known.look_up(split(text.as_py()))[1], known.end)
                pending.append((np.append(known.end, classes[:-1]) << 32) + classes)
                held += len(classes)
                if held > 4_000_000:
                    yield flush()
                    held = 0
        yield flush()

    counted = texts.select("text").mapInArrow(count, "before int, after int, n long")
    return counted.groupBy("before", "after").agg(F.sum("n").alias("n"))


@dataclass
class PairModel:
    """Vectors of all classes, and what turns their products into probabilities."""

    context: np.ndarray
    word: np.ndarray
    bias: np.ndarray
    alone: np.ndarray  # single-class frequencies
    before: np.ndarray  # how often each class was seen as a context
    trust: np.ndarray  # how much the vectors weigh after each context, against single frequencies
    norm: np.ndarray  # log of the sum over all classes after each context
    family: np.ndarray  # classes of one family learn together, and each by itself

    def log_sums(self, start: int, stop: int) -> np.ndarray:
        """``norm`` of some contexts."""
        scores = self.context[start:stop] @ self.word.T + (self.bias + np.log(self.alone)).astype(np.float32)
        top = scores.max(axis=1, keepdims=True)
        return np.log(np.exp(scores - top).sum(axis=1, dtype=np.float64)) + top[:, 0]

    def score(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Log10-probability of each class in ``after`` where the one in ``before`` precedes."""
        found = np.empty(len(after))
        for at in range(0, len(after), 20_000):
            c, w = before[at : at + 20_000], after[at : at + 20_000]
            ratio = np.exp(np.einsum("ij,ij->i", self.context[c], self.word[w]) + self.bias[w] - self.norm[c])
            found[at : at + 20_000] = np.log10(self.alone[w] * (self.trust[c] * ratio + 1 - self.trust[c]))
        return found


def _add_by(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the rows of each."""
    by_key = np.argsort(keys, kind="stable")
    keys = keys[by_key]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(rows[by_key], starts, axis=0)


class Vectors:
    """Vectors in learning: what a class has of its own, and what it shares with its family.

    Words seen little stay near what their family has learned. A step touches only the rows of
    its batch.
    """

    def __init__(self, values: np.ndarray, family: np.ndarray, still: float = 1e-8):
        self.own, self.family = values, family
        self.shared = np.zeros((family.max() + 1, values.shape[1]), np.float32)
        self.squares = [np.full(self.own.shape, still, np.float32), np.full(self.shared.shape, 1e-12, np.float32)]

    def of(self, classes: np.ndarray) -> np.ndarray:
        return self.own[classes] + self.shared[self.family[classes]]

    def climb(self, classes: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        """Take a step for distinct ``classes``, shorter where many have been taken."""
        families = _add_by(self.family[classes], slopes)
        for values, squares, (at, slope) in zip((self.own, self.shared), self.squares, ((classes, slopes), families), strict=True):
            squares[at] += slope * slope
            values[at] += rate * slope / np.sqrt(squares[at])


def descend(
    model: PairModel, pairs: np.ndarray, seed: int, rate: float, noise: int = 20, drawn: int = 256, batch: int = 10_000, visits: int = 8, steps: int = 100
) -> list[np.ndarray]:
    """New vectors and biases after ``steps`` or more over all ``pairs``, rows of before, after and n.

    Noise-contrastive estimation tells each pair from ``noise`` words drawn by their frequency,
    and a batch shares its draw; few words are all taken, each by its frequency. The pairs of a context are spread over ``visits`` batches, so a
    batch has few contexts to tell from noise, with many pairs each.
    """
    before, after, n = pairs
    draw = np.random.default_rng(seed)
    # Rare contexts count a little more than their share, or they would hardly be learned.
    weight = (n / np.sqrt(model.before[before] + 50)).astype(np.float32)
    groups = max(1, len(n) // (batch * visits))
    turn = draw.integers(0, groups, len(model.bias), np.int32)[before] * visits + draw.integers(0, visits, len(n), np.int32)
    order = np.lexsort((before, turn)).astype(np.int32)
    bounds = np.searchsorted(turn[order], np.arange(groups * visits + 1))
    typical = weight.sum() / (groups * visits)
    # The last column of words is their bias; that of contexts stays one.
    context = Vectors(np.column_stack([model.context, np.ones(len(model.bias), np.float32)]), model.family)
    word = Vectors(np.column_stack([model.word, model.bias]), model.family)
    ends = np.cumsum(model.alone)
    everything = np.arange(len(model.bias))
    passes = -(-steps // (groups * visits))
    for step in np.concatenate([draw.permutation(groups * visits) for _ in range(passes)]):
        at = order[bounds[step] : bounds[step + 1]]
        if not len(at):
            continue
        b, a, data = before[at], after[at], weight[at] / typical
        starts = np.flatnonzero(np.append(True, b[1:] != b[:-1]))
        contexts = b[starts]
        near = context.of(contexts)
        c, w = np.repeat(near, np.diff(starts, append=len(b)), axis=0), word.of(a)
        pull = (data * (1 - 1 / (1 + noise * np.exp(-np.clip(np.einsum("ij,ij->i", c, w), -30, 30)))))[:, None]
        up = np.add.reduceat(pull * w, starts, axis=0)
        if len(ends) <= drawn:
            others, share = everything, model.alone
        else:
            others, times = np.unique(np.searchsorted(ends, draw.random(drawn) * ends[-1]), return_counts=True)
            share = times / drawn
        far = word.of(others)
        push = noise * np.add.reduceat(data, starts)[:, None] * share.astype(np.float32)
        push /= 1 + noise * np.exp(-np.clip(near @ far.T, -30, 30))
        up -= push @ far
        up[:, -1] = 0
        context.climb(contexts, up, rate)
        word.climb(*_add_by(np.concatenate([a, others]), np.concatenate([pull * c, -push.T @ near])), rate)
    context, word = context.of(everything), word.of(everything)
    return [context[:, :-1], word[:, :-1], word[:, -1]]


def fit_model(
    pairs: DataFrame, family: np.ndarray, width: int = 40, rounds: int = 2, rate: float = 0.1, prior: float = 10.0, part: int = 4_000_000
) -> PairModel:
    """Fit vectors of all classes to ``pairs``, counts of classes ``before`` and ``after``.

    Each round learns from all pairs, in tasks of about ``part`` pairs that start from the same
    vectors. A class then has the mean of what the tasks found, weighted by how often each saw
    it. Draws are seeded. After contexts seen less than about ``prior`` times, single-class
    frequencies weigh more.
    """
    spark, size = pairs.sparkSession, len(family)
    seen, rows = {}, 0
    for side in ("before", "after"):
        found = pairs.groupBy(side).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows")).toPandas()
        seen[side] = np.bincount(found[side], found["n"], size)
        rows = int(found["rows"].sum())
    alone = (seen["after"] + 0.5) / (seen["after"].sum() + 0.5 * size)
    draw = np.random.default_rng(1)
    context, word = (draw.normal(0, 0.1, (family.max() + 1, width)).astype(np.float32)[family] for _ in range(2))
    trust = seen["before"] / np.maximum(seen["before"] + prior, 1)
    model = PairModel(context, word, np.zeros(size, np.float32), alone, seen["before"], trust, np.zeros(size), family)
    parts = pairs.select("before", "after", F.least("n", F.lit(2**31 - 1)).alias("n")).coalesce(max(1, -(-rows // part)))
    height = 4096

    def average(found: pa.Table) -> pa.Table:
        tables = [np.frombuffer(v.as_py(), np.float32).reshape(-1, 2 * width + 3) for v in found["values"]]
        mean = np.zeros((len(tables[0]), 2 * width + 1))
        for at, weight in ((slice(0, width), -2), (slice(width, None), -1)):
            total = sum(t[:, weight] for t in tables)
            mean[:, at] = sum(t[:, :-2][:, at] * t[:, weight, None] for t in tables) / total[:, None]
        return pa.table({"at": found["at"][:1], "values": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

    for step in range(rounds):
        shared = spark.sparkContext.broadcast(vars(model))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, step=step) -> Iterator[pa.RecordBatch]:
            known = PairModel(**shared.value)
            weights = np.full((2, size), 1e-3)
            held, some = [], False

            def descend_held() -> None:
                found = np.concatenate(held, axis=1)
                held.clear()
                known.context, known.word, known.bias = descend(known, found, step, rate * (1 - step / rounds))
                for k in range(2):
                    weights[k] += np.bincount(found[k], found[2], size)

            for batch in batches:
                if batch.num_rows:
                    some = True
                    held.append(np.array([c.to_numpy().astype(np.int32) for c in batch.columns]))
                    if sum(h.shape[1] for h in held) >= part:
                        descend_held()
            if held:
                descend_held()
            if some:
                values = np.column_stack([known.context, known.word, known.bias, *weights]).astype(np.float32)
                for at in range(0, size, height):
                    block = pa.array([values[at : at + height].tobytes()], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), block], ["at", "values"])

        kind = "at long, values binary"
        for row in parts.mapInArrow(learn, kind).groupBy("at").applyInArrow(average, kind).toLocalIterator():
            values = np.frombuffer(row["values"], np.float32).reshape(-1, 2 * width + 1)
            at = slice(row["at"], row["at"] + len(values))
            model.context[at], model.word[at], model.bias[at] = values[:, :width], values[:, width:-1], values[:, -1]
        shared.destroy()

    shared = spark.sparkContext.broadcast(vars(model))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PairModel(**shared.value)
        for batch in batches:
            for at in batch["id"].to_pylist():
                sums = known.log_sums(at, at + 64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(at, at + len(sums))), pa.array(sums)], ["id", "norm"])

    sums = spark.range(0, size, 64, -(-size // 4096)).mapInArrow(add_up, "id long, norm double").toPandas()
    shared.destroy()
    model.norm[sums["id"]] = sums["norm"]
    return model


SCORED = "row long, doc_id long, n_tokens long, n_frequent long, counts double, model double, rare array<binary>"


def score_frequent(rows: DataFrame, shared) -> DataFrame:
    """What the broadcast tables tell of each text; ``rare`` has the words that they lack."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, fitted = shared.value
        lexicon, model_of = Lexicon(**fields), PairModel(**fitted)
        log_counts = np.append(np.log10(lexicon.counts + 1), 0.0)  # the last is for place -1
        # Inside a group a word has its share of the group; a class of its own has all.
        shares = np.concatenate([np.zeros(lexicon.own), -lexicon.group_totals, [0.0]])
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = []
                for text in part["text"]:
                    words = split(text.as_py())
                    places, classes, rare = lexicon.look_up(words)
                    before = np.append(lexicon.end, classes)
                    counts = log_counts[places]
                    pairs = model_of.score(before, np.append(classes, lexicon.end)).sum()
                    model = pairs + shares[classes].sum() + counts[classes >= lexicon.own].sum()
                    found.append((len(words) + 1, len(words) - len(rare), counts.sum(), model, rare))
                columns = [list(c) for c in zip(*found, strict=True)]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], *arrays], [f.split()[0] for f in SCORED.split(", ")])

    return rows.mapInArrow(score, SCORED)


def score_texts(docs: DataFrame, frequent: int = 80_000, own: int | None = None, least: int = 50) -> DataFrame:
    """Score every whole text, learning from those outside the held-out seventh.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for
    each row. A text's tokens are its words and one end. ``base_score`` is its
    log10-probability by single words with add-one smoothing, ``score`` that by the model.
    ``n_known`` tokens occur in training texts. Words seen ``least`` times in them have vectors
    of their own, or the ``own`` most frequent if given. These and the ``frequent`` most
    frequent words are broadcast; counts of all others are joined. A null text is empty: one end. Without
    training documents nothing is known, and the model is uniform over classes. Repeated
    rows are scored each, and other columns ignored.
    """
    spark = docs.sparkSession
    train = docs.where(training_row("doc_id", FOLDS, HELD_OUT))
    words = staged(count_words(train), "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds"), F.count_if(F.col("n") >= least).alias("own")).first()
    lexicon = build_lexicon(words, frequent, total["own"] if own is None else own)
    shared = spark.sparkContext.broadcast(vars(lexicon))
    pairs = staged(count_pairs(train, shared), "class-pairs")
    shared.destroy()
    model = fit_model(pairs, lexicon.families)
    ends = int(model.before[lexicon.end])  # as many texts begin as end
    tokens, kinds = total["n"] + ends, total["kinds"] + (ends > 0)
    shared = spark.sparkContext.broadcast((vars(lexicon), vars(model)))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    scored = staged(score_frequent(rows, shared), "frequent-words")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_counts"))
    )
    more = F.coalesce("more_counts", F.lit(0.0))
    end_count = float(np.log10(ends + 1))
    known = F.col("n_frequent") + F.coalesce("more", F.lit(0)) + int(ends > 0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        (~training_row("doc_id", FOLDS, HELD_OUT)).alias("held_out"),
        "n_tokens",
        known.cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + more + end_count - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )


def score_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all documents by the language model and by single words."""
    return score_texts(read_corpus(spark, root))
