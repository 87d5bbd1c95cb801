"""Near-duplicate documents by an exact Jaccard join of their 5-word shingles.

Shingles are ordered by hash. If two sets are similar enough, the shingles they share
reach into the first part of that order in both, and by more than a few; so only such
prefixes are compared, and of them only shingles that another text has too. Documents
with equal prefixes and sizes form one group. Groups that share a prefix shingle meet at
the smallest group that has it, and pairs whose prefixes differ too much are filtered
out. What the other pairs connect is a cluster. There the members of its groups are
expanded, and their whole sets compared, each sent to its cluster once. Members already known to be connected are not compared again, so a large group
of near copies yields few links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.common import read_corpus, staged
from comercia.llm.components import connected_components

MIX = np.uint64(0x9E3779B97F4A7C15)
# The join's threshold, 3/4, as the shares that follow from it: similar sets miss at most
# a quarter of each other, and no set has under three quarters of the other's size.
PERCENT = 75
# Members of one comparison hold about so many shingles; larger meetings are cut into blocks.
BLOCK = 400_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, hashes: _WordHashes, length: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words; of all words, if there are fewer."""
    # On bytes, lower() changes A-Z only and split() parts at the six ASCII blanks only.
    words = (text or "").encode().lower().split()
    if len(hashes) > 1_000_000:
        hashes.clear()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(ids):
        return ids
    size = min(length, len(ids))
    found = ids[: len(ids) - size + 1] + np.uint64(size)
    for k in range(1, size):
        found = (found ^ (found >> np.uint64(29))) * MIX + ids[k : len(ids) - size + 1 + k]
    return np.unique(found * MIX ^ (found >> np.uint64(32)))


def prefix_length(size):
    """A quarter of the set may be missing in a similar one; a sixteenth more tells them apart."""
    return size // 4 + 1 + size // 16


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(offsets, pa.array(flat))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text: its number of shingles, a digest of the set, and the prefix to compare."""
    hashes = _WordHashes()
    for batch in batches:
        sizes, digests, firsts = [], [], []
        for text in batch["text"]:
            found = shingle_set(text.as_py(), hashes)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_64_intdigest(found.tobytes()))
            firsts.append(found[: prefix_length(len(found))].copy())
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(np.array(digests, np.uint64).view(np.int64)), _lists(firsts)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "set", "prefix"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole sets of texts, beside the comparisons they take part in."""
    hashes = _WordHashes()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):  # small batches, as sets can be large
            part = batch.slice(at, 500)
            found = [shingle_set(text.as_py(), hashes) for text in part["text"]]
            yield pa.RecordBatch.from_arrays([part["set"], part["meetings"], _lists(found)], ["set", "meetings", "shingles"])


class Overlaps:
    """How many elements one of several sets shares with each other one."""

    def __init__(self, sets: pa.ChunkedArray):
        sets = sets.combine_chunks()
        self.sizes = np.diff(sets.offsets.to_numpy())
        _, self.ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(self.ids))])
        self.owners = np.repeat(np.arange(len(self.sizes)), self.sizes)[np.argsort(self.ids, kind="stable")]

    def shared_with(self, at: int) -> np.ndarray:
        mine = self.ids[self.bounds[at] : self.bounds[at + 1]]
        lengths = self.starts[mine + 1] - self.starts[mine]
        skipped = self.starts[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]])
        return np.bincount(self.owners[np.arange(lengths.sum()) + np.repeat(skipped, lengths)], minlength=len(self.sizes))


def spanning_pairs(size: int, related: Callable[[int], np.ndarray]) -> np.ndarray:
    """Pairs that connect all members that ``related`` connects.

    ``related`` tells which members belong to one of them. It is asked for one after another
    until those left are all connected; more pairs among them would add nothing.
    """
    part = np.arange(size)
    waiting = np.ones(size, dtype=bool)
    pairs = []
    while waiting.any():
        left = np.flatnonzero(waiting)
        outside = left[part[left] != np.bincount(part[left]).argmax()]
        if not len(outside):
            break
        at = outside[0]
        waiting[at] = False
        found = related(at)
        for other in np.setdiff1d(part[found], part[at]):
            pairs.append((at, np.flatnonzero(found & (part == other))[0]))
            part[part == other] = part[at]
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)


def find_candidates(groups: pa.Table) -> pa.Table:
    """Links between groups of one meeting whose prefixes could belong to similar sets.

    Similar sets share 3/7 of their joint size. Beyond the prefix that ends first, they can
    share no more than what follows it; the prefixes must make up for the rest. Either may
    end first, and the smaller set can have more left: 11 of 15 shingles, but 10 of 16.
    """
    overlaps = Overlaps(groups["prefix"])
    sizes = groups["n"].to_numpy()
    left = sizes - prefix_length(sizes)

    def could_match(at: int) -> np.ndarray:
        larger = np.maximum(sizes, sizes[at])
        needed = -(-3 * (sizes + sizes[at]) // 7) - np.maximum(left, left[at])
        return (overlaps.shared_with(at) >= np.maximum(needed, 1)) & (4 * np.minimum(sizes, sizes[at]) >= 3 * larger)

    pairs, names = spanning_pairs(len(sizes), could_match), groups["group"].to_numpy()
    return pa.table({"a": names[pairs[:, 0]], "b": names[pairs[:, 1]]})


def find_links(members: pa.Table) -> pa.Table:
    """Links between similar sets of one comparison, enough to connect what they connect."""
    overlaps = Overlaps(members["shingles"])
    sizes = overlaps.sizes

    def similar(at: int) -> np.ndarray:
        shared = overlaps.shared_with(at)
        return 100 * shared >= PERCENT * (sizes[at] + sizes - shared)

    pairs, names = spanning_pairs(len(sizes), similar), members["set"].to_numpy()
    return pa.table({"a": names[pairs[:, 0]], "b": names[pairs[:, 1]]})


def in_blocks(rows: DataFrame, key: str, weight: str) -> DataFrame:
    """Add ``meeting`` to rows that meet by ``hub``, so that no meeting outgrows a task.

    A large meeting is cut into blocks. Each row goes to the meetings of its own block with
    itself and with each other block, so every two rows still meet.
    """
    blocks = rows.groupBy("hub").agg(F.ceil(F.sum(weight) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.col(key), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meeting = F.struct("hub", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"))
    return rows.join(blocks, "hub").withColumn("other", other).withColumn("meeting", meeting).drop("blocks", "other")


def similar_sets(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Links (a, b) between digests of different sets, from the prefixes in ``known``."""
    # Equal sets count once, however many rows have them.
    prefixes = known.groupBy("set", "n", "prefix").agg(F.lit(1).alias("one")).select("set", "n", F.explode("prefix").alias("shingle"))
    met = prefixes.groupBy("shingle").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shared = (
        prefixes.join(met, "shingle")
        .groupBy("set", "n")
        .agg(F.sort_array(F.collect_set(F.struct("rows", "shingle"))).alias("ranked"))
        # A similar set shares this many prefix shingles at least, whichever of the two is smaller.
        .where(F.size("ranked") > F.floor(F.ceil(F.col("n") * 3 / 4) / 16))
        .withColumn("prefix", F.sort_array("ranked.shingle"))
        .withColumn("group", F.xxhash64("n", "prefix"))
    )
    members = staged(shared, "prefix-members")
    groups = members.groupBy("group", "n").agg(
        F.first("prefix").alias("prefix"), F.first("ranked.shingle").alias("rarest"), F.count(F.lit(1)).alias("members")
    )
    # Of similar sets, the one whose prefix ends first shares over n/16 of it. So it can do
    # without its n/16 most frequent shingles, and those that all do without join nothing.
    postings = groups.select("group", "n", F.size("rarest").alias("weight"), F.posexplode("rarest").alias("place", "shingle"))
    wanted = F.col("place") < F.col("weight") - F.floor(F.col("n") / 16)
    hubs = postings.groupBy("shingle").agg(F.min("group").alias("hub"), F.max("group").alias("last"), F.max(wanted).alias("wanted"))
    meetings = staged(
        postings.join(hubs.where("wanted and hub < last"), "shingle").select("hub", "group", "n", "weight").distinct(), "group-meetings"
    )
    candidates = (
        in_blocks(meetings, "group", "weight")
        .join(groups.select("group", "prefix"), "group")
        .select("meeting", "group", "n", "prefix")
        .groupBy("meeting")
        .applyInArrow(find_candidates, "a long, b long")
    )
    clusters = connected_components(candidates).withColumnsRenamed({"node": "group", "component": "cluster"})
    hub = F.coalesce("cluster", F.when(F.col("members") > 1, F.col("group")))
    met_again = groups.select("group", "members").join(clusters, "group", "left").select("group", hub.alias("hub")).where("hub is not null")
    expanded = staged(members.select("group", "set", "n").join(met_again, "group").select("hub", "set", "n"), "set-meetings")
    plan = in_blocks(expanded, "set", "n").groupBy("set").agg(F.collect_set("meeting").alias("meetings"))
    first = known.groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(plan.join(first, "set"), "doc_id")
        .select("set", "meetings", "text")
        .mapInArrow(_sets, "set long, meetings array<struct<hub:long,i:int,j:int>>, shingles array<long>")
        .select("set", F.explode("meetings").alias("meeting"), "shingles")
        .groupBy("meeting")
        .applyInArrow(find_links, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Two documents are linked if their sets of 5-word shingles have a Jaccard similarity of
    0.75 or more; ``component_id`` is the smallest id that links lead to. A text of fewer
    than five words is one shingle. Null texts and texts without words have none and are
    linked with nothing. Equal texts are linked. Ids should be unique: rows that repeat an
    id are one document with several texts; a null id is no one's component. Other columns
    are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    known = staged(rows.mapInArrow(_prefixes, "doc_id long, n long, set long, prefix array<long>"), "shingle-prefixes")
    filled = known.where("n > 0 and doc_id is not null")
    links = staged(similar_sets(docs.where("doc_id is not null"), filled), "set-links")
    parts = connected_components(links).withColumnsRenamed({"node": "set", "component": "part"})
    placed = filled.groupBy("set").agg(F.min("doc_id").alias("first")).join(parts, "set", "left")
    placed = placed.withColumn("part", F.coalesce("part", "set"))
    smallest = placed.groupBy("part").agg(F.min("first").alias("component"))
    found = placed.join(smallest, "part").select("set", "component")
    component = F.when(F.col("n") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return known.drop("prefix").join(found, "set", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each set of near duplicates."""
    later = near_duplicates(docs).where("component_id < doc_id").select(F.col("doc_id").alias("__later")).distinct()
    return docs.join(later, F.col("doc_id") == F.col("__later"), "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the size of their shingle set and the component of near duplicates they are in."""
    return near_duplicates(read_corpus(spark, root))
