"""Fill-in-the-middle training texts: documents cut in three and put in another order.

A text is a chain of units: runs of letters, and single other characters. Both cuts are given
as numbers of units, while texts are cut by code points. The units of a text form a skip list.
Each link of its lanes carries how many units and how many code points it leaps over, so a
descent that adds up widths reaches a cut exactly after a logarithmic number of steps. Only
the cuts leave the Arrow function; Spark puts the parts together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comercia.llm.common import read_corpus

# What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit: a run of the letters A-Z and a-z, or one other character."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    letter = (codes | 32) - np.uint32(ord("a")) < 26
    begins = ~letter
    begins[1:] |= ~letter[:-1]
    begins[:1] = True
    return np.diff(np.flatnonzero(begins), append=len(codes))


class SkipList:
    """Units in order, under express lanes that each hold about every ``leap``-th node of the lane below."""

    def __init__(self, widths: np.ndarray, draw: np.random.Generator, leap: int = 8):
        self.lanes = [(np.ones(len(widths), np.int64), widths, None)]
        while len(widths) > 2 * leap:
            tall = draw.random(len(widths)) * leap < 1
            tall[0] = True  # the head is in all lanes
            nodes = np.flatnonzero(tall)
            units, widths = (np.add.reduceat(w, nodes) for w in self.lanes[-1][:2])
            self.lanes.append((units, widths, nodes))

    def code_points_before(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        node = passed = 0
        for units, widths, below in reversed(self.lanes):
            while rank and units[node] <= rank:
                rank -= int(units[node])
                passed += int(widths[node])
                node += 1
            if not rank:
                break
            node = node if below is None else int(below[node])
        return passed


CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")])


@F.arrow_udf(CUTS)
def find_cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of units, and the code points before each of two cuts, drawn by two numbers modulo units + 1."""
    draw = np.random.default_rng(0)
    found = []
    for value, a, b in zip(text, one.to_pylist(), other.to_pylist(), strict=True):
        widths = unit_widths(value.as_py())
        units = SkipList(widths, draw)
        ranks = sorted((a % (len(widths) + 1), b % (len(widths) + 1)))
        found.append((len(widths), *map(units.code_points_before, ranks)))
    columns = zip(*found, strict=True) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "first", "second"])


def drawn_number(doc_id: Column, seed: int, nth: int) -> Column:
    """A number from 0 to 2^32 - 1 for each id, the same in every run: the ``nth`` 8 hex digits of a digest."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """Return ``doc_id, n, form, prefix_chars, middle_chars, output`` for each row of ``docs``.

    ``n`` is the number of units. ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix,
    prefix, middle) or "plain", the text as it is. Texts that are empty or contain a marker stay
    plain, so ``restore_text`` always gives the text back; so do ``plain_percent`` of the others.
    The number of code points in a part is null for plain texts. A null text counts as empty, and
    a null id as an empty one. Cuts depend on the id and the number of units only: repeated rows
    are cut alike. Other columns are ignored.
    """
    text, doc_id = F.coalesce("text", F.lit("")), F.col("doc_id").cast("long")
    cut = find_cuts("text", drawn_number(F.col("doc_id"), seed, 0), drawn_number(F.col("doc_id"), seed, 1))
    plain = (F.col("text") == "") | (drawn_number(F.col("doc_id"), seed, 2) % 100 >= 100 - plain_percent)
    for marker in markers:
        plain |= F.contains("text", F.lit(marker))
    suffix_first = drawn_number(F.col("doc_id"), seed, 3) % 100 < suffix_first_percent
    before_prefix, before_suffix, before_middle = map(F.lit, markers)
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(before_prefix, F.substring("text", F.lit(1), first))
    middle = F.concat(before_middle, F.substring("text", first + 1, second - first))
    suffix = F.concat(before_suffix, F.substring("text", second + 1, F.lit(2**31 - 1)))
    return (
        docs.select(doc_id.alias("doc_id"), text.alias("text"))
        .withColumn("cut", cut)
        .withColumn("form", F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm"))
        .select(
            "doc_id",
            F.col("cut.n").alias("n"),
            "form",
            F.when(F.col("form") != "plain", F.col("cut.first")).alias("prefix_chars"),
            F.when(F.col("form") != "plain", F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
            F.when(F.col("form") == "plain", F.col("text"))
            .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
            .otherwise(F.concat(prefix, suffix, middle))
            .alias("output"),
        )
    )


def restore_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text, from the output and its form alone."""
    before_prefix, before_suffix, before_middle = map(F.lit, markers)

    def after(marker: Column, following: Column) -> Column:
        return F.split_part(F.split_part(output, marker, F.lit(2)), following, F.lit(1))

    spm = form == "spm"
    prefix = F.when(spm, after(before_prefix, before_middle)).otherwise(after(before_prefix, before_suffix))
    suffix = F.when(spm, after(before_suffix, before_prefix)).otherwise(after(before_suffix, before_middle))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.split_part(output, before_middle, F.lit(2)), suffix))


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents' cuts, with digests of the training text and of the text restored from it."""
    made = fill_in_middle(read_corpus(spark, root))
    return made.withColumns(
        {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restore_text(F.col("output"), F.col("form")), 256)}
    ).drop("output")
