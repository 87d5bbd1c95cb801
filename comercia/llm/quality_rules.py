"""Quality rules: drop documents whose make-up is far from that of their language.

Two histograms describe a document: its characters by class, and its words by the
language they are common in. Each is compared with a reference for the document's
language by Jensen-Shannon distance. A reference holds the median of each bin over all
documents of the language that pass the base rules, which a minority of junk does not
move. Short texts are too small a sample, so each comparison has a least length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.common import BLANKS, WORD, read_corpus, staged, words

# Frequent words that only one of the languages uses, and some that several share.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "is", "that", "for", "it", "with", "was", "this", "be", "by", "are", "from"],
    "de": ["der", "die", "und", "den", "von", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht"],
    "fr": ["le", "les", "et", "des", "du", "dans", "que", "qui", "pour", "est", "pas", "sur", "au", "par", "une"],
    "es": ["el", "los", "y", "del", "las", "por", "con", "su", "para", "como", "más", "pero", "sus", "al", "lo"],
    "shared": ["de", "la", "en", "un", "in", "a", "se", "on", "as", "no"],
}
SYMBOLS = "#*$%&|<>"
# Digits count as letters: a telephone number is no sign of junk.
CHAR_BINS = ["upper", "blank", "symbol", "mark", "letter"]
WORD_BINS = [*COMMON_WORDS, "rare"]
WINDOW = 8
COPIES = 64


def repeated_windows(df: DataFrame) -> DataFrame:
    """Replace ``__words`` by ``n_repeat_words``: words in 8-word windows that the text holds twice or more."""
    windows = F.when(
        F.size("__ids") >= WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size("__ids") - (WINDOW - 1)),
            lambda i: F.xxhash64(*[F.element_at("__ids", i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    same = lambda x, k: x["h"].eqNullSafe(F.get("__sorted", k)["h"])
    repeats = F.filter("__sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    gaps = F.transform("__starts", lambda p, k: F.least(F.coalesce(F.get("__starts", k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    return (
        df.withColumn("__ids", F.transform("__words", lambda w: F.xxhash64(w)))
        .drop("__words")
        .withColumn("__windows", windows)
        .withColumn(
            "__sorted",
            F.when(
                F.size(F.array_distinct("__windows")) < F.size("__windows"),
                F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ),
        )
        .withColumn("__starts", F.sort_array(F.transform(repeats, lambda x: x["i"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(gaps, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"))
        .drop("__ids", "__windows", "__sorted", "__starts")
    )


def _how_many(array: str, of: list[str]) -> Column:
    return F.size(F.filter(array, lambda word: word.isin(of)))


def measure(docs: DataFrame, *others: str) -> DataFrame:
    """Counts of each document: the base measures and both histograms, as fractions.

    Columns named in ``others`` are kept beside ``doc_id`` and ``lang``.
    """
    n = lambda c: F.length(c).cast("long")
    lines = F.filter(F.split("__text", "\n"), lambda line: line.rlike(WORD))
    in_bin = {name: _how_many("__lower", of) for name, of in COMMON_WORDS.items()}
    counted = (
        docs.select(F.col("doc_id").cast("long"), "lang", *others, F.coalesce("text", F.lit("")).alias("__text"))
        .withColumn("__lines", lines)
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("__lower", words(F.lower("__text")))
        .withColumn("__words", words(F.col("__text")))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumns({f"w_{b}": c for b, c in in_bin.items()})
        .drop("__lines", "__lower")
        # Small letters are most of a text; without them the other classes are quick to count.
        .withColumn("__rest", F.regexp_replace("__text", r"\p{Ll}+", ""))
        .withColumn("__solid", F.regexp_replace("__rest", BLANKS, ""))
        .withColumn("__marks", F.regexp_replace("__solid", r"[\p{L}\p{M}\p{N}]+", ""))
        .withColumn("c_all", n("__text"))
        .withColumn("c_blank", n("__rest") - n("__solid"))
        .withColumn("c_upper", F.regexp_count("__solid", F.lit(r"\p{Lu}")))
        .withColumn("n_symbols", n("__marks") - n(F.translate("__marks", SYMBOLS, "")))
        .withColumn("c_mark", n("__marks") - F.col("n_symbols"))
        .withColumn("word_chars", F.col("c_all") - F.col("c_blank"))
        .drop("__text", "__rest", "__solid", "__marks")
    )
    letters = F.col("c_all") - F.col("c_blank") - F.col("c_upper") - F.col("n_symbols") - F.col("c_mark")
    rare = F.col("n_words") - sum(F.col(f"w_{b}") for b in COMMON_WORDS)
    share = lambda c, of: (c / F.greatest(F.col(of), F.lit(1))).cast("double")
    chars = {b: F.col(f"c_{b}") for b in ["upper", "blank", "mark"]} | {"symbol": F.col("n_symbols"), "letter": letters}
    kinds = {b: F.col(f"w_{b}") for b in COMMON_WORDS} | {"rare": rare}
    return repeated_windows(counted).select(
        "doc_id",
        "lang",
        *others,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.struct(*[share(chars[b], "c_all").alias(b) for b in CHAR_BINS]).alias("chars"),
        F.struct(*[share(kinds[b], "n_words").alias(b) for b in WORD_BINS]).alias("kinds"),
    )


def jensen_shannon(p: str, q: str, bins: list[str]) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    pairs = [(F.col(f"{p}.{b}"), F.col(f"{q}.{b}")) for b in bins]
    return F.sqrt(F.greatest(reduce(Column.__add__, [part(a, b) + part(b, a) for a, b in pairs]) / 2, F.lit(0.0)))


def judge_documents(
    docs: DataFrame,
    max_char_distance: float = 0.17,
    max_word_distance: float = 0.3,
    min_chars: int = 120,
    min_words: int = 50,
) -> DataFrame:
    """Base measures, distances and verdict of each document.

    A document fails the base rules with under 20 words, or with over 30% of its words in
    repeated 8-word windows. Others are kept if both distances are within their limits; a
    text below a comparison's least length has a null distance there and passes it. A null
    text has no words. A null language is compared with the other documents of none.
    Repeated rows are judged alike; columns other than ``doc_id, text, lang`` are ignored.
    """
    measured = staged(
        measure(docs).withColumn(
            "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
        ),
        "quality-measures",
    ).withColumn("__lang", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")))
    # Few languages hold most documents: each reference is repeated, and a document draws one copy.
    copies = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1)))
    measured = measured.withColumn("__copy", F.abs(F.hash("doc_id", "n_words")) % COPIES)
    typical = lambda of, bins: F.struct(*[F.percentile_approx(f"{of}.{b}", 0.5).alias(b) for b in bins])
    references = (
        measured.where("not base_failed")
        .groupBy("__lang")
        .agg(typical("chars", CHAR_BINS).alias("__chars"), typical("kinds", WORD_BINS).alias("__kinds"))
        .withColumn("__copy", copies)
    )
    long_enough = F.col("word_chars") >= min_chars
    enough_words = F.col("n_words") >= min_words
    return (
        measured.join(references, ["__lang", "__copy"], "left")
        .withColumn("char_distance", F.when(long_enough, jensen_shannon("chars", "__chars", CHAR_BINS)))
        .withColumn("word_distance", F.when(enough_words, jensen_shannon("kinds", "__kinds", WORD_BINS)))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.coalesce("char_distance", F.lit(0.0)) <= max_char_distance)
            & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance),
        )
        .drop("__lang", "__copy", "__chars", "__kinds", "chars", "kinds")
    )


def judge_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of all documents, and which are kept."""
    return judge_documents(read_corpus(spark, root)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )
