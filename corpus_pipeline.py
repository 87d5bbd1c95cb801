"""A corpus of documents made ready for training, in five stages.

Toxic documents go, then later copies of repeated line runs, then near duplicates but
for one of each group. What is left is mixed to the sources' target weights and encoded.
Each stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comercia.llm.bpe import VOCABULARY, encode_documents, with_digests
from comercia.llm.common import read_corpus, staged, tokenizer_file
from comercia.llm.line_runs import drop_repeated_runs
from comercia.llm.mixing import mix_documents
from comercia.llm.ngram_join import keep_one_of_each
from comercia.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic, learning from the folder's labels."""
    return drop_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def line_runs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents that were nothing else."""
    return drop_repeated_runs(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mix_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of them and of the text they decode to."""
    encoded = with_digests(encode_documents(docs, tokenizer_file(VOCABULARY)))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids")


STAGES = [
    ("toxicity", toxicity),
    ("line_runs", line_runs),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; return what the last one makes."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
