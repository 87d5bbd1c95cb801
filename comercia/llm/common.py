"""Helpers shared by the corpus operators: reading, words, tables written between steps."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.session import new_run_dir

# A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = str.maketrans(UPPER, LOWER)


def read_corpus(spark: SparkSession, root: str, table: str = "documents") -> DataFrame:
    """The table ``{root}/{table}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table to the cluster's shared folder and read back.

    Later steps read the table instead of computing ``df`` again, also after an
    executor is lost.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_row(doc_id: str, folds: int, held_out: int) -> Column:
    """Whether crc32 of the id's decimal text leaves another remainder than ``held_out``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds != held_out


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
