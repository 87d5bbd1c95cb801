"""The stages run on the sample tables, and each does its part on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_rows(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).cache()
        if name != "encoding":
            assert docs.columns == columns
        if name not in ("mixing", "encoding"):
            assert 0.5 * count < docs.count() <= count
            count = docs.count()
    assert docs.where(F.size("ids") != F.col("n_tokens")).count() == 0 and docs.count() > 0


def test_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small).cache()
        assert docs.count() == 0
