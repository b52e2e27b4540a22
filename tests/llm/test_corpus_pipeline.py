"""The stages that compare documents drop single rows, whatever their ids."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

ITEM = "which of the seven small rivers on this old map reaches the northern sea first"
A = "a long walk along the harbour wall brought them to the lighthouse before the evening rain"
B = "prices for copper and tin rose again last week while wheat and barley stayed where they were"


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def _rows(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    docs = _documents(spark, [(None, A), (7, A), (7, A), (3, A), (3, B), (None, ITEM), (None, ITEM)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert _rows(kept) == _rows(_documents(spark, [(3, A), (3, B), (None, ITEM)]))


def test_only_rows_that_hold_an_item_go(spark, tmp_path):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _documents(spark, [(1, A), (1, f"{B} {ITEM}"), (None, ITEM), (None, B), (None, None)])
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert _rows(kept) == _rows(_documents(spark, [(1, A), (None, B), (None, None)]))


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_rows_and_columns_as_they_are(spark, stage):
    """Nulls, repeated rows, columns named like those that operators add, and no rows at all."""
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumns({c: F.lit("given") for c in ("score", "n_words", "kept", "row", "id")})
    docs = docs.unionByName(docs.where("doc_id % 50 = 0"))
    kept = stage(spark, docs, folder)
    assert kept.schema.names == docs.columns and kept.dtypes == docs.dtypes
    assert 0 < kept.count() < docs.count()
    assert kept.exceptAll(docs).isEmpty()
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_run_gives_the_tokens_of_what_is_kept(spark, tokenizer_dir):
    folder = data_dir("sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    given = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0 < len(rows) < given
    assert all(len(np.frombuffer(r["token_ids"], "<u4")) == r["n_tokens"] for r in rows)
