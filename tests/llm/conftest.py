"""Rows and tables for the corpus operators' tests."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """A small table of documents that holds nulls and repeated keys."""
    return spark.read.parquet(f"{data_dir('odd')}/documents.parquet")


@pytest.fixture
def texts(spark):
    """Build documents from texts; extra columns have names that the operators use themselves."""

    def build(*texts: str | None):
        rows = [(i, text, "kept", -1) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string, label int")

    return build
