"""Shared fixtures for the corpus tests."""

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    SCHEMAS,
    make_document_rows,
    make_edge_case_documents,
    write_tables,
)


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[Sequence], DataFrame]:
    """Return a factory for ``documents`` DataFrames with up to three partitions and extra columns with colliding names."""
    return lambda texts: frame(
        SCHEMAS["documents"], make_document_rows(texts)
    ).coalesce(3)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Return a corpus directory containing the edge-case documents."""
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_document_rows(make_edge_case_documents()),
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    """Return a corpus directory with empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty-corpus"), **dict.fromkeys(SCHEMAS, ())
    )
