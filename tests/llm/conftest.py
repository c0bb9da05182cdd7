"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Return the sample document texts, keyed by `doc_id`."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    """Return the labels for a subset of the sample documents, keyed by `doc_id`."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return a DataFrame of edge cases, including null, empty, very long and duplicate documents."""
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    """Return an empty documents DataFrame."""
    return make_documents_df(spark, [])
