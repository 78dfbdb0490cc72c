from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Row


@pytest.fixture(scope="session")
def sample_rows(sample: str) -> list[Row]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(sample: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def sample_sql(sample: str):
    """Provide a function that runs a DuckDB query on the sample documents and returns the rows."""

    def run_query(query: str) -> list[dict]:
        with duckdb.connect() as connection:
            connection.read_parquet(f"{sample}/documents.parquet").create_view(
                "documents"
            )
            return connection.sql(query).to_arrow_table().to_pylist()

    return run_query
