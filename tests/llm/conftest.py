import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(data_dir):
    """Return the sample documents as (doc_id, text) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))
