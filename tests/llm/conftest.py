import duckdb
import pytest
from hypothesis import settings

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def sample_database(sample_dir):
    """Yield a DuckDB connection with a view for each table in the sample corpus."""
    with duckdb.connect() as connection:
        for table in (
            "documents",
            "embeddings",
            "labels",
            "benchmark",
            "pages",
            "conversations",
        ):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture(scope="session")
def sample_texts(sample_database) -> dict[int, str]:
    return dict(sample_database.sql("SELECT doc_id, text FROM documents").fetchall())
