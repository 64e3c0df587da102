import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
