import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns
from tripwright.sources.tables import table_path


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [], lang="string")


@pytest.fixture(scope="session")
def sample_texts(data_dirs) -> dict[int, str]:
    """Return the medium sample's texts, keyed by document ID."""
    table = pq.read_table(table_path(data_dirs["medium"], "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
