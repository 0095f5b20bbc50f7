import pytest

from fleetloom.llm.context_counts import WINDOWS_PER_BUCKET
from fleetloom.llm.context_mixing import MAX_COMMON_WINDOWS
from fleetloom.llm.exact_dedup import MAX_TRIE_BYTES
from fleetloom.llm.exchange import FAN_OUT
from fleetloom.llm.substring_dedup import SETTLED_BLOCK_BYTES
from fleetloom.operators.skew import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import data_folder

# Thresholds low enough for a few hundred rows to trigger the code paths for a very large corpus.
_LARGE_CORPUS_CONF = {
    MAX_BROADCAST_ROWS.setting: "6",
    MIN_SLICE_ROWS.setting: "8",
    MAX_TRIE_BYTES.setting: "20000",
    WINDOWS_PER_BUCKET.setting: "2000",
    MAX_COMMON_WINDOWS.setting: "500",
    FAN_OUT.setting: "2",
    SETTLED_BLOCK_BYTES.setting: "3000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


@pytest.fixture(params=["small corpus", "huge corpus"])
def either_scale(request, settings):
    """Run a test with broadcast joins, and again with spills, salted joins and multi-stage shuffles."""
    if request.param == "huge corpus":
        settings(_LARGE_CORPUS_CONF)


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return with_conflicting_columns(documents(spark, odd_rows))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, odd_rows):
    return write_corpus(tmp_path_factory.mktemp("odd corpus"), odd_rows)


@pytest.fixture(scope="session")
def small_corpus():
    return data_folder("sf0.001")
