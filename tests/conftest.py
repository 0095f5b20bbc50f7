import pytest

from fleetloom.operators.allocation import QUOTA_STEPS_PER_PASS
from fleetloom.operators.components import EDGES_PER_CHUNK
from fleetloom.operators.intervals import MAX_JOINED_INTERVALS
from fleetloom.operators.rivals import MAX_COMPARED_CLAIMS
from fleetloom.operators.settlement import CLAIMS_PER_TASK
from fleetloom.operators.skew import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS
from fleetloom.plans.lake import Lake, Run
from fleetloom.queries.lineage import RUN_TIME
from fleetloom.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import data_folder

# Thresholds low enough for a few dozen rows to trigger the code paths for very large groups.
_TINY_LIMITS = {
    MIN_SLICE_ROWS.setting: "8",
    MAX_BROADCAST_ROWS.setting: "1",
    MAX_JOINED_INTERVALS.setting: "3",
    MAX_COMPARED_CLAIMS.setting: "4",
    CLAIMS_PER_TASK.setting: "25",
    EDGES_PER_CHUNK.setting: "16",
    QUOTA_STEPS_PER_PASS.setting: "2",
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Short jobs run faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("fleetloom tests", "local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def tiny_limits(settings):
    settings(_TINY_LIMITS)


@pytest.fixture(params=["whole groups", "split groups"])
def either_path(request, settings):
    """Run a test on both the default and the hot-key code paths."""
    if request.param == "split groups":
        settings(_TINY_LIMITS)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a folder of small raw tables with frequent ties, duplicates and invalid values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def run(spark, tmp_path):
    return Run(Lake(spark, str(tmp_path / "lake")), RUN_TIME)


@pytest.fixture(scope="session")
def sample():
    """Return a folder of realistic raw tables for a fleet of about 200 vehicles."""
    return data_folder("sf0.01")
