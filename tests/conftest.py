import os

import pytest

from tests.builders import write_edge_case_dataset, write_dataset
from tremorline.operators import event_groups, joins
from tremorline.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry each failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "6g",
        # The inputs are too small for the JVM's optimising JIT compiler to be worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tremorline-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory for the scale factor set in TEST_DATASET."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{os.environ.get('TEST_DATASET', 'sf0.01')}"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(
        str(tmp_path_factory.mktemp("awkward")),
        seed=int(os.environ.get("TEST_SEED", "0")),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(str(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def set_option(spark, request):
    """Return a function that sets a Spark SQL config for one test and resets it to its default afterwards."""

    def set_conf(key: str, value: str) -> None:
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


@pytest.fixture
def many_partitions(set_option):
    """Prevent AQE from coalescing small shuffles into a single partition."""
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def small_tiles(set_option, monkeypatch):
    """Force neighbourhood searches on small inputs to span many tiles, each with several chunks of events."""
    monkeypatch.setattr(event_groups, "PROBES_PER_TILE", 50)
    monkeypatch.setattr(event_groups, "EVENTS_PER_CHUNK", 60)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "25")


@pytest.fixture
def nothing_is_small(set_option, many_partitions, monkeypatch):
    """Force the large-input code paths by disabling broadcast joins and salting hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
