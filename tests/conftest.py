import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from wickwork.operators import ordered
from wickwork.session import configure
from wickwork.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with daylight saving, to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_slices():
    """Shrink slices to a few rows so that even small tables exercise many slice boundaries."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MIN_SLICE_ROWS", 20)
        patch.setattr(ordered, "_tasks", lambda spark: 16)
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
