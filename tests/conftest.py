import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_tables
from tests.support import get_physical_plan, get_sample_data_dir, write_data_dir
from touchline.runtime import MAX_BROADCAST_ROWS, MAX_WINDOW_ROWS, build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        # The suite runs thousands of jobs that are too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
        "spark.driver.memory": "2g",
        # Use a non-UTC time zone to catch code that assumes a UTC session.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths on small inputs: split groups, multiple partitions and no broadcast joins."""
    configure(
        {
            MAX_WINDOW_ROWS: "3",
            MAX_BROADCAST_ROWS: "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def several_buckets(monkeypatch):
    """Make new stores partition each year into multiple league buckets, as they do on a cluster."""
    monkeypatch.setattr("touchline.sources.store._CORES_PER_BUCKET", 1)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame the test writes as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
