import os

import pytest

from hoistway.session import build_session
from tests.awkward_fleet import build_edge_case_fleet
from tests.building import Snapshot


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST and a half-hour offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Tests run many tiny jobs, for which the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    """Return the directory of the 100-lift sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(spark, tmp_path_factory) -> Snapshot:
    return build_edge_case_fleet(Snapshot(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def snapshot(spark, tmp_path) -> Snapshot:
    """Create a snapshot of empty input tables for a test to populate."""
    return Snapshot(tmp_path / "snapshot")


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def two_partitions(configure):
    """Use two shuffle partitions: opening a state store per partition takes longer than processing a few test rows."""
    configure({"spark.sql.shuffle.partitions": 2})
