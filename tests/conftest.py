import os
from pathlib import Path

import pytest

from tests.awkward_fleet import generate_edge_case_tables
from tests.building import write_tables
from tripwright.algorithms.slicing import HOT_GROUP_ROWS_CONF
from tripwright.session import build_session, temporary_settings

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session whose time zone has a half-hour offset and DST, since results must not depend on it."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "6g",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_tasks(spark):
    """Lower the hot group threshold to 16 rows so that small inputs exercise the skew-handling code paths."""
    with temporary_settings(spark, {HOT_GROUP_ROWS_CONF: 16}):
        yield


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: the sample fleet at three scale factors, edge cases, and empty tables."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(samples_dir / "sf0.001"),
        "medium": str(samples_dir / "sf0.01"),
        "large": str(samples_dir / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
