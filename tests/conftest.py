"""Shared fixtures for the Spark session and synthetic tables."""

import pytest

from tests.made_up import make_tables, write_tables
from tests.support import LARGE_SCALE_CONF
from tickloom.operators.skew import MAX_UNSPLIT_ROWS
from tickloom.session import session_builder, settings


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone to expose any dependence on the session time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = (
        session_builder("tickloom-tests")
        .master("local[6,2]")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC",
        )
        .config("spark.driver.defaultJavaOptions", "-XX:ReservedCodeCacheSize=400m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force large-scale code paths on small data: split series, many batches, no broadcast."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def busy_keys(spark):
    """Make joins treat any key with more than two rows as skewed."""
    with settings(spark, {MAX_UNSPLIT_ROWS: 2}):
        yield


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    """Redirect this test's intermediate tables to an isolated temporary directory."""
    monkeypatch.setattr("tickloom.session.shared_folder", lambda spark: str(tmp_path))
    return tmp_path


@pytest.fixture(scope="session")
def odd_tables():
    """Return the synthetic tables, keyed by name."""
    return make_tables()


@pytest.fixture(scope="session")
def odd_folder(spark, odd_tables, tmp_path_factory):
    """Write the synthetic tables to a temporary directory and return its path."""
    return write_tables(odd_tables, tmp_path_factory.mktemp("odd"))
