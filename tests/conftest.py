import os

import pytest
from pyspark.sql import SparkSession

from tests.support import FeedBuilder, generate_edge_case_feeds


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Use a large UTC offset to verify that no job depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return f"{sample_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(sample_root):
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return generate_edge_case_feeds(seed=7).write(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def seven_bookings():
    """Build feeds with seven bookings that cover the boundary cases of the business rules as of 2026-04-24."""
    feeds = FeedBuilder()
    feeds.configure(acme="postgres")
    feeds.save(
        1,
        "2026-04-01",
        "2025-11-10",
        "2026-06-15",
        {"IN": 600, "KE": 400},
        ["Family", "Riding"],
        pax=2,
    )
    feeds.save(2, "2026-04-01", "2026-04-24", "2026-04-24", {"IN": 500})
    feeds.save(
        3,
        "2026-04-01",
        "2025-07-31",
        "2028-03-31",
        {"PE": 300},
        ["Family"],
        pax=3,
        tour_type="GRP",
    )
    feeds.save(
        4, "2026-04-01", "2025-08-01", "2028-04-01", {"PE": 200}, tour_type="GRP"
    )
    feeds.save(
        5, "2026-04-01", "2024-12-01", "2025-06-20", {"IN": 800}, ["Family"], pax=2
    )
    feeds.save(6, "2026-04-01", "2025-01-05", "2025-05-02", {"KE": 250})
    feeds.save(7, "2026-04-01", "2026-01-15", "2026-04-23", {"IN": 150}, ["Riding"])
    return feeds
