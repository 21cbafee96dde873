import pytest

from tallyroll.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # The tables are tiny, so the optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcasting so that operators use their large-input code paths."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
