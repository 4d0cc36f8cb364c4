from __future__ import annotations

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import SMALL_BLOCKS, DST_TIME_ZONE, get_sample_folder, write_source
from tripmart.session import build_session, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture
def small_blocks(spark):
    with overridden(spark, SMALL_BLOCKS):
        yield


@pytest.fixture
def zone_with_summer_time(spark):
    with overridden(spark, DST_TIME_ZONE):
        yield


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))
