import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.builders import PROVINCE_LINES, MessageFeed, make_provinces_df
from topupwatch.session import build_session
from topupwatch.sinks.parquet import ParquetStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={temp_dir}",
            # The tests start hundreds of short streaming queries; these two settings let them share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # This zone has a daylight-saving gap on 2024-03-10, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder with the sample tables.")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_tables(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def provinces(spark):
    return make_provinces_df(spark)


@pytest.fixture
def province_file(tmp_path):
    path = tmp_path / "provinces.txt"
    path.write_text("\n".join(PROVINCE_LINES), encoding="utf-8")
    return str(path)


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def feed(spark, tmp_path):
    return MessageFeed(spark, tmp_path)
