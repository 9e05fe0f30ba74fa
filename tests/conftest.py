import os
import time
from contextlib import chdir
from pathlib import Path

import pytest

from newsmill.session import build_session
from newsmill.storage.lake import Lake
from tests.odd_corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python converts timestamps to and from Spark using the process time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run many short-lived code paths, so limit the JVM to the faster C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Start in a temp directory so Python workers cannot import the library, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        return build_session("newsmill-tests", settings=spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def corpus_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return write_edge_case_corpus(spark, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
