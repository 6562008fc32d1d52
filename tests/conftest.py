import pytest
from pyspark.sql import SparkSession

from donorkeep.operators.blocks import MIN_BLOCK_ROWS_SETTING
from donorkeep.session import LOCAL_DEFAULTS
from tests import awkward
from tests.support import get_data_folder, write_tables

# The tests run thousands of tiny plans once each, so full JIT optimization would cost more than it saves.
_TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.stage.maxConsecutiveAttempts": "50",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=LOCAL_DEFAULTS | _TEST_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_blocks(spark):
    """Lower the minimum block size so a few dozen rows exercise the large-group and hot-key code paths."""
    spark.conf.set(MIN_BLOCK_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_BLOCK_ROWS_SETTING)


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), saved_trees=awkward.saved_trees()
    )
