import pytest
from pyspark.sql import SparkSession

from cdrwatch.plans.inputs import Inputs
from cdrwatch.session import SPARK_CONF
from tests import odd_tables
from tests.helpers import data_folder, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session that retries failed tasks once and uses a time zone far from UTC to expose time zone assumptions."""
    conf = {
        **SPARK_CONF,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*, 2]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Write a dataset with the models and coordinate lists, leaving the tables that scale with data volume empty."""
    empty_tables = (
        "cdr_records",
        "cdr_lines",
        "cdr_messages",
        "result_messages",
        "grid_squares",
    )
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {**odd_tables.build(), **{name: [] for name in empty_tables}},
    )


@pytest.fixture(scope="session")
def sample_folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def largest_folder():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(spark, odd_folder):
    return Inputs(spark, odd_folder)
