import os
from pathlib import Path

import pytest

from reelrank import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import Case, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("reelrank tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic dataset: 90,000 ratings that reflect user preferences, with typical data quality issues."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """The sample dataset at 0.1x scale."""
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    """The sample dataset at 10x scale."""
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in EDGE_CASE_TABLES}
    )


@pytest.fixture(scope="session")
def sample(spark, sample_dir, tmp_path_factory):
    return Case(spark, sample_dir, str(tmp_path_factory.mktemp("sample_output")))


@pytest.fixture(scope="session")
def odd(spark, odd_dir, tmp_path_factory):
    return Case(spark, odd_dir, str(tmp_path_factory.mktemp("odd_output")))


@pytest.fixture(scope="session")
def empty(spark, empty_dir, tmp_path_factory):
    return Case(spark, empty_dir, str(tmp_path_factory.mktemp("empty_output")))


@pytest.fixture(params=["sample", "odd", "empty"])
def case(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
