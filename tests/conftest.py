import os
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import settings, write_tables
from tillbook.session import build_session
from tillbook.sources.warehouse import Warehouse


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.retainedExecutions": "5",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that small inputs exercise the query plans used at cluster scale."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_shop():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), [])
    )
