import os
from pathlib import Path

import pytest

from barloom.session import build_session
from barloom.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import LARGE_DATA_SETTINGS, settings

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Use a time zone far from both UTC and the exchange to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), files=3
    )


@pytest.fixture(params=["small data plans", "large data plans"])
def both_plans(request, spark):
    """Run a test twice: with default settings, and with large-data settings (group slicing, no broadcasts)."""
    with settings(
        spark, LARGE_DATA_SETTINGS if request.param.startswith("large") else {}
    ):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root) -> Path:
    return (
        data_root / "sf0.01"
        if request.param == "sample"
        else request.getfixturevalue("odd_dir")
    )
