from __future__ import annotations

import os
from pathlib import Path

import pytest

from panelrisk.session import build_session
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.settings import NO_COALESCE, plans_for_large_data, session_settings

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a data directory with a few hundred synthetic rows covering the edge cases the tables allow."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def many_slices(spark):
    """Disable shuffle partition coalescing so that small inputs are partitioned like large ones."""
    with session_settings(spark, NO_COALESCE):
        yield


@pytest.fixture
def at_scale(spark):
    with plans_for_large_data(spark):
        yield
