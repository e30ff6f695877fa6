"""Shared test fixtures: one Spark session, and folders of sample, edge-case and empty tables."""

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session with a non-UTC time zone, since results must not depend on that setting."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.sql.ui.retainedExecutions", 10)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(sample_dir: str, awkward_dir: str, empty_dir: str) -> list[str]:
    return [sample_dir, awkward_dir, empty_dir]


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty data folders."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def landing(tmp_path: Path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def delivery(tmp_path: Path) -> str:
    return str(tmp_path / "delivery")


@pytest.fixture
def table() -> str:
    """Return a qualified table name in a database that does not exist yet."""
    return f"test_{uuid4().hex}.posts"
