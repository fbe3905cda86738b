import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_rows import make_edge_case_rows
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session with a low hot-key threshold and a time zone that observes DST."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.eventlens.hotKeyRows", "100")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Return the smallest sample tables with synthetic edge-case rows added."""
    sample = Tables(samples / "sf0.001")
    rows = {
        name: sample.rows(name) + edge_cases
        for name, edge_cases in make_edge_case_rows().items()
    }
    return Tables.create(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture(scope="session")
def large_tables(samples: Path) -> Tables:
    """Return sample tables large enough to evaluate estimates and models."""
    return Tables(samples / "sf0.1")
