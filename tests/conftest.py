"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

os.environ.setdefault("TZ", "UTC")
# Python workers import the package too, from wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(ROOT), os.environ.get("PYTHONPATH")]))


def data_dir(scale: str) -> str:
    """A folder of landed tables, under the folder named by ``TEST_DATA_DIR``."""
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[*]").appName("depotline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="depotline-tests-"))
    yield session
    session.stop()


@pytest.fixture
def store(spark):
    from depotline.session import run_folder
    from depotline.sources.tables import TableStore

    return TableStore(spark, run_folder(spark, "test"))
