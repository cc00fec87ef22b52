import os
from pathlib import Path

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    s = build_session("local[4]", "eventide-tests", 8, {
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.checkpoint.dir": str(scratch / "checkpoints"),
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
