import importlib
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

build_session = importlib.import_module("tessera.session").build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tessera-tests-")
    session = build_session(
        "local[*]",
        app_name="tessera-tests",
        shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{work}/warehouse"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-case-")
