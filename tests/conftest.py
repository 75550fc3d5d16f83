import os
import tempfile

import duckdb
import pytest

from tenderflow.session import build_session

TABLES = (
    "notices",
    "feed_pages",
    "feed_pulls",
    "feed_replies",
    "field_catalog",
    "import_specs",
    "target_contacts",
    "target_opportunities",
)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="tenderflow-tests",
        shuffle_partitions=8,
        conf={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tenderflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
