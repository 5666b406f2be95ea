import os
from pathlib import Path

import pytest

from streamlens.session import build_session
from tests.odd_rows import write_tables_with_edge_cases
from tests.support import StreamFolders


@pytest.fixture(scope="session")
def spark():
    # Use an unusual time zone to catch results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added to each table."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_tables_with_edge_cases(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def folders(tmp_path) -> StreamFolders:
    return StreamFolders(tmp_path)
