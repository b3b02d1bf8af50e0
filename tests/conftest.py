import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(scale: str = "sf0.01") -> str:
    """The folder of the given scale under TEST_DATA_DIR (which must be set)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from feedsync.session import local_session

    session = local_session(cores=8, shuffle_partitions=8)
    yield session
    session.stop()
