import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from codegauge.session import local_session
    session = local_session(4, shuffle_partitions=4, app_name="codegauge-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def rows(df, *cols):
    """Sorted plain tuples of ``cols`` (all columns when none are given)."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()),
                  key=lambda t: [(v is None, v if v is not None else 0) for v in t])
