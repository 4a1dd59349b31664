import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tripwire.session import build_session

    scratch = tempfile.mkdtemp(prefix="tripwire-tests-")
    session = build_session(
        "local[4]", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch,
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """The smallest generated table folder, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
