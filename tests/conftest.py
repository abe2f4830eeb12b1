import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-test-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": scratch,
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.helpers import data_folder

    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.helpers import duck_connection

    return duck_connection(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    from tests.helpers import duck_connection

    return duck_connection(odd)
