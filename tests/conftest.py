import tempfile

import pytest

from cadenza.session import build_session
from tables import data_dir


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="cadenza-test-checkpoints-")
    session = build_session(
        "local[4]",
        app_name="cadenza-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="cadenza-test-warehouse-"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def source_dir(request):
    return data_dir(request.param)
