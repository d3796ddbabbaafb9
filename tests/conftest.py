import os

import pytest

from tenant_exports.session import build_session

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = str(tmp_path_factory.mktemp("work"))
    session = build_session(
        master="local[4]", app_name="tenant-exports-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g",
              "spark.checkpoint.dir": work})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
