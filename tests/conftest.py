import os
import tempfile

import pytest

from lumen.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="lumen-test-")
    session = build_session(
        "local[*]", "lumen-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
