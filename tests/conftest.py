import os
import tempfile

import pytest

from marketlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app_name="marketlens-tests", cores=4, shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="marketlens-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
