import os

import pytest

from tidemark.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("tidemark-tests", cores=8, partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
