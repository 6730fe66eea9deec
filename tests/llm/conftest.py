import os

import pytest

from tests.support import LARGE_DATA_CONF, make_session


@pytest.fixture(scope="session")
def wide_spark(spark):
    """Create a session with automatic broadcast joins disabled and eight shuffle partitions."""
    return make_session(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "8"})


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
