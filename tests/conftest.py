import os

import pytest
from pyspark import cloudpickle

import tests
from linklake.plans.workspace import Workspace
from linklake.session import get_session
from tests.awkward import write_edge_case_dataset
from tests.support import LARGE_DATA_CONF, make_session, write_dataset

# Pickle by value so that fake websites can run inside tasks regardless of the working directory.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with three cores and one retry per failed task."""
    temp_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny queries, which are faster with only the C1 JIT compiler.
    jvm_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(temp_dir),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{jvm_options} -XX:+UseParallelGC",
    }
    session = get_session("local[3,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Create a session that treats small tables as large ones, in a time zone with DST."""
    return make_session(
        spark, LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/New_York"}
    )


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def dataset(request):
    """Return a job's session and data directory, parametrized over the three datasets."""
    session = request.getfixturevalue(
        "large_spark" if request.param == "awkward" else "spark"
    )
    return session, request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace.at(spark, str(tmp_path / "workspace"))
