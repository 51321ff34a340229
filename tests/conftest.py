import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill import build_session
from ordermill.operators.joins import SAMPLE_SETTING
from tests.awkward import TableGenerator
from tests.support import assert_matches_sql, settings, write_tables

# Force large-scale plans on small data: no broadcasts, no partition coalescing, hot keys salted.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SAMPLE_SETTING: "1",
}

# Spark settings per input dataset. Edge-case data uses cluster-like shuffles and a large UTC offset.
INPUTS = {
    "sample_tables": {},
    "awkward_tables": CLUSTER_LIKE_SETTINGS
    | {"spark.sql.session.timeZone": "Pacific/Chatham"},
    "empty_tables": {},
}

# The tests run thousands of tiny jobs. These settings avoid the overhead of the optimising JIT
# compiler and of the checksum files and subprocesses used by Hadoop's local file system.
FAST_STARTUP_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **FAST_STARTUP_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write edge-case tables that fail the quality gate."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **TableGenerator(1, False).tables()
    )


@pytest.fixture(scope="session")
def publishable_tables(tmp_path_factory) -> str:
    """Write edge-case tables that pass the quality gate."""
    return write_tables(
        tmp_path_factory.mktemp("publishable"), **TableGenerator(2, True).tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=INPUTS)
def tables(request, spark):
    """Yield the path of each input dataset with its Spark settings applied."""
    with settings(spark, INPUTS[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module", params=INPUTS)
def comparisons(request, spark):
    """For each input dataset, yield a future per ``query`` that checks its result against EXPECTED.

    The module's selected queries run concurrently, since a small job leaves most cores idle.
    """
    input_dir = request.getfixturevalue(request.param)
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def assert_matches_expected(query) -> None:
        assert_matches_sql(
            query(spark, input_dir), input_dir, request.module.EXPECTED[query]
        )

    with settings(spark, INPUTS[request.param]):
        pool = ThreadPoolExecutor(6)
        yield {
            query: pool.submit(assert_matches_expected, query)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)
