import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress

import pytest

from castnet import build_session
from castnet.operators.skew import ROWS_PER_SALT_SETTING
from castnet.sources.tables import SCHEMAS
from tests.awkward import EdgeCaseCrawlBuilder
from tests.support import add_file

# Force large-table query plans on small tables: many partitions, shuffle joins and salted keys.
# The non-UTC time zone exposes any dependence on the session time zone.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.windowGroupLimitThreshold": "20",
    "spark.sql.session.timeZone": "Asia/Kolkata",
    "spark.sql.shuffle.partitions": "5",
    ROWS_PER_SALT_SETTING: "32",
}

# Thousands of tiny tasks run fastest with the C1 JIT compiler and a small young generation.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=400m "
    "-XX:+UseParallelGC -Xmn600m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="data sets to check the jobs on: folders of TEST_DATA_DIR, or awkward[-SEED]",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", names, indirect=True)


@pytest.fixture(scope="session")
def local_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("spark")


@pytest.fixture(scope="session")
def spark(local_dir):
    session = build_session(
        "castnet-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.local.dir": str(local_dir),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def megabytes_shuffled(local_dir):
    """Return a function that runs an action and measures the shuffle files written, in MB."""

    def find_shuffle_files() -> set:
        return {*local_dir.glob("blockmgr-*/*/shuffle_*.data")}

    def measure(action) -> float:
        existing_files = find_shuffle_files()
        sizes = {}
        is_done = False
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            while not is_done:
                is_done = bool(wait([future], timeout=0.3).done)
                for file in find_shuffle_files() - existing_files:
                    with suppress(FileNotFoundError):
                        sizes[file] = file.stat().st_size
            future.result()
        return sum(sizes.values()) / 1e6

    return measure


@pytest.fixture
def cluster_like(spark, monkeypatch):
    monkeypatch.setattr("castnet.graph.network.MIN_ARCS_PER_PARTITION", 1)
    original_conf = {key: spark.conf.get(key, None) for key in CLUSTER_LIKE_SETTINGS}
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_set(spark, tmp_path_factory):
    """Return a function mapping dataset names to directories, generating `awkward` data on first use."""
    generated_dirs = {}

    def get_data_dir(name: str) -> str:
        if not name.startswith("awkward"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
                )
            return os.path.join(os.environ["TEST_DATA_DIR"], name)
        if name not in generated_dirs:
            builder = EdgeCaseCrawlBuilder(int(name.partition("-")[2] or 0))
            generated_dirs[name] = str(tmp_path_factory.mktemp("awkward"))
            for table in SCHEMAS:
                add_file(generated_dirs[name], table, getattr(builder, table)())
        return generated_dirs[name]

    return get_data_dir


@pytest.fixture
def data_dir(request, data_set):
    """Return each selected dataset's directory; `awkward` datasets use the cluster-like settings."""
    if request.param.startswith("awkward"):
        request.getfixturevalue("cluster_like")
    return data_set(request.param)
