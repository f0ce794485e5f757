import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from evenbooks.catalog import all_queries
from evenbooks.operators import runs, skew
from evenbooks.session import build_session
from evenbooks.sources import scratch
from evenbooks.sources.store import Store
from tests.support.tangled import write_tables, write_random_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone where DST skips midnight on 2025-09-07, to expose time zone bugs."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the dataset directories for end-to-end query tests, keyed by name."""
    base_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{base_dir}/sf0.001",
        "medium": f"{base_dir}/sf0.01",
        "tangled": write_random_tables(tmp_path_factory.mktemp("tangled")),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def query_results(request, spark, data_dirs):
    """Look up cached results by query and dataset. The module's parametrized cases are prefetched concurrently."""
    with ThreadPoolExecutor(4) as pool:
        futures = {}

        def submit(query, dataset):
            if (query, dataset) not in futures:
                futures[query, dataset] = pool.submit(
                    lambda: all_queries()[query](spark, data_dirs[dataset]).toArrow()
                )
            return futures[query, dataset]

        for item in request.session.items:
            params = getattr(getattr(item, "callspec", None), "params", {})
            if item.module is request.module and {"query", "tables"} <= params.keys():
                submit(params["query"], params["tables"])
        yield lambda query, dataset: submit(query, dataset).result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def everything_hot(spark):
    """Lower the hot key and size thresholds so that tiny inputs exercise the code paths for large, skewed data."""
    spark.conf.set(skew.HOT_KEY_ROWS_SETTING, "4")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_TASK_SHARE", 0.001)
        patch.setattr(scratch, "MAX_PINNED_ROWS", 1)
        patch.setattr(runs, "MAX_RUN_SIZE", 3)
        yield
    spark.conf.unset(skew.HOT_KEY_ROWS_SETTING)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
