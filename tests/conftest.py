import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from patentloom.session import build_session, run_concurrently
from patentloom.storage.scratch import Snapshot, scratch_scope
from patentloom.storage.store import Revision
from tests.checks import ShuffleMetrics, collect_shuffle_metrics
from tests.inputs import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Lets all sessions in the test run share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope():
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Source directory with a sample of about 4,000 patents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Source directory with small tables in which edge cases are frequent."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Source directory whose tables have a schema but no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def on_every_folder(spark, sample_dir, awkward_dir, empty_dir):
    """Return a decorator that runs a slow check concurrently on all three source directories."""
    folders = (sample_dir, awkward_dir, empty_dir)
    return lambda check: run_concurrently(
        spark, *(partial(check, folder) for folder in folders)
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def computed(monkeypatch) -> list[DataFrame]:
    """Capture the intermediate DataFrames materialized during the test so their plans can be inspected."""
    captured_dfs = []
    original_init = Snapshot.__init__
    original_to_arrow = DataFrame.toArrow

    def spy_init(snapshot, df, *args, **kwargs):
        captured_dfs.append(df)
        original_init(snapshot, df, *args, **kwargs)

    def spy_to_arrow(df):
        captured_dfs.append(df.select("*"))
        return original_to_arrow(df)

    monkeypatch.setattr(Snapshot, "__init__", spy_init)
    monkeypatch.setattr(DataFrame, "toArrow", spy_to_arrow)
    return captured_dfs


@pytest.fixture
def shuffled(monkeypatch, settings) -> list[ShuffleMetrics]:
    """Capture shuffle metrics for every snapshot and revision write, with automatic broadcast joins disabled."""
    shuffle_metrics = []
    original_init = Snapshot.__init__
    original_write = Revision._write

    def spy_init(snapshot, df, *args, **kwargs):
        shuffle_metrics.extend(collect_shuffle_metrics(df.select("*")))
        original_init(snapshot, df, *args, **kwargs)

    def spy_write(revision, name, df, *args):
        shuffle_metrics.extend(collect_shuffle_metrics(df.select("*")))
        return original_write(revision, name, df, *args)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(Snapshot, "__init__", spy_init)
    monkeypatch.setattr(Revision, "_write", spy_write)
    return shuffle_metrics
