import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests.building import write_inputs
from tests.tangled import generate_random_tables
from townmark.operators import joins
from townmark.sources.tables import VersionedTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("tangled"), **generate_random_tables(seed=1)
    )


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def inputs(tmp_path):
    """Write tables, given as lists of rows, to the test's input directory and return its path."""
    return lambda **tables: write_inputs(tmp_path / "inputs", **tables)


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force the large-table join path: broadcast joins are disabled and hot keys are salted."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scans(spark, monkeypatch) -> list[str]:
    """Record the path of each file scan triggered by a write, count or collect during the test."""
    paths, df_class = [], type(spark.range(0))

    def record_scans(df) -> None:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                paths.append(leaf.relation().location().rootPaths().mkString(" "))

    def wrap_action(action):
        return lambda df: (record_scans(df), action(df))[1]

    monkeypatch.setattr(df_class, "write", property(wrap_action(df_class.write.fget)))
    for name in ("count", "collect"):
        monkeypatch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
    return paths


@pytest.fixture
def commits(monkeypatch) -> list[str]:
    """Record the names of the tables and stages committed during the test, in order."""
    names, original_commit = [], VersionedTable.commit

    def commit_and_record(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        names.append(Path(table.path).name)

    monkeypatch.setattr(VersionedTable, "commit", commit_and_record)
    return names


@pytest.fixture
def stop_at():
    """Inject a failure just before a table or stage's n-th commit and expect the block to raise."""

    @contextmanager
    def inject_failure(name: str, commit: int = 1):
        attempts = count(1)
        original_commit = VersionedTable.commit

        def commit_or_fail(table, *args, **kwargs):
            if table.path.endswith(f"/{name}") and next(attempts) == commit:
                raise RuntimeError("stopped by the test")
            original_commit(table, *args, **kwargs)

        with patch.object(VersionedTable, "commit", commit_or_fail):
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
