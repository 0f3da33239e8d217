import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebook.session import build_session
from closebook.sources.files import HadoopFileSystem
from closebook.sources.store import Store
from tests.support.tables import write_warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def run(spark, tmp_path):
    """Run a query against a temporary warehouse containing only the given rows."""
    return lambda query, **tables: query(spark, write_warehouse(tmp_path, **tables))


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings) -> None:
    """Disable automatic broadcast joins and partition coalescing to mimic large-input plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that injects and expects a failure between write and commit."""

    @contextmanager
    def fail_at_commit(number: int = 1) -> Iterator[None]:
        create_text = HadoopFileSystem.create_text
        commit_paths = []

        def failing_create_text(fs, path, text):
            commit_paths.append(path)
            if len(commit_paths) == number:
                raise OSError("simulated crash")
            return create_text(fs, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(HadoopFileSystem, "create_text", failing_create_text)
            yield

    return fail_at_commit
