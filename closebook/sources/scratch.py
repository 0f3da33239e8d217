"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from closebook.errors import ClosebookError
from closebook.sources.files import HadoopFileSystem

Materializer = Callable[[DataFrame], DataFrame]

_scratch_root_lock = threading.Lock()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path that every executor can read and write."""
    return f"{_shared_root(spark).rstrip('/')}/closebook-{uuid4().hex}"


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates its lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics for planning downstream joins.
    """
    return _write_and_read(frame, scratch_folder(frame.sparkSession), compression)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose output files are deleted when the context exits."""
    root = _shared_root(spark)
    with HadoopFileSystem(spark, root).temporary_folder(root) as temp_dir:
        yield lambda frame: _write_and_read(frame, f"{temp_dir}/{uuid4().hex}")


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and clean up on exit, so streams do not leak scratch files."""
    with workspace(frame.sparkSession) as materialize_temp:
        yield materialize_temp(frame)


def _write_and_read(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _scratch_root_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root:
            return root
        if sc.master.partition("[")[0] != "local":
            raise ClosebookError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="closebook-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()
