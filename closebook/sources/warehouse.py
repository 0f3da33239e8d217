"""Read input tables stored as ``<name>.parquet`` files or folders under one location."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from closebook.session import estimated_bytes
from closebook.sources.files import HadoopFileSystem
from closebook.sources.schemas import TABLE_SCHEMAS, to_ddl, require_columns

STREAM_OPTIONS = {
    # Split a large backlog into separately committed micro-batches.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default, Spark ignores new files modified more than a week before the latest file.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class Warehouse:
    """Batch and streaming reader for the input tables under one location."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, raising if any declared column is missing."""
        path = f"{self.location}/{name}.parquet"
        df = self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)
        _verify(self.spark, name, path, estimated_bytes(df))
        return df

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing and newly added files with its declared schema."""
        reader = self.spark.readStream.schema(self.table(name).schema)
        path = f"{self.location}/{name}.parquet"
        if not HadoopFileSystem(self.spark, path).is_folder(path):
            # The streaming file source only accepts a single file as a glob pattern.
            path = f"{self.location}/{{{name}.parquet}}"
        return reader.options(**STREAM_OPTIONS).parquet(path)


@lru_cache
def _verify(spark: SparkSession, name: str, path: str, size: int) -> None:
    """Check for missing columns, which Spark would read as null. Reruns when ``size`` changes."""
    if size:
        require_columns(spark.read.parquet(path), TABLE_SCHEMAS[name], name)
