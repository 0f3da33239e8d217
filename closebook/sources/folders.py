"""Read all files in an upload folder as ``workbook_id, source_file, uploaded_on, file_bytes``.

Files of any type are read so that an invalid upload is rejected rather than silently ignored.
Spark's file sources skip empty files and names that start with "." or "_". Those files are found
by listing the folder directly and are read on the executors with PyArrow. Only marker files
written by storage tools are ignored.
"""

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from closebook.functions.dates import utc_date
from closebook.functions.sql import literal
from closebook.sources.files import HadoopFileSystem, FileInfo
from closebook.sources.warehouse import STREAM_OPTIONS

# An upload portal encodes the id and upload date in the file name:
# "<id>__<yyyy-mm-dd>__<original name, percent-encoded>".
_REGISTERED_NAME = literal(r"(?s)^(-?\d+)__(\d{4}-\d\d-\d\d)__(.*)")
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_FILE_INFO_SCHEMA = "path STRING, size BIGINT, modified BIGINT"
_HIDDEN = re.compile(r"/(\.|_[^/=]*(/|\Z))")
_MARKER = re.compile(
    r"/_temporary/|/(_SUCCESS|_started_\d+|_committed_\d+|\.DS_Store|\.[^/]*\.crc)\Z|\._COPYING_\Z"
)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under a path.

    If a file name does not encode an id and date, they default to a hash of the file's path and
    its modification date.
    """
    return _with_workbook_metadata(_read_all_files(spark, folder))


def read_upload_folders(spark: SparkSession, parent: str) -> DataFrame:
    """Read files like ``read_folder``, adding ``upload_id`` from the subfolder name (or null)."""
    root = HadoopFileSystem(spark, parent).status(parent).path
    subfolder = f"regexp_extract(substr(path, {len(root) + 1}), '^/(-?[0-9]+)/', 1)"
    return _with_workbook_metadata(
        _read_all_files(spark, parent), f"try_cast({subfolder} AS BIGINT) AS upload_id"
    )


class WatchedFolder:
    """A streaming source that emits each file in a folder once.

    For each file that Spark skips, a JSON notification is written to the ``notices`` folder, which
    the stream also reads. As with any file source, files must be placed atomically.
    """

    def __init__(self, spark: SparkSession, folder: str, notices: str):
        self._spark = spark
        self._folder = folder
        self._notices = notices
        self._noticed: set[str] = set()

    def stream(self) -> DataFrame:
        """Stream existing and newly arriving files with the same schema as ``read_folder``."""
        HadoopFileSystem(self._spark, self._notices).make_folder(self._notices)
        self.sweep()
        reader = self._spark.readStream.options(
            recursiveFileLookup=True, **STREAM_OPTIONS
        )
        visible_df = reader.load(self._folder, "binaryFile", _FILE_SCHEMA)
        skipped_df = reader.load(self._notices, "json", _FILE_INFO_SCHEMA)
        return _with_workbook_metadata(
            visible_df.unionByName(_with_content(skipped_df))
        )

    def sweep(self) -> None:
        """Write a notification for each new file that Spark's file source skips."""
        fs = HadoopFileSystem(self._spark, self._notices)
        for file in _list_skipped_files(self._spark, self._folder):
            notification_path = (
                f"{self._notices}/{sha256(file.path.encode()).hexdigest()}.json"
            )
            if notification_path not in self._noticed and not fs.exists(
                notification_path
            ):
                fs.create_text(notification_path, json.dumps(file._asdict()))
            self._noticed.add(notification_path)


def _read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    visible_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    if skipped := list(_list_skipped_files(spark, folder)):
        skipped_df = spark.createDataFrame(
            pa.Table.from_pylist([file._asdict() for file in skipped])
        )
        return visible_df.unionByName(_with_content(skipped_df))
    return visible_df


def _list_skipped_files(spark: SparkSession, folder: str) -> Iterator[FileInfo]:
    fs = HadoopFileSystem(spark, folder)
    for root in fs.matching(folder):
        prefix_length = len(root) if fs.is_folder(root) else root.rindex("/")
        for file in fs.walk(root):
            is_hidden = _HIDDEN.search(file.path, prefix_length)
            if (is_hidden or not file.size) and not _MARKER.search(
                file.path, prefix_length
            ):
                yield file


def _with_content(file_metadata: DataFrame) -> DataFrame:
    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, file in enumerate(batch.to_pylist()):
                content = b""
                if file["size"]:
                    uri = quote(file["path"], safe="/:@").replace("s3a://", "s3://", 1)
                    fs, path = FileSystem.from_uri(uri)
                    with fs.open_input_file(path) as input_file:
                        content = input_file.read()
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([content])
                )

    return file_metadata.mapInArrow(
        read_contents, f"{_FILE_INFO_SCHEMA}, content BINARY"
    ).selectExpr(
        "path",
        "timestamp_millis(modified) AS modificationTime",
        "size AS length",
        "content",
    )


def _with_workbook_metadata(files: DataFrame, *extra_exprs: str) -> DataFrame:
    name = "substring_index(path, '/', -1)"
    workbook_id, upload_date, encoded_name = (
        f"regexp_extract({name}, {_REGISTERED_NAME}, {n})" for n in (1, 2, 3)
    )
    original_name = f"try_url_decode(replace({encoded_name}, '+', '%2B'))"
    return files.selectExpr(
        f"coalesce(try_cast(nullif({workbook_id}, '') AS BIGINT), xxhash64(path)) AS workbook_id",
        f"coalesce(IF({workbook_id} = '', NULL, {original_name}), {name}) AS source_file",
        f"coalesce(try_cast(nullif({upload_date}, '') AS DATE), {utc_date('modificationTime')})"
        " AS uploaded_on",
        "content AS file_bytes",
        *extra_exprs,
    )
