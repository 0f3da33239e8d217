"""The ``warc`` data source, for any file system that PyArrow can open.

A record is parsed in three stages: WARC headers, HTTP headers and payload. Pushed-down filters
are evaluated as soon as their stage completes, and stages that no column or filter needs are
skipped, so the payload of a filtered-out record is not decoded.
"""

import heapq
import io
import math
import operator
import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from closebook.llm.warc_records import (
    Block,
    CorruptArchiveError,
    encode_record,
    payload_digest,
    read_fields,
    read_records,
)

# Maps each column copied from a WARC header to the lowercase header name.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_FIELDS = pa.map_(pa.string(), pa.string())
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "date": pa.timestamp("us", "UTC"),
        "headers": _FIELDS,
        "http_status": pa.int32(),
        "http_headers": _FIELDS,
        "payload": pa.binary(),
    }
)

_CONTENT_COLUMNS = ("http_status", "http_headers", "payload")
_PUSHDOWN_COLUMNS = {"file", "offset", *HEADER_COLUMNS, "content_length", "http_status"}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 1024


class WarcDataSource(ds.DataSource):
    """Reads ``RECORD_SCHEMA`` or a user-specified subset; writes ``headers, block`` rows.

    Read options: ``partition_bytes``, ``min_partitions`` and ``verify`` (check each payload read
    against its SHA-1 digest). Write options: ``file_bytes`` and ``compression`` (a gzip level or
    "none").

    Spark caches pushed-down filters per ``load``, so call ``load`` again for each query, or use
    ``warc.read_warc``, whose result is safe to filter and reuse.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are never overwritten; use the mode 'append'")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str], columns: list[str]):
        self._location = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._verify = options.get("verify", "false").lower() == "true"
        self._schema = pa.schema(map(RECORD_SCHEMA.field, columns))
        self._columns = set(columns)
        self._header_filters: list[ds.Filter] = []
        self._http_filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        unsupported_filters = []
        for predicate in filters:
            column, *nested_fields = getattr(predicate, "child", predicate).attribute
            if nested_fields or column not in _PUSHDOWN_COLUMNS:
                unsupported_filters.append(predicate)
            else:
                pushed = (
                    self._http_filters
                    if column == "http_status"
                    else self._header_filters
                )
                pushed.append(predicate)
        return unsupported_filters

    def partitions(self) -> list[ds.InputPartition]:
        """Greedily assign whole files, largest first, to the least-loaded partition."""
        files = sorted(self._list_files(), key=lambda file: (-file.size, file.path))
        target_partitions = math.ceil(
            sum(file.size for file in files) / self._partition_bytes
        )
        num_partitions = max(
            min(max(target_partitions, self._min_partitions), len(files)), 1
        )
        heap = [(0, index, []) for index in range(num_partitions)]
        for file in files:
            size, index, paths = heap[0]
            paths.append(file.path)
            heapq.heapreplace(heap, (size + file.size, index, paths))
        return [ds.InputPartition(paths) for _, _, paths in heap]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _open_location(self._location)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._read_file(filesystem, path) for path in partition.value
        ):
            rows.append(row)
            batch_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _list_files(self) -> list[fs.FileInfo]:
        filesystem, path = _open_location(self._location)
        if (file_info := filesystem.get_file_info(path)).is_file:
            return [file_info]
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            f
            for f in entries
            if f.is_file and f.path.lower().endswith((".warc", ".warc.gz"))
        ]

    def _read_file(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                for offset, headers, block in read_records(file):
                    row = {
                        name: headers.get(header)
                        for name, header in HEADER_COLUMNS.items()
                    }
                    row.update(file=path, offset=offset, headers=headers)
                    row["content_length"] = int(headers["content-length"])
                    if _matches_filters(row, self._header_filters) and self._complete(
                        row, block
                    ):
                        yield row
            except (CorruptArchiveError, zlib.error) as error:
                raise CorruptArchiveError(
                    f"{path}, before byte {file.tell()}: {error}"
                ) from error

    def _complete(self, row: dict, block: Block) -> bool:
        """Populate the remaining requested columns; return False if the row fails an HTTP filter."""
        if "date" in self._columns:
            row["date"] = _parse_date(row["headers"].get("warc-date", ""))
        if not self._http_filters and self._columns.isdisjoint(_CONTENT_COLUMNS):
            return True
        if (row["content_type"] or "").lower().startswith("application/http"):
            status = b"".join(block.readline(_BUFFER_BYTES).split()[1:2])
            row["http_status"] = (
                int(status) if status.isdigit() and len(status) == 3 else None
            )
            row["http_headers"] = read_fields(block)
        if not _matches_filters(row, self._http_filters):
            return False
        if "payload" in self._columns:
            row["payload"] = block.read()
            if self._verify:
                _verify_digest(row)
        return True


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes temporary ".open" files and renames only those from committed task attempts."""

    def __init__(self, options: dict[str, str]):
        self._location = options["path"]
        self._file_bytes = int(options.get("file_bytes", 128 << 20))
        level = options.get("compression", "3")
        self._level = None if level == "none" else int(level)

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _open_location(self._location)
        filesystem.create_dir(output_dir)
        records, file_names = self._encode(batches), []
        for first_record in records:
            file_names.append(
                f"{uuid4().hex}.warc{'' if self._level is None else '.gz'}"
            )
            temp_path = f"{output_dir}/{file_names[-1]}.open"
            bytes_written = 0
            with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as out:
                for record in chain([first_record], records):
                    bytes_written += out.write(record)
                    if bytes_written >= self._file_bytes:
                        break
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _open_location(self._location)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/{name}.open", f"{output_dir}/{name}")

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            fields = batch["headers"]
            pairs = list(zip(fields.keys.to_pylist(), fields.items.to_pylist()))
            offsets = fields.offsets.to_pylist()
            for start, end, block in zip(offsets, offsets[1:], batch["block"]):
                headers = {
                    name: value for name, value in pairs[start:end] if value is not None
                }
                yield encode_record(headers, block.as_py() or b"", self._level)


def _open_location(location: str) -> tuple[fs.FileSystem, str]:
    if ":/" in location:
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), os.path.abspath(location)


def _matches_filters(row: dict, filters: list[ds.Filter]) -> bool:
    return all(_evaluate(predicate, row) for predicate in filters)


def _evaluate(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a predicate against a row using SQL's three-valued logic."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row.get(predicate.attribute[0])
    match predicate:
        case ds.IsNull() | ds.IsNotNull():
            return (value is None) == isinstance(predicate, ds.IsNull)
        case ds.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case ds.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _parse_date(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _verify_digest(row: dict) -> None:
    """Raise if the payload does not match its SHA-1 digest.

    Revisit and truncated records are skipped, as their digest covers content they do not contain.
    """
    expected = row["payload_digest"] or ""
    actual = payload_digest(row["payload"])
    is_complete = (
        row["record_type"] != "revisit" and "warc-truncated" not in row["headers"]
    )
    if (
        is_complete
        and expected.startswith("sha1:")
        and len(expected) == len(actual)
        and expected != actual
    ):
        raise CorruptArchiveError(
            f"the payload of {row['record_id']} does not match its digest"
        )
