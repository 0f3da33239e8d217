"""Decode uploaded workbooks on the executors.

Workbooks are not splittable, so parallelism depends on the number of files. The format limits a
sheet to about a million rows, which bounds memory use per task.
"""

import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.catalog import (
    DATA_SHEET,
    SHEET_COLUMNS,
    SHEET_HEADERS,
    SHEET_TEXT_COLUMNS,
)
from closebook.functions.text import WHITE_SPACE
from closebook.session import repartition_small_input
from closebook.sources import xlsx

HEADER_ROW = 2
ROWS_PER_BATCH = 8192
CHUNKS_PER_BATCH = 128

_ZERO = re.compile(r"[+-]?[0.]+(?:[eE].*)?")
_DECODED_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("source_file", pa.string()),
        ("uploaded_on", pa.date32()),
        ("upload_id", pa.int64()),
        ("refused_bytes", pa.binary()),
        ("sheets", pa.list_(pa.string())),
        (
            "headers",
            pa.list_(pa.struct([("column_no", pa.int32()), ("header", pa.string())])),
        ),
        ("rows_in", pa.int64()),
        ("row_no", pa.int64()),
        *((name, pa.string()) for name in SHEET_COLUMNS),
    ]
)

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode(
    workbooks: DataFrame,
    sheet: str = DATA_SHEET,
    with_rows: bool = True,
    keep_refused: bool = False,
) -> DataFrame:
    """Parse each workbook once into a file metadata record and data row records.

    The metadata record has a null ``row_no``. It holds the file's ``sheets`` (null if the file is
    unreadable), the data sheet's ``headers`` (null if that sheet is missing) and ``rows_in``, the
    number of rows below the header. A file with all required headers also produces one record per
    non-blank row, with the sheet columns as strings. With ``keep_refused``, any other file's raw
    content is kept in ``refused_bytes``. ``upload_id`` is passed through if present.
    """
    if "upload_id" not in workbooks.columns:
        workbooks = workbooks.selectExpr("*", "bigint(NULL) AS upload_id")
    files = workbooks.select(
        "workbook_id", "source_file", "uploaded_on", "upload_id", "file_bytes"
    )
    decoder = partial(
        _decode_files, sheet=sheet, with_rows=with_rows, keep_refused=keep_refused
    )
    # Repartition to avoid skew: Spark packs the largest files into the first tasks.
    repartitioned = repartition_small_input(files, up_to_mb_per_core=128)
    return repartitioned.mapInArrow(decoder, from_arrow_schema(_DECODED_SCHEMA))


def _decode_files(
    batches: Iterator[pa.RecordBatch], sheet: str, with_rows: bool, keep_refused: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the decoded records of all files, combining small outputs into larger Arrow batches."""
    buffer = []
    for batch in batches:
        for values in zip(*batch.columns):
            *file_metadata, content = (value.as_py() for value in values)
            refused_bytes = content if keep_refused else None
            try:
                chunks = _decode_file(
                    file_metadata, content, sheet, with_rows, refused_bytes
                )
            except xlsx.CORRUPT_FILE_ERRORS:
                chunks = [_file_record(file_metadata, refused_bytes)]
            for chunk in chunks:
                buffer.append(chunk)
                if (
                    len(buffer) >= CHUNKS_PER_BATCH
                    or sum(map(len, buffer)) >= ROWS_PER_BATCH
                ):
                    yield pa.concat_batches(buffer)
                    buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_file(
    file_metadata: list,
    content: bytes,
    sheet: str,
    with_rows: bool,
    refused_bytes: bytes | None,
) -> list[pa.RecordBatch]:
    """Decode one file, buffering its records so that a corrupt file emits no partial output."""
    workbook = xlsx.Workbook(content)
    if sheet not in workbook.sheets:
        return [_file_record(file_metadata, refused_bytes, list(workbook.sheets))]
    headers = _read_headers(workbook, sheet)
    positions = {header: column_no for column_no, header in headers}
    layout = [
        (positions.get(SHEET_HEADERS[name]), name in SHEET_TEXT_COLUMNS)
        for name in SHEET_COLUMNS
    ]
    has_all_headers = all(column_no for column_no, _ in layout)
    chunks, last_row_no = [], HEADER_ROW
    for row_batch in batched(workbook.rows(sheet), ROWS_PER_BATCH):
        last_row_no = max(last_row_no, row_batch[-1][0])
        if with_rows and has_all_headers:
            records = [
                (*file_metadata, None, None, None, None, row_no, *values)
                for row_no, cells in row_batch
                if row_no > HEADER_ROW
                and any(values := _extract_columns(cells, layout))
            ]
            chunks.append(_as_batch(records))
    summary = list(workbook.sheets), headers, last_row_no - HEADER_ROW
    return [
        _file_record(
            file_metadata, None if has_all_headers else refused_bytes, *summary
        ),
        *chunks,
    ]


def _read_headers(workbook: xlsx.Workbook, sheet: str) -> list[tuple[int, str]]:
    cells = next(
        (cells for row_no, cells in workbook.rows(sheet) if row_no == HEADER_ROW), {}
    )
    headers = (
        (column_no, cells[column_no][0].strip(WHITE_SPACE))
        for column_no in sorted(cells)
    )
    return [(column_no, text) for column_no, text in headers if text]


def _extract_columns(
    cells: dict[int, xlsx.Cell], layout: list[tuple[int, bool]]
) -> list[str | None]:
    """Extract a row's sheet columns, nulling the 0 or FALSE that failed lookups leave in text."""
    values = []
    for column_no, is_text in layout:
        text, is_number = cells.get(column_no, (None, False))
        values.append(None if is_text and is_number and _ZERO.fullmatch(text) else text)
    return values


def _file_record(
    file_metadata: list,
    refused_bytes: bytes | None,
    sheets: list | None = None,
    headers: list | None = None,
    rows_in: int = 0,
) -> pa.RecordBatch:
    null_row = [None] * (1 + len(SHEET_COLUMNS))
    return _as_batch(
        [(*file_metadata, refused_bytes, sheets, headers, rows_in, *null_row)]
    )


def _as_batch(records: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(records, pa.struct(_DECODED_SCHEMA))
    )
