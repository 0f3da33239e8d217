"""Apply vectorised Python functions to a DataFrame in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from closebook.session import repartition_small_input

SLICE_BYTES = 1 << 20
SLICE_ROWS = 8192


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_column(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def passthrough_columns(keep: Sequence[str], result_names: Iterable[str]) -> list[str]:
    """Return the ``keep`` columns whose names do not collide with a result column, ignoring case."""
    reserved_names = {name.lower() for name in result_names}
    return [name for name in keep if name.lower() not in reserved_names]


def annotate(
    df: DataFrame,
    inputs: Sequence[Column],
    keep: Sequence[str],
    result_schema: pa.Schema,
    compute: Callable[..., Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns, followed by result columns computed from ``inputs``.

    ``compute`` takes one Arrow array per input and returns one array or list per field of
    ``result_schema``.
    """
    passthrough = passthrough_columns(keep, result_schema.names)
    n_inputs = len(inputs)
    selected_columns = [*inputs, *map(column, passthrough)]
    projected = df.select(
        *(col.alias(f"c{i}") for i, col in enumerate(selected_columns))
    )
    output_schema = StructType(
        projected.schema.fields[n_inputs:] + from_arrow_schema(result_schema).fields
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            results = zip(
                compute(*batch.columns[:n_inputs]), result_schema.types, strict=True
            )
            arrays = [pa.array(values, data_type) for values, data_type in results]
            yield pa.record_batch(
                [*batch.columns[n_inputs:], *arrays], output_schema.names
            )

    return (
        repartition_small_input(projected)
        .mapInArrow(process_batches, output_schema)
        .toDF(*passthrough, *result_schema.names)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in the first column, or a single oversized row."""
    for batch in batches:
        offsets = lengths_to_offsets(_byte_lengths(batch.column(0)))
        start = 0
        while start < len(batch):
            n_rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            length = min(max(int(n_rows_within_limit), 1), SLICE_ROWS)
            yield batch.slice(start, length)
            start += length


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and value offsets, treating nulls as empty strings."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Zero-copy inverse of ``to_utf8_buffers``."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return lengths.astype(np.int64) * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy()
