"""Helpers for processing Arrow batches of text in Python, in chunks small enough to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(column), lit(""))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding their last element, is at most `limit`."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about `limit` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1, limit
    )


def make_text_udf(
    compute: Callable[..., np.ndarray | pa.Array | Sequence],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `compute` on chunks of its input columns. The first column is the text.

    `compute` must return one value per row. The UDF is marked nondeterministic only to stop the
    optimizer from inlining it into a filter and evaluating it twice.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(column[rows] for column in columns))
            for rows in iter_text_slices(columns[0], chunk_bytes)
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    udf = arrow_udf(apply, spark_type).asNondeterministic()
    return lambda text, *extra_cols: udf(sanitize_text(text), *extra_cols)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by a numeric key so that no key spans two batches.

    The caller must bound the number of rows per key.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = rows[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])) if len(keys) else 0:
            yield rows[:last_key_start]
        pending = rows[last_key_start:]
    if pending is not None and len(pending):
        yield pending


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a record batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples of Python values to a record batch with the given schema."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
