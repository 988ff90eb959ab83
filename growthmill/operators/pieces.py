"""Chunk large values so that Python tasks hold only one in memory at a time.

By default Spark fills an Arrow batch up to 10,000 rows or 64 MB, so a task receives dozens of large
values at once. Split into small chunks, the same values arrive in batches of about 5 MB.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from growthmill.runtime import register_module_by_value

CHUNK_BYTES = 512

_OTHER_COLUMNS = "_others"

register_module_by_value(__name__)


def split_into_chunks(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into consecutive rows, one per byte chunk of a string or binary column.

    The last chunk carries the row's other columns. A shuffle would separate and reorder the chunks,
    so this must be the last step before the task that calls ``reassemble_rows``.
    """
    other_columns = struct(*(name for name in df.columns if name != column))

    def build_chunks(content: Column) -> Column:
        size = greatest(length(content), lit(1))
        return transform(
            sequence(lit(1), size, lit(CHUNK_BYTES)),
            lambda start: struct(
                substring(content, start, CHUNK_BYTES).alias(column),
                when(start > size - CHUNK_BYTES, other_columns).alias(_OTHER_COLUMNS),
            ),
        )

    # Bind the value to a lambda argument to read it once. A column reference is copied per chunk.
    return df.select(
        inline(transform(array(col(column).cast("binary")), build_chunks)[0])
    )


def reassemble_rows(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[dict]:
    """Reassemble ``split_into_chunks`` output within a task, in order, with ``column`` as bytes."""
    buffer = []
    for batch in batches:
        chunks = batch[column]
        other_columns = batch[_OTHER_COLUMNS]
        start = 0
        for end in np.flatnonzero(other_columns.is_valid()).tolist():
            buffer.extend(chunks[start : end + 1].to_numpy(zero_copy_only=False))
            content = None if buffer[0] is None else b"".join(buffer)
            buffer, start = [], end + 1
            yield other_columns[end].as_py() | {column: content}
        buffer.extend(chunks[start:].to_numpy(zero_copy_only=False))
