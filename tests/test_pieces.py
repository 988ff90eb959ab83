"""Tests for passing large values to a Python task in chunks."""

import pyarrow as pa
import pytest

from growthmill.operators.pieces import CHUNK_BYTES, split_into_chunks, reassemble_rows
from tests.support import create_df, session_settings


@pytest.mark.parametrize("rows_per_batch", [1, 3, 10_000])
def test_chunked_rows_are_reassembled_in_order(spark, rows_per_batch):
    sizes = [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES]
    texts = [None, *("x" * size for size in sizes), "aé🙂\0\n" * CHUNK_BYTES, None]
    rows = [(key, text) for text in texts for key in (1, 1, None)]

    def reassemble_batches(batches):
        schema = pa.schema({"key": pa.int64(), "text": pa.string()})
        for row in reassemble_rows(batches, "text"):
            yield pa.RecordBatch.from_pylist([row], schema)

    input_df = create_df(spark, "key bigint, text string", rows).coalesce(1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        assert (
            split_into_chunks(input_df, "text")
            .mapInArrow(reassemble_batches, input_df.schema)
            .collect()
            == rows
        )
