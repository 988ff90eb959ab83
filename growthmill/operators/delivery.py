"""Post request bodies from the executors, with retries and a delivery receipt per batch."""

import random
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthmill.operators.pieces import split_into_chunks, reassemble_rows
from growthmill.runtime import register_module_by_value
from growthmill.sources.transports import Transport

RECEIPT_SCHEMA = """
    batch_no bigint, n_profiles int, attempts int, last_status int, delivered boolean,
    backoff_seconds int, waited_seconds int"""

_RECEIPTS_PER_CHUNK = 1000

register_module_by_value(__name__)


@dataclass(frozen=True)
class DeliveryPolicy:
    """Concurrency and retry settings for delivery.

    ``senders`` limits concurrent requests. ``batches_per_task`` limits how many batches are resent
    when a task is lost.
    """

    senders: int = 8
    batches_per_task: int = 100
    max_attempts: int = 6
    max_backoff_seconds: int = 60
    jitter_seconds: tuple[int, int] = (1, 5)
    sleep: Callable[[float], None] = time.sleep


def _try_post(transport: Transport, body: str) -> int | None:
    try:
        return transport(body)
    except OSError:
        return None


def _is_retryable(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500


def post_with_retries(body: str, transport: Transport, policy: DeliveryPolicy) -> dict:
    """Post a body, retrying transient failures with backoff and jitter up to the attempt limit."""
    backoffs, delays = [], []
    status = _try_post(transport, body)
    while _is_retryable(status) and len(delays) + 1 < policy.max_attempts:
        backoffs.append(min(2 ** len(delays), policy.max_backoff_seconds))
        delays.append(
            backoffs[-1] + random.SystemRandom().randint(*policy.jitter_seconds)
        )
        policy.sleep(delays[-1])
        status = _try_post(transport, body)
    return {
        "attempts": len(delays) + 1,
        "last_status": status,
        "delivered": status == 200,
        "backoff_seconds": sum(backoffs),
        "waited_seconds": sum(delays),
    }


def deliver_batches(
    batches: DataFrame, transport: Transport, policy: DeliveryPolicy = DeliveryPolicy()
) -> DataFrame:
    """Post each batch and return its receipt. A failed batch does not stop the others.

    Every action on the result posts the batches, so write it once and read it back. A retried task
    resends its batches, which is safe because updates are idempotent. Each sender holds one body in
    memory at a time, regardless of partition size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECEIPT_SCHEMA))

    def post_batch(batch: dict) -> dict:
        body_bytes = batch.pop("body")
        body = None if body_bytes is None else body_bytes.decode()
        return batch | post_with_retries(body, transport, policy)

    def post_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for receipts in batched(
            map(post_batch, reassemble_rows(chunks, "body")), _RECEIPTS_PER_CHUNK
        ):
            yield pa.RecordBatch.from_pylist(list(receipts), arrow_schema)

    partitioned = batches.select("batch_no", "n_profiles", "body").repartitionById(
        policy.senders, (batches.batch_no % policy.senders).cast("int")
    )
    return split_into_chunks(partitioned, "body").mapInArrow(
        post_partition, RECEIPT_SCHEMA
    )
