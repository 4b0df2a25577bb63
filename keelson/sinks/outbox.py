"""Notification outbox: send queued payloads from the executors, once each.

The sender is supplied by the user: a callable taking a payload text and the
message's key, and returning normally on success or raising on failure. A
failure is caught per message and returned as a status, never stopping the
other messages.

No system can send and note the sending in one step, so a message whose
outcome was lost in a crash is sent again, under the same key; a receiver
drops keys it has seen. How many that can be is bounded: a batch is sent in
slices, each slice's outcomes are stored before the next one starts, and stored
messages are never sent again.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keelson.session import ship_package
from keelson.sinks.batchlog import BatchLog

DELIVERY_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("picking_id", LongType()),
    StructField("payload", StringType()),
    StructField("message_key", StringType()),
    StructField("delivery", StringType()),
    StructField("error", StringType()),
])

SENT, FAILED = "sent", "failed"

Sender = Callable[[str, str], object]

# Messages of a slice, and the most slices of a batch; a larger batch has larger slices.
SLICE_ROWS = 20_000
MOST_SLICES = 1 << 16


def deliver_notifications(outbox: DataFrame, sender: Sender) -> DataFrame:
    """Send each row of ``outbox (seq, picking_id, payload, message_key)``; status per row.

    Results must be stored before they are read again, or a second read sends again.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            status, errors = [], []
            for payload, key in zip(batch["payload"], batch["message_key"], strict=True):
                try:
                    sender(payload, key)
                    status.append(SENT)
                    errors.append(None)
                except Exception as exc:
                    status.append(FAILED)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield batch.assign(delivery=status, error=errors)

    ship_package(outbox.sparkSession)
    return outbox.select("seq", "picking_id", "payload", "message_key").mapInPandas(send, DELIVERY_SCHEMA)


def send_once(queued: DataFrame, sender: Sender, deliveries: BatchLog, batch_id: int,
              slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Send a batch's stored messages slice by slice, skipping slices already stored.

    ``queued`` must read the same rows on every call. Returns the batch's deliveries.
    """
    slices = max(1, min(MOST_SLICES, -(-queued.count() // slice_rows)))
    first = batch_id * MOST_SLICES
    for k in range(slices):
        if not deliveries.is_committed(first + k):
            part = queued.where(F.pmod(F.xxhash64("message_key"), F.lit(slices)) == k)
            deliveries.write(first + k, deliver_notifications(part, sender))
    return deliveries.read(since=first, before=first + MOST_SLICES)


def dry_run_sender(payload: str, key: str) -> None:
    """A sender that checks a payload without sending it anywhere.

    It accepts exactly ``{"picking_id":N}`` with a positive N and raises
    ``ValueError`` otherwise, which shows what a live endpoint would refuse.
    """
    body = json.loads(payload)
    if set(body) != {"picking_id"} or not isinstance(body["picking_id"], int):
        raise ValueError(f"unexpected payload {payload!r}")
    if body["picking_id"] <= 0:
        raise ValueError(f"picking id must be positive in {payload!r}")
