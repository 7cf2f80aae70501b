"""Send rows to a live store (a search index, a cell store) through a writer of the caller.

The caller knows the store's client; this module decides what is sent from where. A
writer is opened on the executor, once for each partition that has rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RowWriter(Protocol):
    def write(self, rows: list[dict]) -> None:
        """Send one batch. The same rows may come again when a task is repeated."""

    def close(self) -> None:
        """Called at the end of the partition, also after a failure."""


def send_rows(df: DataFrame, open_writer: Callable[[], RowWriter], batch_rows: int = 1000) -> int:
    """Send every row of ``df``, ``batch_rows`` at a time; returns how many were sent.

    Delivery is at least once: a task that fails is run again from its first row. A store
    that replaces rows by their key is left as if each had been sent once. ``df`` is read
    while the store changes, so it must not depend on the store: pin it first.
    """
    def send(batches):
        writer, sent = None, 0
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, batch_rows):
                    rows = batch.slice(start, batch_rows).to_pylist()
                    writer = writer or open_writer()
                    writer.write(rows)
                    sent += len(rows)
        finally:
            if writer:
                writer.close()
        yield pa.RecordBatch.from_pydict({"sent": pa.array([sent], pa.int64())})

    return df.mapInArrow(send, "sent bigint").agg(F.sum("sent")).first()[0] or 0
