"""Handing every row to a user's callback on the executors.

The callback runs where the data lies, once per row, with no rows brought
to the driver. For a stream it runs per micro-batch through
`writeStream.foreach`, which may call it again for a retried batch, so the
callback should be idempotent (for example keyed writes).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery


def for_each_row(df: DataFrame, callback: Callable[[Row], None], checkpoint: str | None = None) -> StreamingQuery | None:
    """Call `callback(row)` for every row: foreachPartition on a batch, foreach on a stream."""
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming row sink needs a checkpoint folder")
        return (
            df.writeStream.foreach(callback)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def each(rows: Iterator[Row]) -> None:
        for row in rows:
            callback(row)

    df.foreachPartition(each)
    return None
