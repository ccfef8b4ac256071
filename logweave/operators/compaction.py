"""Log compaction: the newest record of every message key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("topic", "partition", "key")


def compacted(log: DataFrame) -> DataFrame:
    """Per topic partition and message key the record with the largest offset, unless its payload is null.

    A null payload deletes its key. `superseded` counts the older records of the key; copies count
    once. Records without a key are left out. Both aggregations combine before the shuffle, so
    only the newest payload of a key leaves a task, however many records the key has.
    """
    keyed = log.where(F.col("key").isNotNull())
    newest = keyed.groupBy(*KEY).agg(F.max(F.struct("offset", "timestamp", "value")).alias("row")).where("row.value is not null")
    counts = keyed.select(*KEY, "offset").distinct().groupBy(*KEY).agg((F.count(F.lit(1)) - 1).alias("superseded"))
    return newest.join(counts, list(KEY)).select(*KEY, "row.value", "row.offset", "row.timestamp", "superseded")
