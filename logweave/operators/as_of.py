"""As-of join: each row with the newest row of its key at that time.

Both sides are put in one order by key, time and side, so that the wanted row is the last one
before, and the pairs of a key are never built. The rows are range-partitioned over all tasks in
that order; a key that fills several tasks takes over the last row of the tasks before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.workspace import stored


def as_of_join(left: DataFrame, right: DataFrame, key: str, time: str, ties: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Each left row with a struct `match`: the `keep` columns of the right row with the same key and
    the latest `time` not after its own; of equal times the largest by `ties`. Null if there is none.

    `key` and `time` are columns of both sides. A null key matches nothing.
    """
    kept = F.struct(*keep)
    kind = right.select(kept.alias("match")).schema["match"].dataType
    rank = F.struct(*ties)
    rank_kind = right.select(rank.alias("rank")).schema["rank"].dataType
    found = right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_side"), rank.alias("_rank"), kept.alias("_match"))
    asks = left.select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_side"), F.lit(None).cast(rank_kind).alias("_rank"),
        F.lit(None).cast(kind).alias("_match"), F.struct(*left.columns).alias("_row"))
    order = ["_key", "_time", "_side", "_rank"]
    # The last rows and the rows themselves must come from one division into tasks, so it is stored first.
    dealt = stored(found.unionByName(asks, allowMissingColumns=True).repartitionByRange(*order)
                   .withColumn("_task", F.spark_partition_id()), "as_of_join")
    within = Window.partitionBy("_task", "_key").orderBy("_time", "_side", "_rank").rowsBetween(Window.unboundedPreceding, 0)
    local = dealt.withColumn("_last", F.last("_match", ignorenulls=True).over(within)).where("_side = 1")

    # Only keys that go on in a later task need a row from before: at most one per task.
    newest = F.max(F.when(F.col("_side") == 0, F.struct("_time", "_rank", "_match")))
    ends = dealt.where(F.col("_key").isNotNull()).groupBy("_key", "_task").agg(newest.alias("_end"))
    spread = ends.groupBy("_key").agg(F.count(F.lit(1)).alias("_tasks")).where("_tasks > 1").select("_key")
    earlier = Window.partitionBy("_key").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.join(F.broadcast(spread), "_key").select(
        "_key", "_task", F.last("_end", ignorenulls=True).over(earlier).getField("_match").alias("_before"))
    joined = local.join(F.broadcast(carried), ["_key", "_task"], "left")
    return joined.select("_row.*", F.coalesce("_last", "_before").alias("match"))
