"""Watching a log stream for missing offsets.

The state of the watch is the table of stored runs per topic partition (`operators.runs`). Each
micro-batch merges the runs of its own records into it and stores the result under its batch id, so a
restart goes on from the last batch and a repeated batch writes the same again. Records may
arrive in any order: a late one shrinks, divides or closes a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.operators.runs import RUN_SCHEMA, gaps_between, merge_runs, offset_runs
from logweave.streaming.batches import write_batch
from logweave.workspace import stored


def _runs_before(spark: SparkSession, state: str, batch_id: int | None = None) -> DataFrame:
    """The runs as the last batch before `batch_id` (by default the last of all) left them."""
    batches = spark.read.schema(f"{RUN_SCHEMA}, batch_id long").parquet(state)
    if batch_id is not None:
        batches = batches.where(F.col("batch_id") < batch_id)
    last = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def watch_gaps(log: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the watch; restart it with the same `folder` to go on.

    Each micro-batch reports the gaps that it reveals (`found`) and earlier ones that it fills or
    changes (`withdrawn`) under folder/reports.
    """
    spark = log.sparkSession
    state, reports = f"{folder}/runs", f"{folder}/reports"
    # The folder of the state must exist before it is read for the first time.
    spark.createDataFrame([], f"{RUN_SCHEMA}, batch_id long").write.mode("append").partitionBy("batch_id").parquet(state)

    def watch(batch: DataFrame, batch_id: int) -> None:
        before = _runs_before(batch.sparkSession, state, batch_id)
        after = stored(merge_runs(before.unionByName(offset_runs(batch))), "gap_watch")
        write_batch(after, batch_id, state)
        old, new = gaps_between(before), gaps_between(after)
        changes = new.exceptAll(old).withColumn("change", F.lit("found")).unionByName(
            old.exceptAll(new).withColumn("change", F.lit("withdrawn")))
        write_batch(changes, batch_id, reports)

    return (log.select("topic", "partition", "offset", "timestamp").writeStream.foreachBatch(watch)
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(**(trigger or {"availableNow": True})).start())


def open_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The gaps that are open after the last micro-batch."""
    return gaps_between(_runs_before(spark, f"{folder}/runs"))
