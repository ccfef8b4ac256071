"""Runs of stored offsets and the gaps between them.

A run is a maximal range [from_offset, until_offset) of offsets that are all stored in one topic
partition, with the timestamps of its first and last record. A log has far fewer runs than
records, so runs can be kept, merged with those of later records and compared with what a broker
holds. Within a block of offsets runs are found by a window over the block alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.common import first_by_order
from logweave.operators.offsets import BLOCK_SIZE, TP, block_of

RUN_SCHEMA = (
    "topic string, partition int, from_offset long, until_offset long, from_time timestamp, until_time timestamp"
)


def offset_runs(log: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The runs of a log (RUN_SCHEMA); copies of a record count once."""
    records = log.select(*TP, "offset", "timestamp").distinct().withColumn("_blk", block_of(F.col("offset"), block_size))
    in_block = Window.partitionBy(*TP, "_blk").orderBy("offset")
    # Offsets of one run grow exactly as their rank does.
    ranked = records.withColumn("_run", F.col("offset") - F.dense_rank().over(in_block))
    pieces = ranked.groupBy(*TP, "_blk", "_run").agg(
        F.min(F.struct("offset", "timestamp")).alias("_first"), F.max(F.struct("offset", "timestamp")).alias("_last")
    )
    return merge_runs(pieces.select(
        *TP,
        F.col("_first.offset").alias("from_offset"),
        (F.col("_last.offset") + 1).alias("until_offset"),
        F.col("_first.timestamp").alias("from_time"),
        F.col("_last.timestamp").alias("until_time"),
    ))


def merge_runs(runs: DataFrame) -> DataFrame:
    """Runs that touch or overlap in one topic partition joined into one.

    Each topic partition's runs are ordered in one task; there is about one per block and gap.
    """
    order = Window.partitionBy(*TP).orderBy("from_offset", "until_offset")
    reach = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("from_offset") > reach), 1).otherwise(0)
    numbered = runs.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*TP, "_run").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.min(F.struct("from_offset", "from_time")).getField("from_time").alias("from_time"),
        F.max(F.struct("until_offset", "until_time")).getField("until_time").alias("until_time"),
    ).drop("_run")


def gaps_between(runs: DataFrame) -> DataFrame:
    """The missing offsets between neighbouring runs, with the times of the records around them."""
    order = Window.partitionBy(*TP).orderBy("from_offset")
    between = runs.select(
        *TP,
        F.lag("until_offset").over(order).alias("from_offset"),
        F.col("from_offset").alias("until_offset"),
        F.lag("until_time").over(order).alias("before_time"),
        F.col("from_time").alias("after_time"),
    )
    return between.where(F.col("from_offset").isNotNull()).select(
        *TP, "from_offset", "until_offset", (F.col("until_offset") - F.col("from_offset")).alias("missing"), "before_time", "after_time"
    )


def backfill_ranges(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The offsets that brokers have held and the archive lacks, as ranges to read again.

    A topic partition is checked from the smallest log start of all its snapshots to the end in the
    latest one. What lies at or after the latest log start is `available`, the rest is `lost`; a
    range that crosses this point is divided there.
    """
    latest = first_by_order(snapshots, list(TP), [-F.unix_micros(F.col("snapshot_at"))], ["log_start_offset", "end_offset"])
    first = snapshots.groupBy(*TP).agg(F.min("log_start_offset").alias("_first"))
    held = latest.join(first, list(TP)).where(F.col("_first") < F.col("end_offset"))
    none = F.lit(None).cast("timestamp")
    # Empty runs at both ends turn what is missing there into gaps as well.
    edges = held.select(*TP, F.explode(F.array("_first", "end_offset")).alias("from_offset")).select(
        *TP, "from_offset", F.col("from_offset").alias("until_offset"), none.alias("from_time"), none.alias("until_time"))
    gaps = gaps_between(merge_runs(offset_runs(log).unionByName(edges))).select(*TP, "from_offset", "until_offset")
    parts = gaps.join(held, list(TP)).select(*TP, F.explode(F.array(
        _part("_first", F.least("log_start_offset", "end_offset"), "lost"),
        _part(F.greatest("_first", "log_start_offset"), "end_offset", "available"),
    )).alias("r"))
    return parts.where("r.from_offset < r.until_offset").select(
        *TP, "r.from_offset", "r.until_offset", (F.col("r.until_offset") - F.col("r.from_offset")).alias("offsets"), "r.status")


def _part(start, end, status: str):
    return F.struct(
        F.greatest(F.col("from_offset"), start).alias("from_offset"),
        F.least(F.col("until_offset"), end).alias("until_offset"),
        F.lit(status).alias("status"),
    )
