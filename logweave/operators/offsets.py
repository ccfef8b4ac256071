"""Offset ranges of a log: capture, summarize, audit, merge and replay.

Offsets in a topic partition increase with arrival but have gaps (control
records, compaction), so the width `until - from` of a range is not its
record count, and the count of stored records must be taken from the data.

Most of these reports need, per topic partition, facts about the ordered
sequence of offsets (the next offset, the largest timestamp so far, how
many offsets lie below a point). A window over a whole topic partition
would put each partition, which can hold a large share of the log, into one
task. Instead offsets are grouped in fixed-size blocks (`block_of`): the
row-level work is a window per block, whose size is bounded, and only a
small table with one row per block is ordered per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.common import first_by_order, join_small
from logweave.operators.ordered import running_sums
from logweave.sources.log import distinct_positions
from logweave.workspace import stored

TP = ("topic", "partition")

# Offsets per block. A block's rows are ordered in one task, so this bounds
# the per-task work of the block-level windows.
BLOCK_SIZE = 4096
# Beyond every offset that a log can hold.
LAST_OFFSET = 1 << 62


def block_of(offset: Column, size: int = BLOCK_SIZE) -> Column:
    """Block number of an offset: floor(offset / size), exact for any long."""
    return ((offset - F.pmod(offset, F.lit(size))) / F.lit(size)).cast("long")


def offset_ranges(log: DataFrame) -> DataFrame:
    """Per topic partition with records: [from_offset, until_offset) and the number of records.

    from is the smallest stored offset and until the largest plus one, so
    the range holds every stored record; copies of a record count once.
    """
    return (
        distinct_positions(log)
        .groupBy(*TP)
        .agg(
            F.min("offset").alias("from_offset"),
            (F.max("offset") + 1).alias("until_offset"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def range_summary(ranges: DataFrame) -> DataFrame:
    """Per topic: the number of ranges and the records they hold."""
    return ranges.groupBy("topic").agg(
        F.count(F.lit(1)).alias("ranges"), F.sum("records").cast("long").alias("records")
    )


def offset_gaps(log: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Missing offsets inside each topic partition's stored range.

    gaps counts maximal runs of consecutive missing offsets and largest_gap
    is the longest run. Runs are found between neighbouring stored offsets:
    within a block by a window over the block's offsets, across blocks by
    comparing each block's first offset with the previous block's last.
    """
    pos = distinct_positions(log).withColumn("_blk", block_of(F.col("offset"), block_size))
    in_block = Window.partitionBy(*TP, "_blk").orderBy("offset")
    step = pos.withColumn("_step", F.col("offset") - F.lag("offset").over(in_block))
    per_block = step.groupBy(*TP, "_blk").agg(
        F.min("offset").alias("_first"),
        F.max("offset").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("_step") > 1, 1).otherwise(0)).alias("_gaps"),
        F.max(F.col("_step") - 1).alias("_largest"),
    )
    across = Window.partitionBy(*TP).orderBy("_blk")
    blocks = per_block.withColumn("_jump", F.col("_first") - F.lag("_last").over(across))
    return blocks.groupBy(*TP).agg(
        F.min("_first").alias("first_offset"),
        F.max("_last").alias("last_offset"),
        (F.max("_last") - F.min("_first") + 1 - F.sum("_n")).alias("missing_offsets"),
        (F.sum("_gaps") + F.sum(F.when(F.col("_jump") > 1, 1).otherwise(0))).cast("long").alias("gaps"),
        F.greatest(
            F.coalesce(F.max("_largest"), F.lit(0)),
            F.coalesce(F.max(F.col("_jump") - 1), F.lit(0)),
            F.lit(0),
        ).cast("long").alias("largest_gap"),
    )


def archive_completeness(log: DataFrame, snapshots: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per broker snapshot: offsets held, how many are archived, and archived records past its end.

    Both counts come from the ends of the snapshot's range (`range_coverage`), so stored offsets
    are never paired with snapshots.
    """
    # Numbered and stored, so that both counts find their snapshot again.
    snaps = stored(snapshots.select(F.monotonically_increasing_id().alias("_id"), *TP, "snapshot_at", "log_start_offset", "end_offset"),
                   "snapshots")
    held = snaps.select((2 * F.col("_id")).alias("request_id"), *TP, F.col("log_start_offset").alias("from_offset"),
                        F.col("end_offset").alias("until_offset"))
    past = snaps.select((2 * F.col("_id") + 1).alias("request_id"), *TP, F.col("end_offset").alias("from_offset"),
                        F.lit(LAST_OFFSET).alias("until_offset"))
    found = range_coverage(log, held.unionByName(past), block_size)
    past_end = F.col("request_id") % 2 == 1
    counts = found.groupBy(F.floor(F.col("request_id") / 2).alias("_id")).agg(
        F.sum(F.when(~past_end, F.col("found")).otherwise(0)).alias("archived"),
        F.sum(F.when(past_end, F.col("found")).otherwise(0)).alias("past_end"),
    )
    width = F.col("end_offset") - F.col("log_start_offset")
    return snaps.join(counts, "_id").select(
        *TP, "snapshot_at", width.alias("held"), "archived", (width - F.col("archived")).alias("not_archived"), "past_end"
    )


def merge_ranges(requests: DataFrame) -> DataFrame:
    """Merge half-open ranges per (topic, partition) into maximal disjoint ranges.

    Empty and inverted ranges are ignored. Ranges that overlap or touch
    merge. `requests` counts the input ranges in each merged range.

    This is a sweep line: each range adds +1 at its start and -1 at its end, starts
    sorting before ends at the same offset so touching ranges merge. A merged
    range begins where the running total leaves 0 and ends where it returns
    to 0. Both running totals (coverage, then the count of merged-range
    starts, which numbers them) are computed with `running_sums`, so no
    topic partition's ranges are ordered in a single task.
    """
    live = requests.where(F.col("from_offset") < F.col("until_offset")).select(*TP, "from_offset", "until_offset")
    events = live.select(*TP, F.col("from_offset").alias("_at"), F.lit(0).alias("_kind"), F.lit(1).alias("_delta")).unionByName(
        live.select(*TP, F.col("until_offset").alias("_at"), F.lit(1).alias("_kind"), F.lit(-1).alias("_delta"))
    )
    covered = running_sums(events, TP, ["_at", "_kind"], ["_delta"])
    opens = ((F.col("_delta") == 1) & (F.col("_delta_run") == 1)).cast("int")
    # Among events at one offset, the start that opens a range must be numbered first.
    starts = covered.withColumn("_opens", opens).withColumn("_later", 1 - F.col("_opens"))
    numbered = running_sums(starts, TP, ["_at", "_kind", "_later"], ["_opens"])
    return numbered.groupBy(*TP, "_opens_run").agg(
        F.min(F.when(F.col("_kind") == 0, F.col("_at"))).alias("from_offset"),
        F.max(F.when(F.col("_kind") == 1, F.col("_at"))).alias("until_offset"),
        F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).cast("long").alias("requests"),
    ).drop("_opens_run")


def _blocks_of_ranges(ranges: DataFrame, extents: DataFrame, block_size: int) -> DataFrame:
    """Each disjoint range, clipped to its partition's stored extent, once per block it touches."""
    clipped = ranges.join(extents, list(TP)).select(
        *TP,
        F.greatest("from_offset", "_lo").alias("from_offset"),
        F.least("until_offset", F.col("_hi") + 1).alias("until_offset"),
    ).where(F.col("from_offset") < F.col("until_offset"))
    return clipped.withColumn(
        "_blk",
        F.explode(
            F.sequence(
                block_of(F.col("from_offset"), block_size),
                block_of(F.col("until_offset") - 1, block_size),
            )
        ),
    )


def read_ranges(log: DataFrame, ranges: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The log records inside any of the half-open ranges, each record once.

    The ranges are merged, clipped to what the log stores and expanded to
    one row per (range, block); the log is equi-joined on (topic,
    partition, block) and filtered to the range. The expanded table is
    broadcast when small, so the log is read where it lies; its size is
    bounded by the ranges plus the stored span in blocks.
    """
    merged = merge_ranges(ranges).select(*TP, "from_offset", "until_offset")
    extents = log.groupBy(*TP).agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    blocks = _blocks_of_ranges(merged, extents, block_size)
    tagged = log.withColumn("_blk", block_of(F.col("offset"), block_size))
    hit = join_small(tagged, blocks, [*TP, "_blk"]).where(
        (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    )
    # Merged ranges are disjoint, so only archive copies can repeat a record.
    return hit.select(*log.columns).distinct()


def _counts_below(pos: DataFrame, points: DataFrame, block_size: int) -> DataFrame:
    """For each point (pid, side, topic, partition, x): stored offsets below x, the largest
    below x and the smallest at or above x, in the same topic partition.

    Block level: per (topic, partition) the block table is unioned with the
    points and range-framed windows give the count and extremes of whole
    blocks before / after the point's block. Row level: the rows of the
    points' own blocks are unioned with the points and ordered per block.
    """
    ids = ["pid", "side"]
    pts = points.withColumn("_blk", block_of(F.col("x"), block_size))
    tagged = pos.withColumn("_blk", block_of(F.col("offset"), block_size))
    blocks = tagged.groupBy(*TP, "_blk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("offset").alias("_mn"), F.max("offset").alias("_mx")
    )
    none = F.lit(None).cast("long")
    marks = pts.select(*ids, *TP, "_blk", none.alias("_n"), none.alias("_mn"), none.alias("_mx"))
    both = blocks.select(none.alias("pid"), F.lit(None).cast("int").alias("side"), *TP, "_blk", "_n", "_mn", "_mx")
    # Both frames run from the partition start, which Spark evaluates
    # incrementally; "after" reads the blocks in descending order for that.
    before = Window.partitionBy(*TP).orderBy("_blk").rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*TP).orderBy(F.col("_blk").desc()).rangeBetween(Window.unboundedPreceding, -1)
    block_level = both.unionByName(marks).select(
        *ids,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_cnt_before"),
        F.max("_mx").over(before).alias("_max_before"),
        F.min("_mn").over(after).alias("_min_after"),
    ).where(F.col("side").isNotNull())

    edge = pts.select(*TP, "_blk").distinct()
    rows = join_small(tagged, edge, [*TP, "_blk"], "left_semi")
    row_marks = rows.select(none.alias("pid"), F.lit(None).cast("int").alias("side"), *TP, "_blk",
                            F.col("offset").alias("_at"), F.lit(1).alias("_kind"), F.col("offset").alias("_off"))
    point_marks = pts.select(*ids, *TP, "_blk", F.col("x").alias("_at"), F.lit(0).alias("_kind"), none.alias("_off"))
    prior = Window.partitionBy(*TP, "_blk").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    later = (
        Window.partitionBy(*TP, "_blk")
        .orderBy(F.col("_at").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_level = row_marks.unionByName(point_marks).select(
        *ids,
        F.coalesce(F.sum("_kind").over(prior), F.lit(0)).alias("_cnt_in"),
        F.max("_off").over(prior).alias("_max_in"),
        F.min("_off").over(later).alias("_min_in"),
    ).where(F.col("side").isNotNull())

    return block_level.join(row_level, ids).select(
        *ids,
        (F.col("_cnt_before") + F.col("_cnt_in")).alias("below"),
        F.coalesce("_max_in", "_max_before").alias("max_below"),
        F.coalesce("_min_in", "_min_after").alias("min_at_or_above"),
    )


def range_coverage(log: DataFrame, requests: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per request: width, records found in [from, until), first and last found offset.

    Counting is done through the two endpoints (stored offsets below until
    minus those below from), so overlapping or very wide requests never
    pair each request with each of its records.
    """
    pos = distinct_positions(log)
    req = requests.select("request_id", *TP, "from_offset", "until_offset")
    live = req.where(F.col("from_offset") < F.col("until_offset"))
    points = live.select(F.col("request_id").alias("pid"), F.lit(0).alias("side"), *TP,
                         F.col("from_offset").alias("x")).unionByName(
        live.select(F.col("request_id").alias("pid"), F.lit(1).alias("side"), *TP, F.col("until_offset").alias("x"))
    )
    c = _counts_below(pos, points, block_size)
    at_from = F.col("side") == 0
    ends = c.groupBy(F.col("pid").alias("request_id")).agg(
        F.max(F.when(at_from, F.col("below"))).alias("_below_from"),
        F.max(F.when(at_from, F.col("min_at_or_above"))).alias("_first"),
        F.max(F.when(~at_from, F.col("below"))).alias("_below_until"),
        F.max(F.when(~at_from, F.col("max_below"))).alias("_last"),
    )
    out = req.join(ends, "request_id", "left")
    found = F.coalesce(F.col("_below_until") - F.col("_below_from"), F.lit(0)).cast("long")
    return out.select(
        "request_id",
        *TP,
        F.greatest(F.col("until_offset") - F.col("from_offset"), F.lit(0)).cast("long").alias("width"),
        found.alias("found"),
        F.when(found > 0, F.col("_first")).alias("first_offset"),
        F.when(found > 0, F.col("_last")).alias("last_offset"),
    )


def validate_requests(log: DataFrame, requests: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per request: the first reason it would re-read nothing, or 'ok'.

    inverted (from > until), empty (from = until), unknown_topic (no record
    has exactly that topic), unknown_partition, outside_log (no stored
    offset in the range), else ok.
    """
    known = log.select(*TP).distinct()
    topics = known.select("topic").distinct().withColumn("_topic_known", F.lit(True))
    parts = known.withColumn("_part_known", F.lit(True))
    cov = range_coverage(log, requests, block_size).select("request_id", "found")
    r = requests.select("request_id", *TP, "from_offset", "until_offset")
    joined = r.join(topics, "topic", "left").join(parts, list(TP), "left").join(cov, "request_id", "left")
    status = (
        F.when(F.col("from_offset") > F.col("until_offset"), "inverted")
        .when(F.col("from_offset") == F.col("until_offset"), "empty")
        .when(F.col("_topic_known").isNull(), "unknown_topic")
        .when(F.col("_part_known").isNull(), "unknown_partition")
        .when(F.col("found") == 0, "outside_log")
        .otherwise("ok")
    )
    return joined.select("request_id", status.alias("status"))


def archive_lag(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per topic partition in the broker snapshots: how far the archive trails the latest snapshot.

    archived_until is the largest archived offset + 1 (null when the
    partition has no archived record); lag_offsets = end_offset of the
    latest snapshot minus archived_until, or minus log_start_offset when
    nothing is archived. Offsets include control records and gaps, so the
    lag counts offsets, not records. The largest offset is a plain
    aggregate, combined before the shuffle.
    """
    latest = first_by_order(
        snapshots,
        list(TP),
        [-F.unix_micros(F.col("snapshot_at"))],
        ["snapshot_at", "log_start_offset", "end_offset"],
    )
    tops = log.groupBy(*TP).agg((F.max("offset") + 1).alias("archived_until"))
    out = latest.join(tops, list(TP), "left")
    return out.select(
        *TP,
        "snapshot_at",
        "end_offset",
        "archived_until",
        (F.col("end_offset") - F.coalesce(F.col("archived_until"), F.col("log_start_offset"))).alias("lag_offsets"),
    )
