"""Message logs: archived Parquet logs and live Kafka topics.

A log has the layout of the Kafka source (`LOG_SCHEMA`). A record is
identified by (topic, partition, offset); an archive filled by an
at-least-once copier may hold the same record more than once, so readers
that count or join records first keep one row per position.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.schemas import LOG_SCHEMA, POSITION, UNIQUE_POSITIONS, read_checked
from logweave.workspace import stored


def read_log(spark: SparkSession, path: str, every_file: bool = False) -> DataFrame:
    """Batch-read an archived log, rejecting files whose columns or types differ from the log schema.

    `path` may be a file, a folder of files, or a folder partitioned by topic
    (topic=<name>/...), in which case a topic filter reads only that topic's folder.
    With `every_file` the schema of each file is checked, not that of one.
    """
    return read_checked(spark, path, LOG_SCHEMA, f"log at {path}", every_file)


def stream_archived_log(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an archived log folder as an unbounded table, from its first file on.

    Files already in the folder are read first and files added later are
    picked up by later micro-batches. `file_glob` selects files by name
    (for a folder that holds other tables too). Files that disappear between
    listing and reading are skipped rather than failing the stream, the
    file-archive counterpart of tolerating offsets that no longer exist.
    """
    reader = (
        spark.readStream.schema(LOG_SCHEMA)
        .option("latestFirst", "false")
        .option("ignoreMissingFiles", "true")
    )
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_stream_options(
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for `readStream.format("kafka")` subscribing to `topics` from the earliest offset.

    failOnDataLoss=false lets the stream continue when retention or
    compaction removed offsets it was about to read. No consumer group
    commits offsets: progress lives in the query checkpoint only.
    `max_offsets_per_trigger` bounds each micro-batch when a large backlog
    is drained.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def stream_kafka_log(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **kw) -> DataFrame:
    """Subscribe to Kafka topics as an unbounded table in the log schema.

    Needs Spark's Kafka connector (the spark-sql-kafka package matching the
    Spark version) on the classpath.
    """
    opts = kafka_stream_options(bootstrap_servers, topics, **kw)
    try:
        stream = spark.readStream.format("kafka").options(**opts).load()
    except Exception as e:
        if "kafka" in str(e).lower() and "data source" in str(e).lower():
            raise RuntimeError(
                "Spark's Kafka connector is not on the classpath; add the spark-sql-kafka package "
                "for this Spark version (for example with --packages)"
            ) from e
        raise
    return stream.select(*LOG_SCHEMA.fieldNames())


def kafka_range_options(bootstrap_servers: str, ranges: Sequence[tuple[str, int, int, int]]) -> dict[str, str]:
    """Options for a batch `read.format("kafka")` of half-open ranges (topic, partition, from, until).

    Kafka reads ranges through per-partition start and end offsets, so the
    ranges must first be merged to one disjoint range per partition (see
    `operators.offsets.merge_ranges`); this builds the assign/start/end JSON.
    """
    per_part: dict[tuple[str, int], tuple[int, int]] = {}
    for topic, part, lo, hi in ranges:
        if (topic, part) in per_part:
            raise ValueError(f"more than one range for {topic}/{part}; merge them first")
        per_part[(topic, part)] = (lo, hi)
    assign: dict[str, list[int]] = {}
    start: dict[str, dict[str, int]] = {}
    end: dict[str, dict[str, int]] = {}
    for (topic, part), (lo, hi) in sorted(per_part.items()):
        assign.setdefault(topic, []).append(part)
        start.setdefault(topic, {})[str(part)] = lo
        end.setdefault(topic, {})[str(part)] = hi
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "assign": json.dumps(assign),
        "startingOffsets": json.dumps(start),
        "endingOffsets": json.dumps(end),
    }


def mark_unique(log: DataFrame) -> DataFrame:
    """State, in the `offset` column's metadata, that `log` holds one row per position.

    Only mark a table known to be free of copies (the output of
    `drop_copies`). A union of marked tables may hold copies again, so do
    not mark, or keep marks through, unions of overlapping logs.
    """
    meta = {**log.schema["offset"].metadata, UNIQUE_POSITIONS: True}
    return log.withColumn("offset", F.col("offset").alias("offset", metadata=meta))


def is_marked_unique(df: DataFrame) -> bool:
    """True when `df` is a batch whose `offset` column carries the one-row-per-position mark."""
    if df.isStreaming or "offset" not in df.columns:
        return False
    return bool(df.schema["offset"].metadata.get(UNIQUE_POSITIONS, False))


def unique_records(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per log position, projected to `columns` (position columns are added).

    Rows sharing a position are identical copies, so on a batch a plain
    `distinct()` over the projected columns keeps exactly one row per
    position; it plans a hash aggregate, which is cheaper than the sort-based
    one `dropDuplicates` needs for a binary payload. Projecting first keeps
    the de-duplicating shuffle narrow. On a stream, `dropDuplicates` on the
    position keeps only position keys in the state store, not payloads.
    """
    cols = list(columns) if columns else list(LOG_SCHEMA.fieldNames())
    for c in POSITION:
        if c not in cols:
            cols.append(c)
    projected = log.select(*cols)
    if is_marked_unique(log):
        return projected
    if log.isStreaming:
        return projected.dropDuplicates(list(POSITION))
    return projected.distinct()


def drop_copies(log: DataFrame) -> DataFrame:
    """One row per log position, shuffling only the copied records when they are few.

    `unique_records` shuffles every row, payload included. Here the
    positions held by more than one row are found first, with a narrow
    aggregate that combines map-side, and stored in a fresh folder under the
    shared work root, so the planner knows the set's size. While it can be
    broadcast, rows at other positions are kept where they lie, and only rows
    at copied positions go through a de-duplicating shuffle.
    """
    if log.isStreaming or is_marked_unique(log):
        return unique_records(log)
    copied = stored(log.groupBy(*POSITION).count().where(F.col("count") > 1).select(*POSITION), "copied_positions")
    singles = log.join(copied, list(POSITION), "left_anti").select(*log.columns)
    repeated = log.join(copied, list(POSITION), "left_semi").select(*log.columns).distinct()
    return singles.unionByName(repeated)


def distinct_positions(log: DataFrame) -> DataFrame:
    """The distinct (topic, partition, offset) triples of a log."""
    positions = log.select(*POSITION)
    return positions if is_marked_unique(log) else positions.distinct()


def assign_offsets(
    records: DataFrame,
    group_cols: Sequence[str] = ("topic", "partition"),
    order_cols: Sequence[str] = (),
    out_col: str = "offset",
) -> DataFrame:
    """Number records 0, 1, 2, ... within each group, in `order_cols` order, as a log append does.

    A row_number window per topic partition would sort each partition's
    records in a single task, and a log has few partitions and uneven
    ones. Instead the records are range-partitioned over all tasks by
    (group, order) and sorted; each task numbers its rows, and a small table
    of per-task, per-group counts turns those numbers into offsets with a
    prefix sum. That table has at most (tasks + groups) rows, because
    range partitioning keeps each group's rows contiguous.
    The order must be total (ties only between identical rows).
    """
    keys = [*group_cols, *order_cols]
    # The counts and the rows must come from one division into tasks, so it is stored first.
    tagged = stored(
        records.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "assign_offsets",
    )
    per_task = tagged.groupBy("_task", *group_cols).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select(
        "_task",
        *group_cols,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    s = starts.alias("s")
    t = tagged.alias("t")
    cond = F.col("t._task") == F.col("s._task")
    for g in group_cols:
        cond = cond & F.col(f"t.{g}").eqNullSafe(F.col(f"s.{g}"))
    # Broadcast: at most (tasks + groups) rows, see above.
    joined = t.join(F.broadcast(s), cond)
    numbered = joined.select(
        *[F.col(f"t.{c}") for c in records.columns if c != out_col],
        (F.col("t._row") - F.col("s._first") + F.col("s._before")).alias(out_col),
    )
    return numbered
