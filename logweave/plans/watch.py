"""Jobs that watch the log stream: payloads without a person, missing offsets, delivery of rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import text
from logweave.functions.decode import utf8_text
from logweave.operators.records import PERSON_TOPIC, SALARY_TOPIC
from logweave.plans.tables import log_batch, log_stream
from logweave.schemas import LOG_SCHEMA, POSITION
from logweave.sinks.delivery import FolderReceiver, deliver_rows
from logweave.sources.log import unique_records
from logweave.streaming.gap_watch import open_gaps, watch_gaps
from logweave.streaming.runner import SinkPaths, drain_to_files, run_to_end
from logweave.workspace import new_run_dir


def payloads_without_match(log: DataFrame, topic: str, others: str, within: str, max_lateness: str) -> DataFrame:
    """Records of `topic` whose payload no record of topic `others` repeats `within` that time before or after.

    On a stream each is reported once, when no match can arrive any more: `within` plus `max_lateness`
    of log time later. Payloads compare as bytes; a null payload has no match.
    """
    timed = log.select(*POSITION, "value", "timestamp").withWatermark("timestamp", max_lateness)
    own = timed.where(F.col("topic") == topic).dropDuplicatesWithinWatermark(list(POSITION)).alias("own")
    other = timed.where(F.col("topic") == others).select("value", "timestamp").alias("other")
    span = F.expr(f"INTERVAL {within}")
    near = F.col("other.timestamp").between(F.col("own.timestamp") - span, F.col("own.timestamp") + span)
    joined = own.join(other, (F.col("own.value") == F.col("other.value")) & near, "left_outer")
    return joined.where(F.col("other.timestamp").isNull()).select("own.*")


def write_closing_records(spark: SparkSession, folder: str, topics: tuple[str, ...], at: dt.datetime) -> None:
    """Records without payload, at a partition of their own, that move the log time of `topics` to `at`."""
    rows = [(None, None, t, -1, 0, at, 0) for t in topics]
    spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(folder)


def payroll_without_person(spark: SparkSession, tables_dir: str, within_hours: int = 24) -> DataFrame:
    """Payroll payloads that no people record matches within a day.

    The archive is read as a stream to its end. Its files can come in any order, so a record may lag
    by the log's whole time span. What is still undecided then is settled by closing records, which
    are added afterwards and let the same query, restarted, pass the end of the log.
    """
    run_dir = new_run_dir(spark, "payroll_without_person")
    closing, paths = f"{run_dir}/closing", SinkPaths.under(run_dir)
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(closing)
    ends = log_batch(spark, tables_dir).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
    span = ends["last"] - ends["first"] if ends["last"] else dt.timedelta()
    lateness = span + dt.timedelta(seconds=1)

    def run() -> DataFrame:
        log = log_stream(spark, tables_dir).unionByName(spark.readStream.schema(LOG_SCHEMA).parquet(closing))
        lonely = payloads_without_match(log, SALARY_TOPIC, PERSON_TOPIC, f"{within_hours} hours", f"{int(lateness.total_seconds()) + 1} seconds")
        rows = lonely.where("partition >= 0").select("partition", "offset", F.col("value").cast("string").alias("value"), "timestamp")
        return drain_to_files(spark, rows, paths)

    found = run()
    if ends["last"]:
        after = ends["last"] + lateness + 2 * dt.timedelta(hours=within_hours) + dt.timedelta(days=1)
        write_closing_records(spark, closing, (SALARY_TOPIC, PERSON_TOPIC), after)
        found = run()
    return found


def live_gap_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gaps in the offsets of each topic partition, found while the log streams past."""
    folder = new_run_dir(spark, "live_gap_watch")
    run_to_end(watch_gaps(log_stream(spark, tables_dir), folder))
    return open_gaps(spark, folder)


def row_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record as a text line, handed to a receiver that keeps them in a shared folder."""
    run_dir = new_run_dir(spark, "row_delivery")
    received = f"{run_dir}/received"
    rows = unique_records(log_stream(spark, tables_dir), [*POSITION, "value"])
    lines = rows.select(*POSITION, text.message_line("topic", utf8_text("value")).alias("line"))
    run_to_end(deliver_rows(lines, lambda: FolderReceiver(received), f"{run_dir}/checkpoint"))
    return spark.read.schema("topic string, partition int, offset long, line string").json(received)
