"""Jobs joining the person (people) and salary (payroll) topics of the log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import joins, records
from logweave.plans.tables import log_batch, log_stream
from logweave.sources.log import stream_archived_log
from logweave.sinks.console import print_rows
from logweave.streaming.batches import start_per_batch, write_batch
from logweave.streaming.runner import SinkPaths, drain_to_files, run_to_end
from logweave.workspace import kept_settings, new_run_dir


# Tasks (and state partitions) each hot name of the flagship join is spread over.
HOT_NAME_BUCKETS = 16


def person_salary_join_of(log: DataFrame, **salting) -> DataFrame:
    """The person-salary join of a log (batch or stream); archive copies are dropped
    on the way into the join, in the join's own shuffle."""
    return joins.join_salaries_to_persons(
        records.salary_records(log, unique=False), records.person_records(log, unique=False), drop_copies=True, **salting
    )


def join_names(log: DataFrame) -> DataFrame:
    """The payloads of both name topics as names, one row per stored row (copies included)."""
    return log.where(F.col("topic").isin(records.PERSON_TOPIC, records.SALARY_TOPIC)).select(F.col("value").cast("string").alias("name"))


def kept_salting(spark: SparkSession, paths: SinkPaths, find_hot_names: Callable[[], list[str]]) -> dict:
    """The hot names and buckets of a checkpointed join.

    Rows in the join's state keep the salt they came with, so a restart must salt the same names
    even when others have become hot since. They are stored beside the checkpoint at the first start.
    """
    return kept_settings(spark, f"{paths.checkpoint}_salting",
                         lambda: {"hot_names": find_hot_names(), "salt_buckets": HOT_NAME_BUCKETS})


def salted_person_salary_join(spark: SparkSession, tables_dir: str, log: DataFrame, paths: SinkPaths | None = None) -> DataFrame:
    """The person-salary join of `log` (batch or stream) with the archive's hot names salted.

    Names holding at least 1% of the records of both topics are found by a batch
    pre-pass over the archived log and spread over HOT_NAME_BUCKETS tasks of
    the join, and of its state when `log` is a stream. A job that restarts gives the `paths` of its
    output, where the names are kept.
    """

    def find() -> list[str]:
        return joins.find_hot_names(join_names(log_batch(spark, tables_dir)), "name")

    if paths is not None:
        return person_salary_join_of(log, **kept_salting(spark, paths, find))
    return person_salary_join_of(log, hot_names=find(), salt_buckets=HOT_NAME_BUCKETS)


def person_salary_stream_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: stream the people and payroll topics from the start, map payloads to
    person and salary records and inner-join them by name until the log is drained.

    Rows are appended to Parquet under a checkpoint; the returned DataFrame
    reads that output back. Hot names are salted (see `salted_person_salary_join`).
    """
    joined = salted_person_salary_join(spark, tables_dir, log_stream(spark, tables_dir))
    return drain_to_files(spark, joined, SinkPaths.under(new_run_dir(spark, "person_salary_stream_join")))


def person_salary_batch_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same join over the archived log as one batch."""
    return person_salary_join_of(log_batch(spark, tables_dir))


def run_person_salary_stream(
    spark: SparkSession,
    log_folder: str,
    paths: SinkPaths,
    file_glob: str | None = None,
    hot_names=(),
) -> DataFrame:
    """One run of the flagship join over a log folder into `paths`; returns the output so far.

    Run it again with the same paths after files were added: the checkpoint
    makes it read only the new files and append only the new pairs. The hot names of the first run
    stay in force.
    """
    log = stream_archived_log(spark, log_folder, file_glob=file_glob)
    joined = person_salary_join_of(log, **kept_salting(spark, paths, lambda: list(hot_names)))
    return drain_to_files(spark, joined, paths)


def sql_stream_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship join written as SQL over the streaming views `salary` and `persons`."""
    log = log_stream(spark, tables_dir)
    hot = joins.find_hot_names(join_names(log_batch(spark, tables_dir)), "name")
    joined = joins.sql_join_salaries_to_persons(
        spark, records.salary_records(log), records.person_records(log), hot, HOT_NAME_BUCKETS
    )
    return drain_to_files(spark, joined, SinkPaths.under(new_run_dir(spark, "sql_stream_join")))


def raw_payload_person_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payroll payload strings joined to typed person records on value = namePerson."""
    log = log_batch(spark, tables_dir)
    return joins.join_raw_payloads_to_persons(
        spark, records.raw_payloads(log, unique=False), records.person_records(log, unique=False), drop_copies=True,
        hot_names=joins.find_hot_names(join_names(log), "name"), salt_buckets=HOT_NAME_BUCKETS,
    )


def join_where_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons joined to raw payroll payloads with no condition, then filtered by 'namePerson == value'."""
    log = log_batch(spark, tables_dir)
    return joins.join_then_filter(
        records.person_records(log, unique=False), records.raw_payloads(log, unique=False), drop_copies=True,
        hot_names=joins.find_hot_names(join_names(log), "name"), salt_buckets=HOT_NAME_BUCKETS,
    )


def time_bounded_stream_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship join restricted to records within one hour of each other, on streams
    with watermarks so that join state can be dropped."""
    log = log_stream(spark, tables_dir)
    salaries = records.timed_salary_records(log)
    persons = records.timed_person_records(log)
    archive = log_batch(spark, tables_dir)
    hot = joins.find_hot_names(join_names(archive), "name")
    # The files of an archive can come in any order, so a record can lag by the whole time span.
    span = archive.agg((F.max("timestamp").cast("long") - F.min("timestamp").cast("long")).alias("seconds")).first()
    joined = joins.time_bounded_join(salaries, persons, bound="1 hour", max_lateness=f"{(span.seconds or 0) + 1} seconds",
                                     hot_names=hot, salt_buckets=HOT_NAME_BUCKETS)
    return drain_to_files(spark, joined, SinkPaths.under(new_run_dir(spark, "time_bounded_stream_join")))


def join_fanout_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name on both topics: records per side and the join rows it produces."""
    log = log_batch(spark, tables_dir)
    return joins.join_fanout_by_name(records.person_records(log), records.salary_records(log))


def top_salary_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per joined name, the join row with the largest amount."""
    log = log_batch(spark, tables_dir)
    return joins.top_salary_per_name(records.salary_records(log), records.person_records(log))


def console_batch_echo(spark: SparkSession, tables_dir: str, num_rows: int = 20) -> DataFrame:
    """Stream the flagship join to the console: each micro-batch's number of new rows and the
    first `num_rows` of them.

    Returns one row per micro-batch with its batch id and number of new rows.
    """
    joined = salted_person_salary_join(spark, tables_dir, log_stream(spark, tables_dir))
    return echo_batches(joined, new_run_dir(spark, "console_batch_echo"), num_rows)


def echo_batches(stream: DataFrame, run_dir: str, num_rows: int = 20) -> DataFrame:
    """Print and store every micro-batch of a stream; returns the row count of each."""
    spark = stream.sparkSession
    counts = f"{run_dir}/counts"

    def echo(batch: DataFrame, batch_id: int) -> None:
        n = batch.count()
        print_rows(batch.limit(num_rows), f"-- batch {batch_id}: {n} new rows")
        write_batch(spark.createDataFrame([(n,)], "output_rows long"), batch_id, counts)

    run_to_end(start_per_batch(stream, SinkPaths.under(run_dir, "rows"), lambda batch, _id: batch, after=echo))
    return spark.read.schema("output_rows long, batch_id long").parquet(counts).select("batch_id", "output_rows")
