"""Locating and reading the stored tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.schemas import (
    LOG_SCHEMA,
    ORDER_PEOPLE_SCHEMA,
    ORDER_VEHICLES_SCHEMA,
    PARTITION_OFFSETS_SCHEMA,
    RECORD_SCHEMAS_SCHEMA,
    REPLAY_REQUEST_SCHEMA,
    read_checked,
)
from logweave.sources.log import read_log, stream_archived_log

LOG_TABLE = "log_records"

# Files read per micro-batch when a job drains an archive as a stream. Each
# batch commits on its own, so a failure repeats at most one batch, and
# state grows batch by batch instead of in one step.
FILES_PER_BATCH = 1000


def table_path(tables_dir: str, name: str) -> str:
    """Where a stored table lies in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, declared=None, every_file: bool = False) -> DataFrame:
    """Read a stored table; with `declared`, reject it unless names and types match."""
    path = table_path(tables_dir, name)
    if declared is None:
        return spark.read.parquet(path)
    return read_checked(spark, path, declared, f"table {name}", every_file)


def log_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived log as a batch, under the declared log schema."""
    return read_log(spark, table_path(tables_dir, LOG_TABLE))


def log_stream(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The archived log, a file or a folder of files, as a stream,
    at most FILES_PER_BATCH files per micro-batch unless `max_files_per_trigger` is given."""
    kw.setdefault("max_files_per_trigger", FILES_PER_BATCH)
    path = table_path(tables_dir, LOG_TABLE)
    files = spark.read.schema(LOG_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{LOG_TABLE}.parquet"):
        # A file stream takes a single file only as a pattern.
        path = f"{tables_dir}/{LOG_TABLE}.parque[t]"
    return stream_archived_log(spark, path, **kw)


def order_people(spark: SparkSession, tables_dir: str, every_file: bool = False) -> DataFrame:
    """Batch person records under their declared stored schema."""
    return read_table(spark, tables_dir, "order_people", ORDER_PEOPLE_SCHEMA, every_file)


def order_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch vehicle records under their declared stored schema."""
    return read_table(spark, tables_dir, "order_vehicles", ORDER_VEHICLES_SCHEMA)


def replay_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to re-read offset ranges, under their declared schema."""
    return read_table(spark, tables_dir, "replay_requests", REPLAY_REQUEST_SCHEMA)


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker offset snapshots, under their declared schema."""
    return read_table(spark, tables_dir, "partition_offsets", PARTITION_OFFSETS_SCHEMA)


def record_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry of output record schemas, under its declared schema."""
    return read_table(spark, tables_dir, "record_schemas", RECORD_SCHEMAS_SCHEMA)
