"""Jobs writing records under registered schemas, and reports on the schema registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import conform, records
from logweave.plans.orders import enriched_people
from logweave.plans.stream_joins import salted_person_salary_join
from logweave.plans.tables import log_batch, log_stream, record_schemas
from logweave.sinks.files import write_conformed
from logweave.streaming.runner import SinkPaths
from logweave.workspace import new_run_dir


def person_salary_avro_archive(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the flagship join into Avro files under person_out version 1, checkpointed.

    With the `run_dir` of an earlier run the job goes on from its checkpoint and appends the pairs
    of the files that have been added since; otherwise it starts anew.
    """
    schema_json = conform.registered_schema(record_schemas(spark, tables_dir), "person_out", 1)
    paths = SinkPaths.under(run_dir or new_run_dir(spark, "person_salary_avro_archive"))
    joined = salted_person_salary_join(spark, tables_dir, log_stream(spark, tables_dir), paths)
    return write_conformed(spark, joined, schema_json, paths, fmt="avro")


def person_salary_parquet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flagship join as Parquet conformed to person_salary_out version 1
    (a streaming file sink, since the join is a stream)."""
    schema_json = conform.registered_schema(record_schemas(spark, tables_dir), "person_salary_out", 1)
    joined = salted_person_salary_join(spark, tables_dir, log_stream(spark, tables_dir))
    paths = SinkPaths.under(new_run_dir(spark, "person_salary_parquet_table"))
    return write_conformed(spark, joined, schema_json, paths, fmt="parquet")


def schema_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join result conformed to person_out version 2 (age optional)."""
    schema_json = conform.registered_schema(record_schemas(spark, tables_dir), "person_out", 2)
    return conform.conform_to_schema(salted_person_salary_join(spark, tables_dir, log_batch(spark, tables_dir)), schema_json)


def order_vehicle_avro_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person-vehicle enrichment written as Avro under order_vehicle_out version 1."""
    schema_json = conform.registered_schema(record_schemas(spark, tables_dir), "order_vehicle_out", 1)
    rows = enriched_people(spark, tables_dir)
    paths = SinkPaths.under(new_run_dir(spark, "order_vehicle_avro_export"))
    return write_conformed(spark, rows, schema_json, paths, fmt="avro")


def person_record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records checked against person_out version 1: one row per null in a required field."""
    schema_json = conform.registered_schema(record_schemas(spark, tables_dir), "person_out", 1)
    persons = records.person_records(log_batch(spark, tables_dir))
    return conform.null_required_fields(persons, schema_json, ["partition", "offset"])


def latest_schema_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, the latest registered version with its id and field counts."""
    return conform.latest_versions(record_schemas(spark, tables_dir))


def schema_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered schema flattened to one row per field."""
    return conform.field_catalog(record_schemas(spark, tables_dir))
