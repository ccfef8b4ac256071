"""Jobs over the batch person (order_people) and vehicle (order_vehicles) tables.

Persons are keyed by (order_id, version), vehicles by (order_id,
car_version). Order ids are compared as exact strings and a null key part
matches a null part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import text
from logweave.operators import joins, keyed, records
from logweave.plans.tables import order_people, order_vehicles
from logweave.schemas import PERSON_SCHEMA, check_schema
from logweave.sinks.files import write_text_lines
from logweave.workspace import new_run_dir

PERSON_KEY = ("order_id", "version")
VEHICLE_KEY = ("order_id", "car_version")
ENRICHED_COLUMNS = ("order_id", "version", "name", "age", "has_vehicle", "vehicle_name", "car_version")


def enrich_people(people: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each person row with at most one vehicle of its key (smallest vehicle_name, nulls last)."""
    out = joins.left_join_first_match(
        people, vehicles, PERSON_KEY, VEHICLE_KEY, "vehicle_name", ["vehicle_name", "car_version"]
    )
    return out.select(*ENRICHED_COLUMNS)


def enriched_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored person row with at most one vehicle of its key."""
    return enrich_people(order_people(spark, tables_dir), order_vehicles(spark, tables_dir))


def with_report(enriched: DataFrame) -> DataFrame:
    """Add the report line of each enriched person row."""
    person = text.person_text("name", "age", "version", "order_id")
    vehicle = F.when(
        F.col("has_vehicle"), text.vehicle_text("vehicle_name", "car_version", "order_id")
    )
    return enriched.withColumn("report", text.report_row("order_id", "version", person, vehicle))


def order_vehicle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every person with at most one vehicle, render a report line per row and
    write the lines as text files; returns the rows with their report line."""
    out_dir = new_run_dir(spark, "order_vehicle_report")
    report = with_report(enriched_people(spark, tables_dir))
    rows = spark.read.parquet(_store(report, f"{out_dir}/rows"))
    write_text_lines(rows, "report", f"{out_dir}/report")
    return rows


def _store(df: DataFrame, path: str) -> str:
    df.write.parquet(path)
    return path


def left_join_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person row with every vehicle row of its key (m x n), or with none."""
    out = joins.left_join_composite(
        order_people(spark, tables_dir),
        order_vehicles(spark, tables_dir),
        PERSON_KEY,
        VEHICLE_KEY,
        ["vehicle_name", "car_version"],
    )
    return out.select(*ENRICHED_COLUMNS)


def first_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole vehicle row per key: the smallest vehicle_name, a null name only if all are null."""
    kept = joins.keep_first_per_key(order_vehicles(spark, tables_dir), VEHICLE_KEY, "vehicle_name")
    return kept.select("order_id", "car_version", "vehicle_name")


def latest_person_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, the whole person row with the highest version."""
    people = order_people(spark, tables_dir)
    return keyed.latest_per_group(people, "order_id", "version", ["name", "age"]).select(
        "order_id", "version", "name", "age"
    )


def vehicle_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle keys holding more than one distinct vehicle, with the kept one."""
    return keyed.vehicle_key_conflicts(order_vehicles(spark, tables_dir)).select(
        "order_id", "car_version", "rows", "distinct_names", "kept_name"
    )


def person_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person keys carrying more than one distinct (name, age)."""
    return keyed.person_key_conflicts(order_people(spark, tables_dir)).select("order_id", "version", "rows", "persons")


def composite_key_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle row paired with its (order id, version) key."""
    return records.composite_key_pairs(order_vehicles(spark, tables_dir))


def record_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch person records under the declared person schema (name, age, version, orderId)."""
    people = order_people(spark, tables_dir, every_file=True).select("name", "age", "version", F.col("order_id").alias("orderId"))
    check_schema(people.schema, PERSON_SCHEMA, "person records")
    return people


def smaller_vehicle(a: dict, b: dict) -> dict:
    """Fold keeping the vehicle with the smaller name (a null name loses); associative."""
    if a["vehicle_name"] is None or (b["vehicle_name"] is not None and b["vehicle_name"] < a["vehicle_name"]):
        return b
    return a


def reduce_by_key_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles folded per key with a two-row Python function (here: keep the smaller name)."""
    vehicles = order_vehicles(spark, tables_dir)
    return keyed.reduce_by_key(vehicles, VEHICLE_KEY, smaller_vehicle)
