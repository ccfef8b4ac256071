"""Conforming rows to registered schemas, and the schema registry reports."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from logweave.operators.conform import SchemaConformError, conform_to_schema, null_required_fields
from logweave.plans import exports
from logweave.sinks.files import write_conformed
from logweave.streaming.runner import SinkPaths
from tests.conftest import data_dir

PERSON_OUT = json.dumps({"type": "record", "name": "p", "fields": [
    {"name": "id", "type": "string"}, {"name": "age", "type": "int"},
    {"name": "nameperson", "type": "string"}, {"name": "version_number", "type": "int"}]})

# Join rows below (names, ages, amounts) are made up for the tests.
JOINED = "amount int, name string, age int, id string, namePerson string, versionNumber int"


def test_join_row_is_renamed_and_extras_dropped(spark):
    df = spark.createDataFrame([(5, "Ann", 30, "id", "Ann", 7)], JOINED)
    out = conform_to_schema(df, PERSON_OUT)
    assert out.columns == ["id", "age", "nameperson", "version_number"]
    assert tuple(out.first()) == ("id", 30, "Ann", 7)


def test_missing_and_ambiguous_fields_fail_naming_the_field(spark):
    df = spark.createDataFrame([(5, "Ann", 30, "id", "Ann", 7)], JOINED)
    with pytest.raises(SchemaConformError, match="version_number"):
        conform_to_schema(df.drop("versionNumber"), PERSON_OUT)
    with pytest.raises(SchemaConformError, match="nameperson"):
        conform_to_schema(df.withColumn("name_person", df.namePerson), PERSON_OUT)


def test_null_in_required_field_fails_naming_it(spark):
    df = spark.createDataFrame([(5, "Ann", None, "id", "Ann", 7)], JOINED)
    with pytest.raises((Py4JJavaError, PySparkException), match="age"):
        conform_to_schema(df, PERSON_OUT).collect()
    bad = null_required_fields(df, PERSON_OUT, ["amount"])
    assert [r.field for r in bad.collect()] == ["age"]


def test_avro_round_trip_under_the_schema(spark, run_dir):
    df = spark.createDataFrame([(5, "Ann", 30, "id", "Ann", 7), (6, "Bo", 31, "id", "Bo", 8)], JOINED)
    back = write_conformed(spark, df, PERSON_OUT, SinkPaths.under(run_dir), fmt="avro")
    assert sorted(back.collect()) == sorted(conform_to_schema(df, PERSON_OUT).collect())


def test_optional_field_accepts_null(spark):
    optional = json.loads(PERSON_OUT)
    optional["fields"][1]["type"] = ["null", "int"]
    df = spark.createDataFrame([(5, "Ann", None, "id", "Ann", 7)], JOINED)
    assert conform_to_schema(df, json.dumps(optional)).first().age is None


def test_registry_reports(spark):
    tables = data_dir("sf0.01")
    latest = {r.subject: r for r in exports.latest_schema_versions(spark, tables).collect()}
    assert latest["person_out"].version == 2 and latest["person_out"].required_fields == 3
    cat = exports.schema_field_catalog(spark, tables).where("subject = 'person_out' AND version = 2").orderBy("position").collect()
    assert [(r.field_name, r.field_type, r.required, r.has_default) for r in cat][1] == ("age", "null|int", False, True)
