"""Registered record schemas: catalogs, latest versions, conformance and validation.

Conforming matches each schema field to the input column whose name is the
same ignoring case and underscores (namePerson -> nameperson, versionNumber
-> version_number), casts it to the field type and orders columns as the
fields; other columns are dropped. A field with no matching column, or with
more than one, fails at once, naming the field. A null reaching a required
field fails the job when the row is computed, naming the field.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.schema_json import (
    field_has_default,
    field_name,
    field_required,
    field_texts,
    field_type,
)
from logweave.operators.common import first_by_order

# Spark types of the Avro primitive types.
AVRO_PRIMITIVES = {
    "string": "string",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "bytes": "binary",
}


class SchemaConformError(ValueError):
    """Input columns cannot be matched to a schema's fields."""


def registered_schema(schemas: DataFrame, subject: str, version: int) -> str:
    """The schema JSON registered for (subject, version); one row of a small registry table."""
    row = schemas.where((F.col("subject") == subject) & (F.col("version") == version)).select("schema_json").first()
    if row is None:
        raise LookupError(f"no schema registered for {subject} version {version}")
    return row["schema_json"]


def _normal(name: str) -> str:
    return name.lower().replace("_", "")


def schema_fields(schema_json: str) -> list[tuple[str, str, bool]]:
    """(name, spark type, required) of each field, in declared order."""
    out = []
    for f in json.loads(schema_json)["fields"]:
        t = f["type"]
        required = not (isinstance(t, list) and "null" in t)
        if isinstance(t, list):
            named = [x for x in t if x != "null"]
            if len(named) != 1:
                raise SchemaConformError(f"field '{f['name']}': unsupported union {t}")
            t = named[0]
        if isinstance(t, dict):
            raise SchemaConformError(f"field '{f['name']}': nested type {t.get('type')} is not supported")
        if t not in AVRO_PRIMITIVES:
            raise SchemaConformError(f"field '{f['name']}': unknown type {t}")
        out.append((f["name"], AVRO_PRIMITIVES[t], required))
    return out


def match_columns(columns: list[str], schema_json: str) -> list[tuple[str, str, str, bool]]:
    """(field, column, spark type, required) per field; fails naming a missing or ambiguous field."""
    matched = []
    for name, spark_type, required in schema_fields(schema_json):
        hits = [c for c in columns if _normal(c) == _normal(name)]
        if not hits:
            raise SchemaConformError(f"field '{name}': no input column matches it")
        if len(hits) > 1:
            raise SchemaConformError(f"field '{name}': input columns {hits} all match it")
        matched.append((name, hits[0], spark_type, required))
    return matched


def conform_to_schema(df: DataFrame, schema_json: str) -> DataFrame:
    """Select, rename, order and cast `df`'s columns to the schema's fields (batch or stream)."""
    cols = []
    for name, column, spark_type, required in match_columns(df.columns, schema_json):
        value = F.col(column).cast(spark_type)
        if required:
            value = F.when(
                value.isNull(), F.raise_error(F.lit(f"required field '{name}' holds a null"))
            ).otherwise(value)
        cols.append(value.alias(name))
    return df.select(*cols)


def null_required_fields(df: DataFrame, schema_json: str, id_cols: list[str]) -> DataFrame:
    """One row per input row and required field holding a null: the id columns and `field`."""
    checks = [
        F.when(F.col(column).isNull(), F.lit(name))
        for name, column, _, required in match_columns([c for c in df.columns if c not in id_cols], schema_json)
        if required
    ]
    if not checks:
        return df.select(*id_cols, F.lit(None).cast("string").alias("field")).where(F.lit(False))
    return df.select(*id_cols, F.explode(F.array(*checks)).alias("field")).where(F.col("field").isNotNull())


def field_catalog(schemas: DataFrame) -> DataFrame:
    """One row per registered schema and field: position (from 1), name, type, required, default."""
    fields = schemas.select("schema_id", "subject", "version", F.posexplode(field_texts("schema_json")).alias("_pos", "_f"))
    f = F.col("_f")
    return fields.select(
        "schema_id",
        "subject",
        "version",
        (F.col("_pos") + 1).cast("int").alias("position"),
        field_name(f).alias("field_name"),
        field_type(f).alias("field_type"),
        field_required(f).alias("required"),
        field_has_default(f).alias("has_default"),
    )


def latest_versions(schemas: DataFrame) -> DataFrame:
    """Per subject, the latest version with its schema id and field counts."""
    latest = first_by_order(
        schemas, ["subject"], [-F.col("version").cast("long")], ["version", "schema_id", "schema_json"]
    )
    fields = field_texts("schema_json")
    return latest.select(
        "subject",
        "version",
        "schema_id",
        F.size(fields).cast("int").alias("fields"),
        F.size(F.filter(fields, lambda x: field_required(x))).cast("int").alias("required_fields"),
    )
