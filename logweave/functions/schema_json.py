"""Reading registered record schemas (Avro JSON) with column expressions.

A schema is a JSON record with an ordered list of fields; a field has a
name, a type and optionally a default. A type given as a list containing
"null" is optional; any other type is required.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_texts(schema_json: Column | str) -> Column:
    """The schema's fields, each as its JSON text, in declared order."""
    c = F.col(schema_json) if isinstance(schema_json, str) else schema_json
    return F.from_json(c, "struct<fields: array<string>>").getField("fields")


def field_name(field: Column) -> Column:
    """The field's name."""
    return F.get_json_object(field, "$.name")


def _type_text(field: Column) -> Column:
    return F.get_json_object(field, "$.type")


def _type_list(field: Column) -> Column:
    return F.from_json(_type_text(field), "array<string>")


def _is_list(field: Column) -> Column:
    return F.startswith(F.ltrim(_type_text(field)), F.lit("["))


def field_type(field: Column) -> Column:
    """Type name, or the listed type names joined by '|' for a union."""
    t = _type_text(field)
    simple = F.when(F.startswith(F.ltrim(t), F.lit("{")), F.get_json_object(t, "$.type")).otherwise(t)
    return F.when(_is_list(field), F.array_join(_type_list(field), "|")).otherwise(simple)


def field_required(field: Column) -> Column:
    """False exactly when the type is a list containing "null"."""
    optional = _is_list(field) & F.array_contains(_type_list(field), "null")
    return ~F.coalesce(optional, F.lit(False))


def field_has_default(field: Column) -> Column:
    """True when the field declares a default, even a null one."""
    return F.array_contains(F.json_object_keys(field), "default")
