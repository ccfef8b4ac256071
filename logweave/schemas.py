"""Declared schemas of the log, the record types and the offset-range table."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A message log in the layout of the Kafka source: one row per record.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Columns that identify one log record.
POSITION = ("topic", "partition", "offset")

# Column-metadata key on `offset` stating that the table holds one row per
# position. Parquet keeps column metadata with the schema, so a table written
# with it (a loaded archive) is read back with it.
UNIQUE_POSITIONS = "logweave.unique_positions"

# Batch person record (the stored column order_id is read as orderId).
PERSON_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("orderId", T.StringType()),
    ]
)

# Stored layout of the batch person table.
ORDER_PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
    ]
)

# Stored layout of the batch vehicle table.
ORDER_VEHICLES_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_name", T.StringType()),
        T.StructField("car_version", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
    ]
)

# Half-open offset range [fromOffset, untilOffset) of one topic partition.
OFFSET_RANGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
    ]
)

REPLAY_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PARTITION_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("log_start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("snapshot_at", T.TimestampType()),
    ]
)

RECORD_SCHEMAS_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)


class SchemaMismatchError(ValueError):
    """Stored data does not have the declared columns and types."""


def read_checked(spark: SparkSession, path: str, declared: T.StructType, what: str, every_file: bool = False) -> DataFrame:
    """Read stored Parquet data, rejecting it unless its columns and types are the declared ones.

    One file's schema is looked at, or with `every_file` that of all: then a single file with another type or
    a further column rejects the whole folder. A column that a file lacks is null there.
    """
    try:
        data = spark.read.option("mergeSchema", str(every_file).lower()).parquet(path)
    except Py4JJavaError as e:
        # Spark has no Python exception for this error.
        if "[CANNOT_MERGE_SCHEMAS]" in str(e):
            raise SchemaMismatchError(f"{what}: its files have different types") from e
        raise
    check_schema(data.schema, declared, what)
    return data.select(*declared.fieldNames())


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatchError unless `actual` has exactly the declared names and types.

    Column order is not compared (a table partitioned by a column lists it
    last), nor nullability (Parquet files mark every column nullable).
    """
    got = sorted((f.name, f.dataType.simpleString()) for f in actual.fields)
    want = sorted((f.name, f.dataType.simpleString()) for f in declared.fields)
    if got != want:
        raise SchemaMismatchError(
            f"{what}: expected columns {want}, found {got}"
        )
