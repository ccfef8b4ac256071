"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logweave.workspace import new_run_dir


def quoted(column: str) -> str:
    """A column's name as Spark reads it whole, whatever characters it has."""
    return "`" + column.replace("`", "``") + "`"


def with_row(row: T.DataType, others: str, before: str = "") -> T.StructType:
    """A schema of `row`, of any type and field names, between other columns given as text."""
    ahead = T.StructType.fromDDL(before).fields if before else []
    return T.StructType([*ahead, T.StructField("row", row), *T.StructType.fromDDL(others).fields])


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _freeing_shuffles(spark: SparkSession):
    """Within, Spark deletes a query's shuffle files as soon as the query ends."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to a fresh shared folder and read it back.

    What follows can use it several times, and a lost executor costs no earlier work. The
    shuffle files behind the result are of no more use, so their disk space is freed at once.
    """
    path = new_run_dir(df.sparkSession, name)
    with _freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
