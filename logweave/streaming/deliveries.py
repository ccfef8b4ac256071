"""Loading overlapping deliveries of a log into one archive, each record once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.schemas import LOG_SCHEMA, POSITION
from logweave.streaming.runner import run_to_end
from logweave.workspace import stored

DELIVERY_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("delivered_on", T.DateType())])
ARCHIVE_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("loaded_on", T.DateType())])

# Most positions that are sent to every executor, to pick out their records without a shuffle.
MOST_BROADCAST = 1_000_000


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The log columns of every archived record and the date of the delivery that brought it."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)


def _missed(earlier: DataFrame, held: DataFrame) -> DataFrame:
    """The rows of `earlier` whose position is not among the held ones."""
    position = list(POSITION)
    missed = stored(earlier.select(*position).join(held.select(*position), position, "left_anti").distinct(), "missed_positions")
    if missed.count() > MOST_BROADCAST:
        return earlier.join(held.select(*position), position, "left_anti")
    return earlier.join(F.broadcast(missed), position, "left_semi")


def _each_once(rows: DataFrame) -> DataFrame:
    """One row per position, with the date of the first delivery that held it as `loaded_on`."""
    def merged(copies: DataFrame) -> DataFrame:
        return copies.groupBy(*LOG_SCHEMA.fieldNames()).agg(F.min("delivered_on").alias("loaded_on"))

    position = list(POSITION)
    copied = stored(rows.groupBy(*position).count().where(F.col("count") > 1).select(*position), "copied_positions")
    if copied.count() > MOST_BROADCAST:
        return merged(rows)
    singles = rows.join(F.broadcast(copied), position, "left_anti").withColumnRenamed("delivered_on", "loaded_on")
    return singles.unionByName(merged(rows.join(F.broadcast(copied), position, "left_semi")))


def append_new(delivered: DataFrame, archive: str) -> None:
    """Append the delivered records whose position the archive does not hold yet.

    Copies of a record are identical, so only archived records of the delivery's time span are
    looked at, and a record later than all of these is new. Copies and missed records are found by
    their positions alone; while they are few, no other payload is shuffled. A run that broke off may
    have stored part of its records already; repeating it adds the rest, and no file is ever changed
    or removed.
    """
    time = F.unix_micros("timestamp")
    first, last = delivered.agg(F.min(time), F.max(time)).first()
    if first is None:
        return
    held = read_archive(delivered.sparkSession, archive).where(
        F.col("timestamp").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    )
    newest = held.agg(F.max(time)).first()[0]
    new = delivered
    if newest is not None:
        later = F.coalesce(F.col("timestamp") > F.timestamp_micros(F.lit(newest)), F.lit(False))
        new = delivered.where(later).unionByName(_missed(delivered.where(~later), held))
    _each_once(new).select(*ARCHIVE_SCHEMA.fieldNames()).write.mode("append").partitionBy("loaded_on").parquet(archive)


def load_deliveries(spark: SparkSession, inbox: str, archive: str, checkpoint: str) -> DataFrame:
    """One run of the load: take in the deliveries that came since the last run, then stop.

    `inbox` holds a folder delivered_on=YYYY-MM-DD for each delivery. All runs share one archive and
    one checkpoint. Returns the archive as it stands.
    """
    # The archive's folder must exist before its first records are looked up.
    spark.createDataFrame([], ARCHIVE_SCHEMA).write.mode("append").partitionBy("loaded_on").parquet(archive)
    stream = spark.readStream.schema(DELIVERY_SCHEMA).parquet(inbox)
    run_to_end(stream.writeStream.foreachBatch(lambda batch, _id: append_new(batch, archive))
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return read_archive(spark, archive)
