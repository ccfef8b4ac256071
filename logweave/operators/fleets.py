"""Changes of an order's vehicles from one version of the order to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fleet_changes(people: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicles added or dropped in each version of an order, against the next smaller version it has.

    Every vehicle name is marked in its own version and in the one after it. A name with one mark
    only has changed, so two fleets are never joined and a large fleet is spread by vehicle name.
    Rows without order or version are left out; a version may come from either table.
    """
    fleets = vehicles.select("order_id", F.col("car_version").alias("version"), "vehicle_name")
    known = people.select("order_id", "version").unionByName(fleets.select("order_id", "version"))
    by_version = Window.partitionBy("order_id").orderBy("version")
    versions = known.dropna().distinct().select(
        "order_id", "version", F.lag("version").over(by_version).alias("before"), F.lead("version").over(by_version).alias("after"))
    own = F.when(F.col("before").isNotNull(), F.struct("version", F.col("before").alias("previous_version"), F.lit(1).alias("mark")))
    later = F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("version"), F.col("version").alias("previous_version"), F.lit(-1).alias("mark")))
    marks = fleets.dropna().distinct().join(versions, ["order_id", "version"]).select(
        "order_id", "vehicle_name", F.explode(F.array_compact(F.array(own, later))).alias("m"))
    changed = marks.groupBy("order_id", "m.version", "m.previous_version", "vehicle_name").agg(F.sum("m.mark").alias("mark"))
    return changed.where("mark != 0").select(
        "order_id", "version", "previous_version", "vehicle_name", F.when(F.col("mark") > 0, "added").otherwise("dropped").alias("change"))
