"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.workspace import stored


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join `big` with a side that is usually small but costly to compute.

    The small side is computed once and stored, so the planner knows its size
    in bytes: it broadcasts the side if that is below the session's limit,
    and `big` is then joined where it lies. Otherwise both sides are shuffled.
    """
    return big.join(stored(small, "join_side"), on, how)


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """One whole row per key: the row smallest under `order`.

    Implemented as min(struct(order..., columns...)), which Spark aggregates
    partially before the shuffle, so a key holding a large share of the rows
    costs one row per map task, never a whole group in one task. The order
    should make ties identical rows, or the remaining columns break them.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in keep])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in keep])
