"""Keyed batch records: latest row per group, key conflicts and user folds.

Keys compare exactly: order ids are strings (' 42', '42' and '042' are
three keys) and null is a key value like any other, as tuple keys behave.
Groupings here aggregate partially before the shuffle, so a key holding a
large share of the rows (a fleet order) does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.common import first_by_order


def latest_per_group(df: DataFrame, group: str, version: str, tie_cols: Sequence[str]) -> DataFrame:
    """Per group, the whole row with the largest `version` (null lowest), ties by `tie_cols`
    ascending with nulls last. Identical rows count once."""
    order = [F.col(version).isNull(), -F.col(version).cast("long")]
    for c in tie_cols:
        order += [F.col(c).isNull(), F.col(c)]
    keep = [c for c in df.columns if c != group]
    return first_by_order(df, [group], order, keep).select(*df.columns)


def vehicle_key_conflicts(vehicles: DataFrame, keys=("order_id", "car_version"), name="vehicle_name") -> DataFrame:
    """Keys holding two or more distinct names (null counts as a name), with the row
    count, the distinct name count and the name keep-first selection retains."""
    per_name = vehicles.groupBy(*keys, name).agg(F.count(F.lit(1)).alias("_rows"))
    return per_name.groupBy(*keys).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_names"),
        F.min(name).alias("kept_name"),
    ).where(F.col("distinct_names") >= 2)


def person_key_conflicts(people: DataFrame, keys=("order_id", "version"), person=("name", "age")) -> DataFrame:
    """Keys carrying two or more distinct persons (nulls compare as values), with row and person counts."""
    per_person = people.groupBy(*keys, *person).agg(F.count(F.lit(1)).alias("_rows"))
    return per_person.groupBy(*keys).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("persons"),
    ).where(F.col("persons") >= 2)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    fold: Callable[[dict, dict], dict],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Fold all rows of each key into one with a user's two-row function.

    `fold(a, b)` takes two rows as dicts of Python values and returns one; it
    must be associative, as rows are folded in no fixed order. The fold runs
    twice over rows sorted by key: first inside each input partition (the
    map-side combine), then after hash-partitioning the partial rows by key.
    A key therefore brings at most one row per input partition to the second
    pass, and a task holds one open row and one batch, however many keys it has.
    """
    schema = schema or df.schema
    key_list = list(keys)

    def key_of(row: dict) -> tuple:
        return tuple("NaN" if row[k] != row[k] else row[k] for k in key_list)

    def fold_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout, key, held = None, None, None
        for batch in batches:
            layout, done = batch.schema, []
            for row in batch.to_pylist():
                k = key_of(row)
                if held is not None and k == key:
                    held = fold(held, row)
                    continue
                if held is not None:
                    done.append(held)
                key, held = k, row
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=layout)
        if held is not None:
            yield pa.RecordBatch.from_pylist([held], schema=layout)

    rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    combined = rows.sortWithinPartitions(*key_list).mapInArrow(fold_runs, schema)
    return combined.repartition(*key_list).sortWithinPartitions(*key_list).mapInArrow(fold_runs, schema)
