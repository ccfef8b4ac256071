"""Turning log messages into typed records.

The payload of a name topic is the whole name: no parsing, trimming or
case folding, and bytes that are not valid UTF-8 stay as they are (the
cast keeps them), so names compare as their raw bytes. Each record keeps
its partition and offset, which identify it in join results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.decode import as_text, utf8_text
from logweave.functions.draws import DEFAULT_SEED, bounded_random_int
from logweave.sources.log import unique_records

PERSON_TOPIC = "people"
SALARY_TOPIC = "payroll"

# Ranges of the drawn fields: age 1..50, version number 1..100, amount 1..40.
AGE_MAX = 50
VERSION_MAX = 100
AMOUNT_MAX = 40


def topic_records(log: DataFrame, topic: str, columns=("value",), unique: bool = True) -> DataFrame:
    """Records of one topic (exact name), one row per position.

    With `unique=False` archive copies are kept (a consumer that removes
    them later, such as the name join, can do it without another shuffle).
    """
    rows = log.where(F.col("topic") == F.lit(topic))
    if not unique:
        return rows.select("topic", "partition", "offset", *columns)
    return unique_records(rows, ["topic", "partition", "offset", *columns])


def draw_columns(seed: int = DEFAULT_SEED):
    """The repeatable age, version number and amount draws of a record."""
    return {
        "age": bounded_random_int(AGE_MAX, "age", seed),
        "versionNumber": bounded_random_int(VERSION_MAX, "version", seed),
        "amount": bounded_random_int(AMOUNT_MAX, "amount", seed),
    }


def person_records(
    log: DataFrame, topic: str = PERSON_TOPIC, seed: int = DEFAULT_SEED, unique: bool = True
) -> DataFrame:
    """Person records of a topic: partition, offset, age, id, namePerson, versionNumber
    (archive copies kept when `unique=False`; they are identical rows)."""
    d = draw_columns(seed)
    return topic_records(log, topic, unique=unique).select(
        "partition",
        "offset",
        d["age"].alias("age"),
        F.lit("id").alias("id"),
        as_text("value").alias("namePerson"),
        d["versionNumber"].alias("versionNumber"),
    )


def salary_records(
    log: DataFrame, topic: str = SALARY_TOPIC, seed: int = DEFAULT_SEED, unique: bool = True
) -> DataFrame:
    """Salary records of a topic: partition, offset, amount, name
    (archive copies kept when `unique=False`; they are identical rows)."""
    d = draw_columns(seed)
    return topic_records(log, topic, unique=unique).select(
        "partition",
        "offset",
        d["amount"].alias("amount"),
        as_text("value").alias("name"),
    )


def timed_salary_records(log: DataFrame, topic: str = SALARY_TOPIC, seed: int = DEFAULT_SEED) -> DataFrame:
    """Salary records with their log timestamp as `ts`: partition, offset, amount, name, ts."""
    d = draw_columns(seed)
    return topic_records(log, topic, ("value", "timestamp")).select(
        "partition",
        "offset",
        d["amount"].alias("amount"),
        as_text("value").alias("name"),
        F.col("timestamp").alias("ts"),
    )


def timed_person_records(log: DataFrame, topic: str = PERSON_TOPIC, seed: int = DEFAULT_SEED) -> DataFrame:
    """Person records with their log timestamp as `ts`:
    partition, offset, age, id, namePerson, versionNumber, ts."""
    d = draw_columns(seed)
    return topic_records(log, topic, ("value", "timestamp")).select(
        "partition",
        "offset",
        d["age"].alias("age"),
        F.lit("id").alias("id"),
        as_text("value").alias("namePerson"),
        d["versionNumber"].alias("versionNumber"),
        F.col("timestamp").alias("ts"),
    )


def raw_payloads(log: DataFrame, topic: str = SALARY_TOPIC, unique: bool = True) -> DataFrame:
    """A topic's payloads as text, unchanged: partition, offset, value
    (archive copies kept when `unique=False`; they are identical rows)."""
    return topic_records(log, topic, unique=unique).select("partition", "offset", as_text("value").alias("value"))


def decoded_payloads(log: DataFrame, topic: str | None = None) -> DataFrame:
    """topic, partition, offset and the payload cast to a string, for one topic or all."""
    src = log if topic is None else log.where(F.col("topic") == F.lit(topic))
    return unique_records(src, ["topic", "partition", "offset", "value"]).select(
        "topic", "partition", "offset", as_text("value").alias("value")
    )


def decoded_keys_payloads(log: DataFrame) -> DataFrame:
    """topic, partition, offset, key and payload cast to strings, for all topics."""
    return unique_records(log, ["topic", "partition", "offset", "key", "value"]).select(
        "topic", "partition", "offset", as_text("key").alias("key"), as_text("value").alias("value")
    )


def string_records(log: DataFrame, topics) -> DataFrame:
    """Records of several topics with key and payload decoded as UTF-8 text (bad bytes become U+FFFD)."""
    src = log.where(F.col("topic").isin(list(topics)))
    return unique_records(src, ["topic", "partition", "offset", "key", "value"]).select(
        "topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value")
    )


def composite_key_pairs(vehicles: DataFrame, key_cols=("order_id", "car_version")) -> DataFrame:
    """Each vehicle row with its two-part key in front: key_order_id, key_version, then the row."""
    order_col, version_col = key_cols
    return vehicles.select(
        F.col(order_col).alias("key_order_id"),
        F.col(version_col).alias("key_version"),
        *[F.col(c) for c in vehicles.columns],
    )


def typed_map(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply a user's one-to-one function to every row, with a declared output schema.

    `fn` receives Arrow batches as pandas DataFrames and must return one
    output row per input row. It runs with mapInPandas, so it works on batch
    and streaming input and moves data in Arrow batches, not row by row.
    Prefer column expressions when they can say the same thing.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError(f"typed_map function returned {len(out)} rows for {len(batch)}")
            yield out

    return df.mapInPandas(apply, schema)
