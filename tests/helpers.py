"""Building small logs and tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logweave.schemas import LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def log_rows(spark: SparkSession, rows) -> DataFrame:
    """rows: (topic, partition, offset, value bytes or None[, key bytes, seconds after T0])."""
    out = []
    for r in rows:
        topic, part, off, value = r[:4]
        key = r[4] if len(r) > 4 else None
        secs = r[5] if len(r) > 5 else off
        out.append((
            None if key is None else bytearray(key),
            None if value is None else bytearray(value),
            topic, part, off, T0 + dt.timedelta(seconds=secs), 0,
        ))
    return spark.createDataFrame(out, LOG_SCHEMA)


def write_log(df: DataFrame, path: str) -> str:
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path
