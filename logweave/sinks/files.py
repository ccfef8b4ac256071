"""Writing records conformed to a registered schema, as batch files or a stream.

A batch DataFrame is written to a folder that must not exist yet, so
nothing already stored is replaced; each job run writes to a fresh folder. A streaming
DataFrame goes to a streaming file sink with a checkpoint, which appends
each micro-batch exactly once and lets a restarted query continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.conform import conform_to_schema
from logweave.streaming.runner import AVRO, SinkPaths, drain_to_files


def _format_options(fmt: str, schema_json: str) -> tuple[str, dict[str, str]]:
    if fmt == "avro":
        # The Avro writer takes the registered schema itself, so field names,
        # order and optionality in the files are exactly the registered ones.
        return AVRO, {"avroSchema": schema_json}
    if fmt == "parquet":
        return "parquet", {}
    raise ValueError(f"unsupported format {fmt}")


def write_conformed(
    spark: SparkSession,
    df: DataFrame,
    schema_json: str,
    paths: SinkPaths,
    fmt: str = "parquet",
) -> DataFrame:
    """Conform `df` to the schema, write it (batch: into a new folder; stream: checkpointed
    file sink run to the end of its input) and return the written files read back."""
    conformed = conform_to_schema(df, schema_json)
    spark_fmt, options = _format_options(fmt, schema_json)
    return drain_to_files(spark, conformed, paths, spark_fmt, options)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one string column as text files, one value per line, into a new folder."""
    df.select(column).write.text(path)
