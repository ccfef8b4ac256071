"""Start streaming queries into file sinks and run them until the input is drained.

A stream over an archive or a topic is unbounded; "run until all available
input is processed, then stop" is the availableNow trigger, which splits the
backlog into micro-batches and ends the query. Every query writes a
checkpoint, so a restart with the same checkpoint continues where the last
run stopped and a file sink never repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


@dataclass(frozen=True)
class SinkPaths:
    """Output and checkpoint folders of one streaming query."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, run_dir: str, name: str = "out") -> "SinkPaths":
        return cls(f"{run_dir}/{name}", f"{run_dir}/{name}_checkpoint")


def start_file_sink(
    df: DataFrame,
    paths: SinkPaths,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Start appending a stream to files, checkpointed.

    `trigger` defaults to availableNow (drain and stop); pass
    {"processingTime": "10 seconds"} for a fixed interval.
    """
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an availableNow query to finish; raise its error if it failed."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def drain_until_idle(query: StreamingQuery) -> StreamingQuery:
    """For a query on an interval trigger: process everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def drain_to_files(
    spark: SparkSession,
    df: DataFrame,
    paths: SinkPaths,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    read_schema=None,
) -> DataFrame:
    """Run a stream to the end of its available input into files and read the files back.

    Batch input is written with a plain batch write instead, so callers can
    pass either kind of DataFrame. The output folder must not exist yet for
    batch input; nothing already stored is replaced.
    """
    if df.isStreaming:
        run_to_end(start_file_sink(df, paths, fmt, options))
    else:
        writer = df.write.format(fmt)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save(paths.output)
    reader = spark.read.format(fmt)
    if read_schema is not None:
        reader = reader.schema(read_schema)
    return reader.load(paths.output)
