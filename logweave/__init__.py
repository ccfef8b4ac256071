"""logweave: message-log and keyed-record analytics on Spark DataFrames.

The package reads Kafka-shaped message logs (live or archived as Parquet),
turns messages into typed records, joins streams and tables, audits and
replays offset ranges, and writes checkpointed Avro and Parquet output
conformed to registered record schemas.

Layout:
  sources/    reading logs, offset ranges and record tables under declared schemas
  functions/  column expressions: decoding, repeatable draws, text rendering, schema JSON
  operators/  DataFrame -> DataFrame building blocks (records, joins, keyed, offsets, profiles)
  streaming/  running streams to completion, per-batch audits, multi-query apps
  sinks/      schema-conformed file output, console and previews
  plans/      the named end-to-end jobs, each a function of (spark, tables_dir)
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Send this package's functions to Python workers by value.

    Pandas-UDF operators pass functions defined here to executors. Pickling
    them by value means executors need no copy of the package installed;
    installing it there (or passing it with --py-files) works as well.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
