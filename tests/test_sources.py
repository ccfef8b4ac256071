"""Source option building and declared-schema reads."""

import json

import pytest

from logweave.plans import orders
from logweave.sources.log import kafka_range_options, kafka_stream_options
from tests.conftest import data_dir


def test_kafka_subscription_reads_from_the_earliest_offset_and_tolerates_loss():
    opts = kafka_stream_options("broker:9092", ["people", "payroll"])
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "people,payroll",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_kafka_range_read_options():
    opts = kafka_range_options("b:1", [("people", 0, 0, 100), ("payroll", 1, 5, 9)])
    assert json.loads(opts["assign"]) == {"payroll": [1], "people": [0]}
    assert json.loads(opts["startingOffsets"]) == {"payroll": {"1": 5}, "people": {"0": 0}}
    assert json.loads(opts["endingOffsets"]) == {"payroll": {"1": 9}, "people": {"0": 100}}
    with pytest.raises(ValueError):
        kafka_range_options("b:1", [("t", 0, 0, 1), ("t", 0, 5, 6)])


def test_kafka_backlog_is_drained_in_bounded_batches():
    assert kafka_stream_options("b:1", ["t"], max_offsets_per_trigger=500000)["maxOffsetsPerTrigger"] == "500000"


def test_record_table_keeps_rows_as_stored(spark):
    tables = data_dir("odd")
    df = orders.record_table_load(spark, tables)
    assert df.columns == ["name", "age", "version", "orderId"]
    assert df.count() == spark.read.parquet(f"{tables}/order_people.parquet").count()


def test_missing_kafka_connector_is_named(spark):
    from logweave.schemas import LOG_SCHEMA
    from logweave.sources.log import stream_kafka_log

    try:
        stream = stream_kafka_log(spark, "broker:9092", ["people"])
    except RuntimeError as e:
        assert "Kafka connector" in str(e)
    else:
        # With the connector installed, the stream is declared in the log schema.
        assert stream.columns == LOG_SCHEMA.fieldNames()
