"""Record mapping, decoding, draws, text lines and the user-function operators."""

import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from logweave.functions.decode import as_text, utf8_text
from logweave.operators import keyed, records
from logweave.plans import orders
from logweave.schemas import SchemaMismatchError
from logweave.sources.log import read_log
from tests.conftest import data_dir
from tests.helpers import log_rows


# Payloads built in this file are made up for the tests; b"\xff" is invalid UTF-8 on purpose.


def test_cast_keeps_bytes_and_consumer_decoding_replaces_them(spark):
    df = spark.createDataFrame([(bytearray(b"a\xff"),)], "b binary")
    r = df.select(F.hex(as_text("b").cast("binary")).alias("raw"), utf8_text("b").alias("txt")).first()
    assert r.raw == "61FF" and r.txt == "a�"


def distinct_records(tables, topic):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT \"partition\", \"offset\", hex(\"value\") FROM '{tables}/log_records.parquet' WHERE topic = '{topic}'"
    ).fetchall()


def test_fold_equals_keep_first(spark):
    tables = data_dir("odd")
    folded = orders.reduce_by_key_fold(spark, tables).select("order_id", "car_version", "vehicle_name")
    assert Counter(map(tuple, folded.collect())) == Counter(map(tuple, orders.first_row_per_key(spark, tables).collect()))


def test_fold_combines_before_the_shuffle(spark):
    df = spark.createDataFrame([("k", i) for i in range(1000)], "k string, v long").repartition(4)
    out = keyed.reduce_by_key(df, ["k"], lambda a, b: {"k": a["k"], "v": a["v"] + b["v"]})
    assert out.collect()[0].v == sum(range(1000))


def test_fold_keeps_large_longs_beside_nulls(spark):
    rows = [(k, v) for k in ("a", None, "b") for v in (2**53 + 1, None, 5)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(3)
    out = keyed.reduce_by_key(df, ["k"], lambda a, b: max(a, b, key=lambda r: r["v"] or 0))
    assert sorted(map(str, out.collect())) == sorted(f"Row(k={k!r}, v={2**53 + 1})" for k in ("a", None, "b"))


def test_read_log_rejects_other_layouts(spark, run_dir):
    spark.range(3).write.parquet(f"{run_dir}/bad")
    with pytest.raises(SchemaMismatchError):
        read_log(spark, f"{run_dir}/bad")


@pytest.mark.parametrize("wrong", ["cast(partition as long) as partition", "1 as extra"])
def test_one_wrong_file_rejects_a_log(spark, run_dir, wrong):
    good = log_rows(spark, [("t", 0, 1, b"v")])
    columns = [c for c in good.columns if not wrong.endswith(f" {c}")]
    for i in range(3):
        good.coalesce(1).write.mode("append").parquet(f"{run_dir}/mixed")
    good.selectExpr(*columns, wrong).coalesce(1).write.mode("append").parquet(f"{run_dir}/mixed")
    with pytest.raises(SchemaMismatchError):
        read_log(spark, f"{run_dir}/mixed", every_file=True)


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_drop_copies_keeps_one_row_per_position(spark, limit, request):
    from logweave.sources.log import drop_copies

    log = read_log(spark, f"{data_dir('odd')}/log_records.parquet")
    name = "spark.sql.autoBroadcastJoinThreshold"
    request.addfinalizer(lambda before=spark.conf.get(name): spark.conf.set(name, before))
    spark.conf.set(name, limit)
    got = drop_copies(log)
    assert got.count() == log.distinct().count() == log.select("topic", "partition", "offset").distinct().count()
    assert got.exceptAll(log.distinct()).count() == 0
