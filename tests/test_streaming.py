"""Streaming behaviour: restarts, per-batch audits, previews, replays and update-mode drains."""

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from logweave.operators import offsets
from logweave.plans import  stream_joins
from logweave.plans.stream_joins import run_person_salary_stream
from logweave.sources.log import stream_archived_log
from logweave.streaming.runner import SinkPaths, drain_to_files
from tests.conftest import data_dir
from tests.helpers import log_rows, write_log


# Names in the small logs below are made up for the tests.


def test_restart_appends_only_new_pairs(spark, run_dir):
    paths = SinkPaths.under(run_dir)
    write_log(log_rows(spark, [("payroll", 0, 1, b"A"), ("people", 0, 1, b"A")]), f"{run_dir}/in/a")
    first = run_person_salary_stream(spark, f"{run_dir}/in/*", paths).count()
    again = run_person_salary_stream(spark, f"{run_dir}/in/*", paths).count()
    write_log(log_rows(spark, [("people", 0, 2, b"A"), ("payroll", 0, 2, b"B")]), f"{run_dir}/in/b")
    rows = run_person_salary_stream(spark, f"{run_dir}/in/*", paths).collect()
    assert (first, again) == (1, 1)
    assert sorted((r.salary_offset, r.person_offset) for r in rows) == [(1, 1), (1, 2)]


def test_stream_join_equals_batch_join(spark):
    tables = data_dir("sf0.01")
    stream = stream_joins.person_salary_stream_join(spark, tables)
    batch = stream_joins.person_salary_batch_join(spark, tables)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def as_multiset(df):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect())


def test_time_bounded_stream_keeps_late_pairs(spark, run_dir):
    import random

    from logweave.operators import joins, records as rec

    rnd = random.Random(9)
    files = [[], [], [], []]
    for i in range(240):
        topic = rnd.choice(["people", "payroll"])
        name = rnd.choice([b"A", b"B", b"C"])
        arrival = rnd.randrange(4)
        # Record time grows with arrival; one in ten records is up to six hours late.
        secs = arrival * 4 * 3600 + rnd.randint(0, 4 * 3600)
        if rnd.random() < 0.1:
            secs -= rnd.randint(60, 6 * 3600)
        files[arrival].append((topic, 0, i, name, None, secs))
    for n, rows in enumerate(files):
        write_log(log_rows(spark, rows), f"{run_dir}/in/f{n}")

    def sides(log):
        s = rec.topic_records(log, "payroll", ("value", "timestamp")).select(
            "partition", "offset", F.lit(1).alias("amount"), F.col("value").cast("string").alias("name"),
            F.col("timestamp").alias("ts"))
        p = rec.topic_records(log, "people", ("value", "timestamp")).select(
            "partition", "offset", F.lit(1).alias("age"), F.lit("id").alias("id"),
            F.col("value").cast("string").alias("namePerson"), F.lit(1).alias("versionNumber"), F.col("timestamp").alias("ts"))
        return s, p

    stream = stream_archived_log(spark, f"{run_dir}/in/*", max_files_per_trigger=1)
    streamed = drain_to_files(spark, joins.time_bounded_join(*sides(stream), max_lateness="1 day"), SinkPaths.under(run_dir))
    batch = joins.time_bounded_join(*sides(spark.read.parquet(f"{run_dir}/in/*")))
    assert as_multiset(streamed) == as_multiset(batch) and batch.count() > 0
