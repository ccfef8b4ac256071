"""Jobs on the archive and the live log on small rows, all made up for the tests."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.operators import joins
from logweave.operators.as_of import as_of_join
from logweave.operators.names import clean_name, reconcile_names
from logweave.plans import exports, stream_joins, watch
from logweave.plans.tables import log_batch
from logweave.sinks.delivery import FolderReceiver, deliver_part, deliver_rows
from logweave.sources.log import stream_archived_log
from logweave.streaming import deliveries
from logweave.streaming.deliveries import append_new, load_deliveries, read_archive
from logweave.streaming.gap_watch import open_gaps, watch_gaps
from logweave.streaming.runner import SinkPaths, run_to_end
from tests.conftest import data_dir
from tests.helpers import T0, log_rows, write_log


def test_a_restart_with_a_new_hot_name_keeps_every_pair(spark, run_dir):
    paths = SinkPaths.under(run_dir)
    write_log(log_rows(spark, [("payroll", 0, i, b"Ann") for i in range(10)] + [("people", 0, 99, b"Bo")]), f"{run_dir}/in/a")
    stream_joins.run_person_salary_stream(spark, f"{run_dir}/in/*", paths, hot_names=["Bo"])
    write_log(log_rows(spark, [("people", 0, i, b"Ann") for i in range(10)]), f"{run_dir}/in/b")
    assert stream_joins.run_person_salary_stream(spark, f"{run_dir}/in/*", paths, hot_names=["Ann"]).count() == 100


def test_an_export_goes_on_from_its_own_checkpoint(spark, run_dir):
    schemas = f"{data_dir('sf0.001')}/record_schemas.parquet"
    spark.read.parquet(schemas).write.parquet(f"{run_dir}/tables/record_schemas.parquet")
    log = f"{run_dir}/tables/log_records.parquet"
    log_rows(spark, [("payroll", 0, 1, b"Ann"), ("people", 0, 1, b"Ann")]).coalesce(1).write.parquet(log)
    assert exports.person_salary_avro_archive(spark, f"{run_dir}/tables", f"{run_dir}/out").count() == 1
    log_rows(spark, [("people", 0, 2, b"Ann"), ("people", 0, 3, b"Bo")]).coalesce(1).write.mode("append").parquet(log)
    assert exports.person_salary_avro_archive(spark, f"{run_dir}/tables", f"{run_dir}/out").count() == 2


@pytest.mark.parametrize("hot_side", ["payroll", "people"])
def test_a_name_hot_on_either_side_is_spread(spark, hot_side):
    other = "people" if hot_side == "payroll" else "payroll"
    log = log_rows(spark, [(hot_side, 0, i, b"Ann") for i in range(400)] + [(other, 0, i, b"Ann") for i in range(3)])
    salted = stream_joins.person_salary_join_of(log, hot_names=["Ann"], salt_buckets=16)
    assert salted.distinct().count() == salted.count() == 1200
    column = "name" if hot_side == "payroll" else "namePerson"
    side = log.where(F.col("topic") == hot_side).select("partition", "offset", F.col("value").cast("string").alias(column))
    cells = joins._salt(side, column, ["Ann"], 16, hot_side == "people").groupBy("_salt").count().collect()
    assert len(cells) == 16 and max(r["count"] for r in cells) < 200


def test_every_batch_is_echoed(spark, run_dir):
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        for i in range(6):
            write_log(log_rows(spark, [("t", 0, 10 * i + o, b"v") for o in range(i)]), f"{run_dir}/in/f{i}")
        counts = stream_joins.echo_batches(stream_archived_log(spark, f"{run_dir}/in/*", max_files_per_trigger=1), run_dir, 2)
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert sorted((r.batch_id, r.output_rows) for r in counts.collect()) == [(i, i) for i in range(6)]


def test_a_broken_load_is_completed(spark, run_dir):
    inbox, archive, checkpoint = (f"{run_dir}/{n}" for n in ("inbox", "archive", "checkpoint"))
    rows = [("t", 0, o, b"v%d" % o, None if o % 3 else b"k", o * 3600) for o in range(40)]
    first, second = rows[:20], rows[15:]

    def deliver(day, held):
        log_rows(spark, held + held[:3]).coalesce(2).write.parquet(f"{inbox}/delivered_on=2026-03-{day:02}")

    deliver(2, first)
    assert load_deliveries(spark, inbox, archive, checkpoint).count() == 20
    deliver(3, second)
    # A run that stored a part of the delivery before it broke off.
    part = log_rows(spark, second[:12]).withColumn("delivered_on", F.lit(dt.date(2026, 3, 3)))
    append_new(part, archive)
    for _ in range(2):
        loaded = load_deliveries(spark, inbox, archive, checkpoint)
        got = Counter((r.offset, bytes(r.value), r.loaded_on.day) for r in loaded.collect())
        assert got == Counter((r[2], r[3], 2 if r[2] < 20 else 3) for r in rows)
    append_new(part.where("false"), archive)
    assert read_archive(spark, archive).count() == 40


@pytest.mark.parametrize("most", [deliveries.MOST_BROADCAST, 0])
def test_overlapping_deliveries_are_stored_once(spark, run_dir, monkeypatch, most):
    monkeypatch.setattr(deliveries, "MOST_BROADCAST", most)
    rnd = random.Random(7)
    rows = [("t", o % 2, o, b"v%d" % o, None, rnd.randrange(4 * 86400)) for o in range(200)]
    archive, want = f"{run_dir}/archive", {}
    spark.createDataFrame([], deliveries.ARCHIVE_SCHEMA).write.parquet(archive)
    # Each batch brings two deliveries, and some records of an earlier time for the first time.
    for days in ((0, 1), (2, 3)):
        parts = []
        for day in days:
            held = [r for r in rows if (day - 1) * 86400 <= r[5] < (day + 1) * 86400 and (r[2] % 9 or day % 2)]
            date = dt.date(2026, 3, 2 + day)
            for r in held:
                want.setdefault(r[2], (r[1], r[3], date))
            parts.append(log_rows(spark, held + held[::5]).withColumn("delivered_on", F.lit(date)))
        append_new(parts[0].unionByName(parts[1]), archive)
    got = Counter((r.offset, r.partition, bytes(r.value), r.loaded_on) for r in read_archive(spark, archive).collect())
    assert got == Counter((o, *w) for o, w in want.items())


def test_new_records_are_stored_without_a_shuffle(spark, run_dir):
    def together(df, place):
        return {frozenset(r.offsets) for r in df.groupBy(place).agg(F.collect_set("offset").alias("offsets")).collect()}

    spark.createDataFrame([], deliveries.ARCHIVE_SCHEMA).write.parquet(f"{run_dir}/archive")
    batch = log_rows(spark, [("t", 0, o, b"v") for o in range(300)]).withColumn("delivered_on", F.lit(dt.date(2026, 3, 2))).coalesce(3)
    append_new(batch, f"{run_dir}/archive")
    # Each task stores the records that it read.
    assert together(read_archive(spark, f"{run_dir}/archive"), F.input_file_name()) == together(batch, F.spark_partition_id())


def test_late_records_correct_reported_gaps(spark, run_dir):
    rnd = random.Random(4)
    held = [("t", p, o, b"v", None, rnd.randrange(10**6)) for p in range(2) for o in range(60) if rnd.random() < 0.6]
    held += [("big", 0, o, b"v", None, o) for o in (5, 5000, 9000)]
    rnd.shuffle(held)
    want = set()
    for a in held:
        later = [b for b in held if b[:2] == a[:2] and b[2] > a[2]]
        if later and (b := min(later, key=lambda r: r[2]))[2] > a[2] + 1:
            want.add((*a[:2], a[2] + 1, b[2], b[2] - a[2] - 1, *(T0 + dt.timedelta(seconds=r[5]) for r in (a, b))))
    folder = f"{run_dir}/watch"
    for i in range(3):
        write_log(log_rows(spark, held[i::3] + held[:2]), f"{run_dir}/in/f{i}")
        run_to_end(watch_gaps(stream_archived_log(spark, f"{run_dir}/in/*"), folder))
    assert {tuple(r) for r in open_gaps(spark, folder).collect()} == want
    changes = Counter()
    for r in spark.read.parquet(f"{folder}/reports").collect():
        changes[(r.topic, r.partition, r.from_offset, r.until_offset, r.before_time, r.after_time)] += 1 if r.change == "found" else -1
    assert {k for k, n in changes.items() if n} == {(*w[:4], *w[5:]) for w in want} and max(changes.values()) == 1


def test_rows_are_delivered_once_although_a_batch_is_repeated(spark, run_dir):
    received = f"{run_dir}/received"
    rows = [("t", 0, o, b"v%d" % o) for o in range(50)]
    write_log(log_rows(spark, rows), f"{run_dir}/in/a")
    stream = stream_archived_log(spark, f"{run_dir}/in/*").select("topic", "partition", "offset", F.col("value").cast("string").alias("line"))

    class Failing(FolderReceiver):
        def row(self, row):
            if row.offset == 33:
                raise ValueError("made-up failure for the test")
            super().row(row)

    with pytest.raises(Exception, match="made-up failure"):
        run_to_end(deliver_rows(stream, lambda: Failing(received), f"{run_dir}/checkpoint", parts=7))
    run_to_end(deliver_rows(stream, lambda: FolderReceiver(received), f"{run_dir}/checkpoint", parts=3))
    got = Counter(r.line for r in spark.read.json(received).collect())
    assert got == Counter(f"v{o}" for o in range(50))


def test_receivers_hear_of_errors_and_refuse_what_they_hold():
    class Recorder:
        def __init__(self, accepts):
            self.accepts, self.calls = accepts, []

        def open(self, batch_id, part):
            self.calls.append(("open", batch_id, part))
            return self.accepts

        def row(self, row):
            self.calls.append(row / 2)

        def close(self, error):
            self.calls.append(type(error))

    for accepts, rows, calls in ((True, [2, 4], [1, 2, type(None)]), (False, [2], []), (True, [2, "x", 4], [1, TypeError])):
        receiver = Recorder(accepts)
        try:
            deliver_part(receiver, 5, 1, iter(rows))
        except TypeError:
            assert "x" in rows
        assert receiver.calls == [("open", 5, 1), *calls]


def test_as_of_join_carries_rows_over_tasks(spark):
    rnd = random.Random(2)
    left = [(rnd.choice(["a", "a", "a", "b", None]), rnd.randrange(50), i) for i in range(300)]
    right = [(rnd.choice(["a", "a", "c", None]), rnd.randrange(50), i) for i in range(40)]
    frames = [spark.createDataFrame(r, "k string, t int, i int") for r in (left, right)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.i: r.match and r.match.i for r in as_of_join(*frames, "k", "t", ["i"], ["i"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for k, t, i in left:
        fits = [(s, j) for key, s, j in right if k is not None and key == k and s <= t]
        assert got[i] == (max(fits)[1] if fits else None)


def test_names_that_differ_in_form_are_matched(spark):
    assert clean_name("  ÉLAN\t Vital　") == clean_name("élan vital") == "élan vital"
    rows = [("people", 0, 0, "Zoë".encode()), ("people", 0, 1, "zoë ".encode()), ("payroll", 0, 0, "Zoë".encode()),
            ("people", 0, 2, b"\xff"), ("people", 0, 3, None), ("payroll", 0, 1, b" \t"), ("payroll", 0, 2, b"Bo"), ("audit", 0, 1, b"Bo")]
    got = {tuple(r) for r in reconcile_names(log_rows(spark, rows + rows[:2])).collect()}
    assert got == {("zoë", 2, 1, 2, 1, "both"), ("bo", 0, 1, 0, 0, "payroll_only")}
