"""Offset operators against brute force, with block sizes small enough that ranges,
gaps and late records cross block boundaries."""

import random

import pytest

from logweave.operators import offsets
from logweave.schemas import REPLAY_REQUEST_SCHEMA
from logweave.sources.log import assign_offsets
from tests.helpers import T0, log_rows



def sample_log(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for part in (0, 1):
        off = rnd.randint(0, 5)
        for _ in range(60):
            off += rnd.choice([1, 1, 1, 2, 5])
            rows.append(("t", part, off, b"v", None, rnd.randint(0, 400)))
    rows += rows[:7]  # repeated copies
    rows.append(("u", 3, 100, None))
    return rows


def requests_df(spark, reqs):
    return spark.createDataFrame(
        [(i, t, p, a, b, "team", T0) for i, (t, p, a, b) in enumerate(reqs)], REPLAY_REQUEST_SCHEMA
    )


REQS = [
    ("t", 0, 0, 50), ("t", 0, 40, 80), ("t", 0, 80, 81), ("t", 0, 5, 5), ("t", 0, 9, 3),
    ("t", 1, -10, 10 ** 12), ("t", 1, 500, 900), ("T", 0, 0, 100), ("t ", 0, 0, 100),
    ("t", 7, 0, 10), ("u", 3, 100, 101), ("u", 3, 0, 100), ("t", 0, 0, 50),
]


@pytest.mark.parametrize("block", [1, 3, 16, 4096])
def test_coverage_and_validation_match_brute_force(spark, block):
    rows = sample_log(spark)
    log = log_rows(spark, rows)
    stored = {}
    for r in rows:
        stored.setdefault((r[0], r[1]), set()).add(r[2])
    got = {r.request_id: r for r in offsets.range_coverage(log, requests_df(spark, REQS), block).collect()}
    status = {r.request_id: r.status for r in offsets.validate_requests(log, requests_df(spark, REQS), block).collect()}
    topics = {t for t, _ in stored}
    for i, (t, p, a, b) in enumerate(REQS):
        inside = sorted(o for o in stored.get((t, p), ()) if a <= o < b)
        r = got[i]
        assert (r.width, r.found, r.first_offset, r.last_offset) == (
            max(b - a, 0), len(inside), inside[0] if inside else None, inside[-1] if inside else None
        ), (i, block)
        want = ("inverted" if a > b else "empty" if a == b else "unknown_topic" if t not in topics
                else "unknown_partition" if (t, p) not in stored else "outside_log" if not inside else "ok")
        assert status[i] == want, (i, block)


@pytest.mark.parametrize("block", [1, 4, 4096])
def test_read_ranges_returns_each_covered_record_once(spark, block):
    rows = sample_log(spark)
    log = log_rows(spark, rows)
    got = sorted((r.topic, r.partition, r.offset) for r in offsets.read_ranges(log, requests_df(spark, REQS), block).collect())
    want = sorted({(t, p, o) for (t, p, o, *_ ) in rows for (rt, rp, a, b) in REQS if rt == t and rp == p and a <= o < b})
    assert got == want


def test_half_open_ranges(spark):
    log = log_rows(spark, [("t", 0, 99, b"a"), ("t", 0, 100, b"b")])
    ranges = spark.createDataFrame([("t", 0, 0, 100), ("t", 0, 5, 5)], "topic string, partition int, from_offset long, until_offset long")
    assert [r.offset for r in offsets.read_ranges(log, ranges).collect()] == [99]


def test_offset_range_of_a_partition(spark):
    log = log_rows(spark, [("t", 0, 0, b"a"), ("t", 0, 1, b"a"), ("t", 0, 5, b"a"), ("t", 0, 5, b"a")])
    r = offsets.offset_ranges(log).collect()[0]
    assert (r.from_offset, r.until_offset, r.records) == (0, 6, 3)


@pytest.mark.parametrize("block", [1, 4, 4096])
def test_gaps_match_brute_force(spark, block):
    rows = sample_log(spark)
    out = {(r.topic, r.partition): r for r in offsets.offset_gaps(log_rows(spark, rows), block).collect()}
    for key in {(r[0], r[1]) for r in rows}:
        offs = sorted({r[2] for r in rows if (r[0], r[1]) == key})
        steps = [b - a for a, b in zip(offs, offs[1:])]
        r = out[key]
        assert r.missing_offsets == offs[-1] - offs[0] + 1 - len(offs)
        assert r.gaps == sum(1 for s in steps if s > 1)
        assert r.largest_gap == max([s - 1 for s in steps if s > 1], default=0)


def test_merge_ranges_touching_and_overlapping(spark):
    reqs = [("t", 0, 0, 10), ("t", 0, 10, 20), ("t", 0, 15, 18), ("t", 0, 30, 40), ("t", 0, 30, 40), ("t", 0, 50, 50), ("T", 0, 0, 1)]
    out = sorted((r.topic, r.from_offset, r.until_offset, r.requests) for r in offsets.merge_ranges(requests_df(spark, reqs)).collect())
    assert out == [("T", 0, 1, 1), ("t", 0, 20, 3), ("t", 30, 40, 2)]


def test_archive_completeness_counts(spark):
    log = log_rows(spark, [("t", 0, o, b"v") for o in (3, 4, 6, 9, 12)] + [("t", 0, 4, b"v")])
    snaps = spark.createDataFrame(
        [("t", 0, 4, 10, T0), ("t", 1, 0, 5, T0)],
        "topic string, partition int, log_start_offset long, end_offset long, snapshot_at timestamp",
    )
    got = {r.partition: (r.held, r.archived, r.not_archived, r.past_end) for r in offsets.archive_completeness(log, snaps).collect()}
    assert got == {0: (6, 3, 3, 1), 1: (5, 0, 5, 0)}


def test_assign_offsets_numbers_within_groups(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b"]), rnd.randint(0, 2), i) for i in rnd.sample(range(10000), 500)]
    df = spark.createDataFrame(rows, "topic string, partition int, k long").repartition(5)
    got = {(r.topic, r.partition, r.k): r.offset for r in assign_offsets(df, ("topic", "partition"), ("k",)).collect()}
    for g in {(t, p) for t, p, _ in rows}:
        ks = sorted(k for t, p, k in rows if (t, p) == g)
        assert [got[(g[0], g[1], k)] for k in ks] == list(range(len(ks)))
