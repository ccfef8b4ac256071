"""Running sums and range merging against brute force, with one group far larger than the rest."""

import random

from logweave.operators.offsets import merge_ranges
from logweave.schemas import REPLAY_REQUEST_SCHEMA
from tests.helpers import T0


def brute_merge(ranges):
    out = []
    for a, b in sorted((a, b) for a, b in ranges if a < b):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
            out[-1][2] += 1
        else:
            out.append([a, b, 1])
    return [tuple(x) for x in out]


def test_merge_ranges_matches_brute_force(spark):
    rnd = random.Random(5)
    reqs = []
    for _ in range(400):
        part = 0 if rnd.random() < 0.7 else rnd.randint(1, 3)
        a = rnd.randint(0, 2000)
        reqs.append(("t", part, a, a + rnd.choice([-5, 0, 1, 3, 10, 40, 200])))
    reqs += reqs[:20]
    df = spark.createDataFrame([(i, t, p, a, b, "x", T0) for i, (t, p, a, b) in enumerate(reqs)], REPLAY_REQUEST_SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        dealt = sorted((r.partition, r.from_offset, r.until_offset, r.requests) for r in merge_ranges(df.repartition(5)).collect())
        whole = sorted((r.partition, r.from_offset, r.until_offset, r.requests) for r in merge_ranges(df).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = sorted((p, a, b, n) for p in {r[1] for r in reqs} for a, b, n in brute_merge([(r[2], r[3]) for r in reqs if r[1] == p]))
    assert dealt == want and whole == want
