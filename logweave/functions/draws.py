"""Repeatable bounded random integers.

Record mapping gives each record uniform integers in 1..n (an age, a version
number, a salary amount). Drawing them with rand() would give a record new
values each time a task is retried, a stream restarts or a range is
replayed, and joins against earlier output would disagree. Instead the draw
hashes the record's log position with a fixed seed and a field name, so a
record keeps its values everywhere while different fields stay independent.

The draw is the first 32 bits of md5("seed:field:topic:partition:offset")
taken modulo n, plus 1. It is plain SQL, so other engines can reproduce it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def bounded_random_int(
    n: int,
    field: str,
    seed: int = DEFAULT_SEED,
    position: Sequence[str] = ("topic", "partition", "offset"),
) -> Column:
    """A uniform integer in 1..n, fixed by (seed, field, position columns)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), *[F.col(c).cast("string") for c in position])
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (bits % F.lit(n) + F.lit(1)).cast("int")


def random_int(n: int, seed: int | None = None) -> Column:
    """A non-repeatable uniform integer in 1..n (for callers that want fresh draws)."""
    return (F.floor(F.rand(seed) * n) + 1).cast("int")
