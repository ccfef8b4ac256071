"""Joins of records: stream-stream by name, and batch left joins on composite keys.

Null keys behave differently in the two families, on purpose:

* the name joins use SQL equality, so a null name never matches;
* the composite-key joins compare key tuples, so (null, 1) matches (null, 1);
  they use null-safe equality on every key part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.common import first_by_order
from logweave.workspace import stored

# Pairs that a composite-key join makes of one key in a single task. A key with
# more has its rows dealt over several tasks.
PAIRS_PER_TASK = 2_000_000

# Output columns of the person-salary join: the salary record, the person
# record, then the log positions of both.
PERSON_SALARY_COLUMNS = (
    "amount",
    "name",
    "age",
    "id",
    "namePerson",
    "versionNumber",
    "salary_partition",
    "salary_offset",
    "person_partition",
    "person_offset",
)


def _salt(df: DataFrame, name_col: str, hot_names: Sequence[str], buckets: int, spread: bool) -> DataFrame:
    """Add a `_salt` column that spreads hot names over a grid of about `buckets` cells.

    One side's rows are dealt over the grid's rows and copied to each of its columns, the other
    side's are dealt over the columns and copied to each row. Every pair meets in exactly one cell,
    and neither side is whole in any task, whichever of them is hot. Cold names get salt 0.
    """
    edge = math.isqrt(buckets - 1) + 1
    hot = F.col(name_col).isin(list(hot_names))
    own = F.pmod(F.xxhash64("partition", "offset"), F.lit(edge)).cast("int")
    first, step = (own * edge, 1) if spread else (own, edge)
    cells = F.transform(F.sequence(F.lit(0), F.lit(edge - 1)), lambda i: first + i * step)
    return df.withColumn("_salt", F.explode(F.when(hot, cells).otherwise(F.array(F.lit(0)))))


def _drop_copies_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove repeated copies of a record from a batch side about to be joined on `key`.

    The side is hash-partitioned by the join key once; copies are identical
    rows with the same key, so `distinct()` finds them inside those
    partitions and the join reuses the partitioning: one shuffle per side
    instead of one to drop copies and another to join. A side read from a
    table marked as one row per position needs only the repartition.
    """
    from logweave.sources.log import is_marked_unique

    partitioned = df.repartition(*key)
    return partitioned if is_marked_unique(df) else partitioned.distinct()


def join_salaries_to_persons(
    salaries: DataFrame,
    persons: DataFrame,
    hot_names: Sequence[str] = (),
    salt_buckets: int = 1,
    drop_copies: bool = False,
) -> DataFrame:
    """Inner join of salary and person records on name = namePerson; many-to-many.

    Works on batch and on streaming input (a stream-stream join keeps both
    sides in state with no time bound, so a record matches however late its
    partner arrives). Null names never match; empty names do.

    A name that carries a large share of either side would put all of its
    join work in one task. Names listed in `hot_names` are spread over about
    `salt_buckets` tasks (see `_salt`), which yields exactly the same pairs.
    The hot list can come from `find_hot_names`.

    With `drop_copies`, the sides may still hold repeated archive copies
    of a record (see `records.person_records(unique=False)`); they are
    removed on the way into the join (`_drop_copies_by_key`).
    """
    s, p = salaries, persons
    streaming = s.isStreaming or p.isStreaming
    if drop_copies and streaming:
        # On a stream, copies are dropped by position in the state store,
        # before salting copies salary rows once per salt.
        s = s.dropDuplicates(["partition", "offset"])
        p = p.dropDuplicates(["partition", "offset"])
    salted = bool(hot_names) and salt_buckets > 1
    if salted:
        s = _salt(s, "name", hot_names, salt_buckets, spread=False)
        p = _salt(p, "namePerson", hot_names, salt_buckets, spread=True)
    if drop_copies and not streaming:
        s = _drop_copies_by_key(s, ["name", "_salt"] if salted else ["name"])
        p = _drop_copies_by_key(p, ["namePerson", "_salt"] if salted else ["namePerson"])
    s = s.alias("s")
    p = p.alias("p")
    cond = F.col("s.name") == F.col("p.namePerson")
    if salted:
        cond = cond & (F.col("s._salt") == F.col("p._salt"))
    joined = s.join(p, cond, "inner")
    return joined.select(
        F.col("s.amount").alias("amount"),
        F.col("s.name").alias("name"),
        F.col("p.age").alias("age"),
        F.col("p.id").alias("id"),
        F.col("p.namePerson").alias("namePerson"),
        F.col("p.versionNumber").alias("versionNumber"),
        F.col("s.partition").alias("salary_partition"),
        F.col("s.offset").alias("salary_offset"),
        F.col("p.partition").alias("person_partition"),
        F.col("p.offset").alias("person_offset"),
    )


# The person-salary join as SQL over the views `salary` and `persons`.
# Column names resolve ignoring case: p.nameperson is the namePerson column.
PERSON_SALARY_JOIN_SQL = """
SELECT s.amount, s.name, p.age, p.id, p.namePerson, p.versionNumber,
       s.`partition` AS salary_partition, s.`offset` AS salary_offset,
       p.`partition` AS person_partition, p.`offset` AS person_offset
FROM salary s
INNER JOIN persons p ON s.name = p.nameperson
"""


# The same join over views that carry a salt column for hot names.
SALTED_PERSON_SALARY_JOIN_SQL = PERSON_SALARY_JOIN_SQL.rstrip() + " AND s._salt = p._salt\n"


def sql_join_salaries_to_persons(
    spark: SparkSession,
    salaries: DataFrame,
    persons: DataFrame,
    hot_names: Sequence[str] = (),
    salt_buckets: int = 1,
) -> DataFrame:
    """The person-salary join from SQL text over two named temporary views
    (hot names salted as in `join_salaries_to_persons`)."""
    if hot_names and salt_buckets > 1:
        _salt(salaries, "name", hot_names, salt_buckets, spread=False).createOrReplaceTempView("salary")
        _salt(persons, "namePerson", hot_names, salt_buckets, spread=True).createOrReplaceTempView("persons")
        return spark.sql(SALTED_PERSON_SALARY_JOIN_SQL)
    salaries.createOrReplaceTempView("salary")
    persons.createOrReplaceTempView("persons")
    return spark.sql(PERSON_SALARY_JOIN_SQL)


def find_hot_names(names: DataFrame, column: str = "namePerson", min_share: float = 0.01) -> list[str]:
    """Values of `column` holding at least `min_share` of the rows, most frequent first.

    Used to choose names to salt, so counting raw rows (archive copies
    included) is precise enough and needs no de-duplicating shuffle. At most
    1 / min_share values can qualify, so the list brought to the driver is small by construction.
    """
    named = names.where(F.col(column).isNotNull())
    # One aggregation gives each value's count and, in the rollup's total
    # row, the number of rows; the total is the largest count, so it is
    # always among the largest.
    counts = named.rollup(column).agg(F.count(F.lit(1)).alias("_n"), F.grouping(column).alias("_total"))
    top = counts.orderBy(F.col("_n").desc()).limit(int(1 / min_share) + 2).collect()
    total = next((r["_n"] for r in top if r["_total"] == 1), 0)
    if total == 0:
        return []
    floor = max(1.0, min_share * total)
    return [r[column] for r in top if r["_total"] == 0 and r["_n"] >= floor]


RAW_JOIN_COLUMNS = (
    "value",
    "age",
    "id",
    "namePerson",
    "versionNumber",
    "value_partition",
    "value_offset",
    "person_partition",
    "person_offset",
)


def _raw_join_output(r: str, p: str):
    return [
        F.col(f"{r}.value").alias("value"),
        F.col(f"{p}.age").alias("age"),
        F.col(f"{p}.id").alias("id"),
        F.col(f"{p}.namePerson").alias("namePerson"),
        F.col(f"{p}.versionNumber").alias("versionNumber"),
        F.col(f"{r}.partition").alias("value_partition"),
        F.col(f"{r}.offset").alias("value_offset"),
        F.col(f"{p}.partition").alias("person_partition"),
        F.col(f"{p}.offset").alias("person_offset"),
    ]


# Raw payload strings joined to typed persons, as SQL over the views
# `exampledata` (partition, offset, value) and `persons`.
RAW_PAYLOAD_JOIN_SQL = """
SELECT e.value, p.age, p.id, p.namePerson, p.versionNumber,
       e.`partition` AS value_partition, e.`offset` AS value_offset,
       p.`partition` AS person_partition, p.`offset` AS person_offset
FROM exampledata e
JOIN persons p ON e.value = p.namePerson
"""


def join_raw_payloads_to_persons(
    spark: SparkSession,
    payloads: DataFrame,
    persons: DataFrame,
    drop_copies: bool = False,
    hot_names: Sequence[str] = (),
    salt_buckets: int = 1,
) -> DataFrame:
    """Raw payload text joined to person records on value = namePerson, from SQL over named views.

    With `drop_copies` (batch sides that may hold archive copies), each side
    is partitioned by its join key and de-duplicated there, and the join
    reuses that partitioning. Hot names are salted as in `join_salaries_to_persons`.
    """
    payloads, persons = _raw_sides(payloads, persons, drop_copies, hot_names, salt_buckets)
    payloads.createOrReplaceTempView("exampledata")
    persons.createOrReplaceTempView("persons")
    return spark.sql(f"{RAW_PAYLOAD_JOIN_SQL.rstrip()} AND e._salt = p._salt")


def _raw_sides(payloads, persons, drop_copies, hot_names, salt_buckets) -> tuple[DataFrame, DataFrame]:
    """Both sides with a salt (0 for names that are not hot), without copies if asked."""
    payloads = _salt(payloads, "value", hot_names, salt_buckets, spread=False)
    persons = _salt(persons, "namePerson", hot_names, salt_buckets, spread=True)
    if drop_copies:
        return _drop_copies_by_key(payloads, ["value", "_salt"]), _drop_copies_by_key(persons, ["namePerson", "_salt"])
    return payloads, persons


def join_then_filter(
    persons: DataFrame,
    payloads: DataFrame,
    condition: str = "namePerson == value",
    drop_copies: bool = False,
    hot_names: Sequence[str] = (),
    salt_buckets: int = 1,
) -> DataFrame:
    """Join with no condition, then keep the pairs passing a SQL-text filter.

    The optimizer moves an equality filter into the join, so the plan is an
    equi-join and the full pairing is never built. `explain()` shows it.
    With `drop_copies`, archive copies are removed inside the join's shuffle.
    `hot_names` are salted as in `join_salaries_to_persons`, which needs a condition that
    makes the name equal to the payload.
    """
    salted = bool(hot_names) and salt_buckets > 1
    if salted:
        payloads, persons = _raw_sides(payloads, persons, drop_copies, hot_names, salt_buckets)
    elif drop_copies:
        persons = _drop_copies_by_key(persons, ["namePerson"])
        payloads = _drop_copies_by_key(payloads, ["value"])
    p = persons.withColumnsRenamed({"partition": "person_partition", "offset": "person_offset", "_salt": "_person_salt"})
    r = payloads.withColumnsRenamed({"partition": "value_partition", "offset": "value_offset", "_salt": "_value_salt"})
    joined = p.join(r).where(condition)
    if salted:
        joined = joined.where("_person_salt == _value_salt")
    return joined.select(*RAW_JOIN_COLUMNS)


def time_bounded_join(
    salaries: DataFrame,
    persons: DataFrame,
    bound: str = "1 hour",
    max_lateness: str | None = None,
    hot_names: Sequence[str] = (),
    salt_buckets: int = 1,
) -> DataFrame:
    """Person-salary join of records whose log timestamps lie within `bound` of each other.

    Inputs carry a `ts` column. On streams both sides get a watermark of
    `max_lateness`, so the join can drop state once no partner can still
    match. A record later than that behind the newest record seen is dropped,
    so streams must name a bound: for an archive, the time span of the log.
    Hot names are salted as in `join_salaries_to_persons`.
    """
    if (salaries.isStreaming or persons.isStreaming) and max_lateness is None:
        raise ValueError("a stream needs max_lateness, the most that a record can lag behind newer ones")
    salted = bool(hot_names) and salt_buckets > 1
    if salted:
        salaries = _salt(salaries, "name", hot_names, salt_buckets, spread=False)
        persons = _salt(persons, "namePerson", hot_names, salt_buckets, spread=True)
    if salaries.isStreaming:
        salaries = salaries.withWatermark("ts", max_lateness)
    if persons.isStreaming:
        persons = persons.withWatermark("ts", max_lateness)
    s = salaries.alias("s")
    p = persons.alias("p")
    cond = (
        (F.col("s.name") == F.col("p.namePerson"))
        & (F.col("s.ts") >= F.col("p.ts") - F.expr(f"INTERVAL {bound}"))
        & (F.col("s.ts") <= F.col("p.ts") + F.expr(f"INTERVAL {bound}"))
    )
    if salted:
        cond = cond & (F.col("s._salt") == F.col("p._salt"))
    return s.join(p, cond, "inner").select(
        *[F.col(f"s.{c}").alias(c) for c in ("amount", "name")],
        *[F.col(f"p.{c}").alias(c) for c in ("age", "id", "namePerson", "versionNumber")],
        F.col("s.partition").alias("salary_partition"),
        F.col("s.offset").alias("salary_offset"),
        F.col("p.partition").alias("person_partition"),
        F.col("p.offset").alias("person_offset"),
        F.col("s.ts").alias("salary_time"),
        F.col("p.ts").alias("person_time"),
    )


def join_fanout_by_name(persons: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per name on both sides: records per side and the pairs the many-to-many join yields.

    Both sides are counted per name before joining, so a hot name is a
    single row by the time it reaches the join.
    """
    pc = persons.where(F.col("namePerson").isNotNull()).groupBy(F.col("namePerson").alias("name")).agg(
        F.count(F.lit(1)).alias("person_records")
    )
    sc = salaries.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("salary_records"))
    return pc.join(sc, "name").select(
        "name",
        "person_records",
        "salary_records",
        (F.col("person_records") * F.col("salary_records")).alias("pairs"),
    )


def top_salary_per_name(salaries: DataFrame, persons: DataFrame) -> DataFrame:
    """Per joined name, the join row with the largest amount, ties by salary then person position.

    The order ranks a pair by its salary first and its person second, so the
    top row pairs the name's best salary with its first person. Each side is
    reduced to one row per name before the join, and the m x n pairs of a
    name are never built.
    """
    best_salary = first_by_order(
        salaries.where(F.col("name").isNotNull()),
        ["name"],
        [-F.col("amount"), F.col("partition"), F.col("offset")],
        ["amount", "partition", "offset"],
    )
    first_person = first_by_order(
        persons.where(F.col("namePerson").isNotNull()),
        ["namePerson"],
        [F.col("partition"), F.col("offset")],
        ["partition", "offset", "age", "id", "versionNumber"],
    )
    s = best_salary.alias("s")
    p = first_person.alias("p")
    return s.join(p, F.col("s.name") == F.col("p.namePerson")).select(
        F.col("s.amount").alias("amount"),
        F.col("s.name").alias("name"),
        F.col("p.age").alias("age"),
        F.col("p.id").alias("id"),
        F.col("p.namePerson").alias("namePerson"),
        F.col("p.versionNumber").alias("versionNumber"),
        F.col("s.partition").alias("salary_partition"),
        F.col("s.offset").alias("salary_offset"),
        F.col("p.partition").alias("person_partition"),
        F.col("p.offset").alias("person_offset"),
    )


def _null_safe(left_alias: str, right_alias: str, left_keys: Sequence[str], right_keys: Sequence[str]):
    cond = None
    for a, b in zip(left_keys, right_keys):
        part = F.col(f"{left_alias}.{a}").eqNullSafe(F.col(f"{right_alias}.{b}"))
        cond = part if cond is None else cond & part
    return cond


def _hot_keys(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str]) -> DataFrame:
    """Keys (`_key0`, ...) with more than PAIRS_PER_TASK pairs, each with an id and the size of its grid.

    The left rows of a key are dealt over `_rows` rows of the grid, the right ones over `_cols` columns,
    so that a cell has about PAIRS_PER_TASK pairs and neither side is copied more often than needed.
    """
    names = [f"_key{i}" for i in range(len(left_keys))]
    m = left.select(*[F.col(k).alias(n) for k, n in zip(left_keys, names)]).groupBy(*names).agg(F.count(F.lit(1)).alias("_m"))
    n = right.select(*[F.col(k).alias(n) for k, n in zip(right_keys, names)]).groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_m") * F.col("_n") / PAIRS_PER_TASK
    rows = F.ceil(F.least(F.col("_m") / math.sqrt(PAIRS_PER_TASK), share))
    hot = m.alias("m").join(n.alias("n"), _null_safe("m", "n", names, names)).where(share > 1)
    return hot.select(*[F.col(f"m.{k}") for k in names], F.monotonically_increasing_id().alias("_hot"),
                      rows.alias("_rows"), F.ceil(share / rows).alias("_cols"))


def _dealt(side: DataFrame, keys: Sequence[str], hot: DataFrame, spread: str) -> DataFrame:
    """The rows of hot keys, dealt evenly over the `spread` (`_rows` or `_cols`) of their key's grid.

    They are stored, so that a repeated task finds each row in the same place.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    found = side.alias("s").join(hot.alias("h"), _null_safe("s", "h", keys, names))
    place = F.pmod(F.monotonically_increasing_id(), F.col(f"h.{spread}")).alias("_place")
    return stored(found.select("s.*", "h._hot", "h._rows", "h._cols", place), "hot_key_rows")


def _join_hot(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
              hot: DataFrame, cells: int) -> DataFrame:
    """All pairs of the hot keys' rows (sides `l` and `r`), each made in one cell of its key's grid."""
    l = _dealt(left, left_keys, hot, "_rows")
    r = _dealt(right, right_keys, hot, "_cols")
    across = F.transform(F.sequence(F.lit(0), F.col("_cols") - 1), lambda i: F.col("_place") * F.col("_cols") + i)
    down = F.transform(F.sequence(F.lit(0), F.col("_rows") - 1), lambda i: i * F.col("_cols") + F.col("_place"))
    # A given number of partitions is kept; by their few bytes, cells would be put together again.
    l = l.withColumn("_cell", F.explode(across)).repartition(cells, "_hot", "_cell").alias("l")
    r = r.withColumn("_cell", F.explode(down)).repartition(cells, "_hot", "_cell").alias("r")
    return l.join(r, (F.col("l._hot") == F.col("r._hot")) & (F.col("l._cell") == F.col("r._cell")))


def left_join_composite(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    right_cols: Sequence[str],
    flag: str = "has_vehicle",
    right_unique: bool = False,
) -> DataFrame:
    """Left outer join on a multi-part key with null-safe equality on each part.

    Every left row survives; it gets one row per matching right row, or one
    row with null right columns. `flag` tells the two apart even when the
    matched right row is itself all nulls.

    With `right_unique` (one right row per key) this is a plain left outer
    join, where AQE can split a skewed left side. Otherwise a key may hold a
    large share of the right rows, which AQE cannot split in a left outer
    join; the join is then built as an inner join (whose skewed partitions
    AQE splits on either side) plus the left rows whose key has no right
    row at all, found by an anti join against the right side's distinct keys.

    Few rows can still make many pairs, which AQE does not see. So the pairs of
    each key are counted first, and keys with more than PAIRS_PER_TASK are
    joined apart, over as many tasks as their pairs need.
    """
    l = left.alias("l")
    left_out = [F.col(f"l.{c}").alias(c) for c in left.columns]
    if right_unique:
        marked = right.select(*right_keys, *[c for c in right_cols if c not in right_keys], F.lit(True).alias("_present"))
        joined = l.join(marked.alias("r"), _null_safe("l", "r", left_keys, right_keys), "left")
        return joined.select(
            *left_out,
            F.col("r._present").isNotNull().alias(flag),
            *[F.col(f"r.{c}").alias(c) for c in right_cols],
        )
    r = right.select(*right_keys, *[c for c in right_cols if c not in right_keys]).alias("r")
    pair_out = [*left_out, F.lit(True).alias(flag), *[F.col(f"r.{c}").alias(c) for c in right_cols]]
    hot = stored(_hot_keys(left, right, left_keys, right_keys), "hot_keys")
    cells = hot.agg(F.sum(F.col("_rows") * F.col("_cols"))).first()[0]
    if cells:
        cold = l.join(hot.alias("h"), _null_safe("l", "h", left_keys, [f"_key{i}" for i in range(len(left_keys))]), "left_anti")
        matched = cold.join(r, _null_safe("l", "r", left_keys, right_keys), "inner").select(*pair_out).unionByName(
            _join_hot(left, r, left_keys, right_keys, hot, cells).select(*pair_out)
        )
    else:
        matched = l.join(r, _null_safe("l", "r", left_keys, right_keys), "inner").select(*pair_out)
    keys = right.select(*right_keys).distinct().alias("k")
    types = dict(right.dtypes)
    unmatched = l.join(keys, _null_safe("l", "k", left_keys, right_keys), "left_anti").select(
        *left_out, F.lit(False).alias(flag), *[F.lit(None).cast(types[c]).alias(c) for c in right_cols]
    )
    return matched.unionByName(unmatched)


def keep_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
) -> DataFrame:
    """One whole row per key: the one with the smallest `order_col`, nulls last.

    Rows tied on `order_col` are expected to be identical; remaining columns
    break the tie so the choice is unique either way.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    order = [F.col(order_col).isNull(), F.col(order_col), *[F.col(c) for c in rest]]
    kept = first_by_order(df, list(keys), order, [order_col, *rest])
    return kept.select(*df.columns)


def left_join_first_match(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    order_col: str,
    right_cols: Sequence[str],
    flag: str = "has_vehicle",
) -> DataFrame:
    """Enrich each left row with at most one right row of its key, keeping the left row count.

    The right side is first reduced to one row per key (smallest `order_col`),
    then left-joined with null-safe key equality.
    """
    kept = keep_first_per_key(right, right_keys, order_col)
    return left_join_composite(left, kept, left_keys, right_keys, right_cols, flag, right_unique=True)
