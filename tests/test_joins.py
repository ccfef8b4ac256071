"""Joins: keyed batch rows, null-key rules and the name join's edge cases."""

from pyspark.sql import functions as F

from logweave.operators import joins, records
from logweave.sources.log import stream_archived_log
from logweave.streaming.runner import SinkPaths, drain_to_files
from tests.helpers import log_rows, write_log

# Every person, vehicle and name in this file is made up for the tests.
PERSONS = "name string, age int, version int, orderId string"
VEHICLES = "vehicleName string, carVersion int, orderId string"


def people(spark, rows):
    return spark.createDataFrame(rows, PERSONS)


def vehicles(spark, rows):
    return spark.createDataFrame(rows, VEHICLES)


def enrich(left, right):
    return joins.left_join_first_match(
        left, right, ["orderId", "version"], ["orderId", "carVersion"], "vehicleName", ["vehicleName", "carVersion"]
    )


def fleet(spark):
    """Order 40 version 7 has three vehicles, one of them twice; order 41 has none; order 50 has no person."""
    p = people(spark, [("Ona", 33, 7, "40"), ("Pim", 58, 7, "40"), ("Ria", 21, 1, "41")])
    v = vehicles(spark, [("tug", 7, "40"), ("barge", 7, "40"), ("tug", 7, "40"), ("ferry", 7, "40"), ("kayak", 1, "50"), ("skiff", 8, "40")])
    return p, v


def test_each_person_gets_the_first_vehicle_of_the_key(spark):
    p, v = fleet(spark)
    got = sorted((r.name, r.vehicleName) for r in enrich(p, v).select("name", "vehicleName").collect())
    assert got == [("Ona", "barge"), ("Pim", "barge"), ("Ria", None)]
    kept = joins.keep_first_per_key(v, ["orderId", "carVersion"], "vehicleName")
    assert sorted(r.vehicleName for r in kept.collect()) == ["barge", "kayak", "skiff"]


def test_left_join_keeps_every_match(spark):
    p, v = fleet(spark)
    out = joins.left_join_composite(p, v, ["orderId", "version"], ["orderId", "carVersion"], ["vehicleName"])
    # Two persons with four vehicle rows each, and one without any.
    assert out.count() == 2 * 4 + 1


def test_a_key_with_many_pairs_is_joined_in_several_tasks(spark):
    n = 3000
    ids = spark.range(n + 2).withColumn("key", F.when(F.col("id") >= n, F.col("id").cast("string")))
    p = ids.select("key", F.lit(1).alias("version"), F.col("id").alias("person"))
    v = ids.where(f"id <= {n}").select("key", F.lit(1).alias("version"), F.col("id").alias("vehicle"))
    out = joins.left_join_composite(p, v, ["key", "version"], ["key", "version"], ["vehicle"])
    tasks = out.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64("person", "vehicle").cast("decimal(38,0)")).alias("digest")
    ).collect()
    assert sum(t.rows for t in tasks) == n * n + 2 and max(t.rows for t in tasks) < n * n / 2
    pairs = spark.range(n).crossJoin(spark.range(n).toDF("vehicle")).union(spark.createDataFrame([(n, n), (n + 1, None)], "id long, vehicle long"))
    assert sum(t.digest for t in tasks) == pairs.agg(F.sum(F.xxhash64("id", "vehicle").cast("decimal(38,0)"))).first()[0]


def test_null_key_parts_match_and_absent_differs_from_all_null(spark):
    p = people(spark, [("a", 1, 1, None), ("b", 2, None, None), ("c", 3, 7, "9")])
    v = vehicles(spark, [("x", 1, None), (None, None, None)])
    rows = {r.name: r for r in enrich(p, v).collect()}
    assert rows["a"].has_vehicle and rows["a"].vehicleName == "x"
    assert rows["b"].has_vehicle and rows["b"].vehicleName is None
    assert not rows["c"].has_vehicle


def test_empty_right_side_keeps_every_left_row(spark):
    p = people(spark, [("a", 1, 1, "1"), ("a", 1, 1, "1"), ("b", 2, 2, None)])
    out = enrich(p, vehicles(spark, []))
    assert out.count() == 3 and out.where("has_vehicle").count() == 0


def test_keep_first_prefers_a_name_over_null(spark):
    v = vehicles(spark, [(None, 1, "1"), ("z", 1, "1"), ("b", 1, "1"), (None, 2, "1")])
    kept = {(r.orderId, r.carVersion): r.vehicleName for r in joins.keep_first_per_key(v, ["orderId", "carVersion"], "vehicleName").collect()}
    assert kept == {("1", 1): "b", ("1", 2): None}


def name_log(spark):
    return log_rows(spark, [
        ("payroll", 0, 1, b"Ann"), ("payroll", 1, 2, b"Ann"),
        ("people", 0, 10, b"Ann"), ("people", 0, 11, b"Ann"), ("people", 1, 12, b"Ann"),
        ("people", 1, 13, b"ann"), ("payroll", 0, 3, None), ("people", 0, 14, None),
        ("payroll", 0, 4, b""), ("people", 0, 15, b""),
        ("payroll", 0, 1, b"Ann"),  # a repeated copy of a record
    ])


def test_name_join_semantics(spark):
    log = name_log(spark)
    out = joins.join_salaries_to_persons(records.salary_records(log), records.person_records(log))
    assert tuple(out.columns) == joins.PERSON_SALARY_COLUMNS
    names = sorted(r.name for r in out.collect())
    assert names == [""] + ["Ann"] * 6


def test_salting_hot_names_gives_the_same_pairs(spark):
    log = name_log(spark)
    s, p = records.salary_records(log), records.person_records(log)
    plain = joins.join_salaries_to_persons(s, p)
    salted = joins.join_salaries_to_persons(s, p, hot_names=["Ann"], salt_buckets=3)
    assert sorted(plain.collect()) == sorted(salted.collect())


def test_stream_join_across_micro_batches_emits_each_pair_once(spark, run_dir):
    first = log_rows(spark, [("payroll", 0, 1, b"Bo"), ("people", 0, 1, b"Bo")])
    second = log_rows(spark, [("payroll", 0, 2, b"Bo"), ("people", 0, 2, b"Bo"), ("people", 0, 3, b"Bo")])
    write_log(first, f"{run_dir}/log/a")
    write_log(second, f"{run_dir}/log/b")
    stream = stream_archived_log(spark, f"{run_dir}/log/*", max_files_per_trigger=1)
    joined = joins.join_salaries_to_persons(records.salary_records(stream), records.person_records(stream))
    out = drain_to_files(spark, joined, SinkPaths.under(run_dir))
    pairs = [(r.salary_offset, r.person_offset) for r in out.collect()]
    assert len(pairs) == 6 and len(set(pairs)) == 6


def test_sql_join_resolves_column_names_ignoring_case(spark):
    log = name_log(spark)
    s, p = records.salary_records(log), records.person_records(log)
    assert sorted(joins.sql_join_salaries_to_persons(spark, s, p).collect()) == sorted(
        joins.join_salaries_to_persons(s, p).collect()
    )


def test_join_then_filter_plans_an_equi_join(spark):
    log = name_log(spark)
    out = joins.join_then_filter(records.person_records(log), records.raw_payloads(log))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert out.count() == 7


def test_top_salary_per_name_matches_brute_force(spark):
    log = name_log(spark)
    s, p = records.salary_records(log), records.person_records(log)
    full = joins.join_salaries_to_persons(s, p).collect()
    best = {}
    for r in full:
        key = (-r.amount, r.salary_partition, r.salary_offset, r.person_partition, r.person_offset)
        if r.name not in best or key < best[r.name][0]:
            best[r.name] = (key, r)
    assert sorted(r for _, r in best.values()) == sorted(joins.top_salary_per_name(s, p).collect())


def test_time_bounded_join_bounds_are_inclusive(spark):
    log = log_rows(spark, [
        ("payroll", 0, 1, b"C", None, 0), ("people", 0, 1, b"C", None, 3600), ("people", 0, 2, b"C", None, 3601),
    ])
    s = records.topic_records(log, "payroll", ("value", "timestamp")).select(
        "partition", "offset", F.lit(1).alias("amount"), F.col("value").cast("string").alias("name"), F.col("timestamp").alias("ts"))
    p = records.topic_records(log, "people", ("value", "timestamp")).select(
        "partition", "offset", F.lit(1).alias("age"), F.lit("id").alias("id"),
        F.col("value").cast("string").alias("namePerson"), F.lit(1).alias("versionNumber"), F.col("timestamp").alias("ts"))
    assert [r.person_offset for r in joins.time_bounded_join(s, p).collect()] == [1]


def test_fanout_counts_pairs(spark):
    log = name_log(spark)
    out = {r.name: r for r in joins.join_fanout_by_name(records.person_records(log), records.salary_records(log)).collect()}
    assert out["Ann"].pairs == 6 and out[""].pairs == 1 and "ann" not in out


def test_hot_names_are_the_frequent_ones(spark):
    names = spark.createDataFrame([("Ann",)] * 30 + [("Bo",)] * 3 + [(None,)] * 50 + [(f"n{i}",) for i in range(67)], "name string")
    assert joins.find_hot_names(names, "name", min_share=0.1) == ["Ann"]
    assert joins.find_hot_names(names, "name", min_share=0.02) == ["Ann", "Bo"]
    assert joins.find_hot_names(names.where("name IS NULL"), "name") == []


def test_salted_sql_and_time_bounded_joins_give_the_same_pairs(spark):
    log = name_log(spark)
    s, p = records.salary_records(log), records.person_records(log)
    plain = sorted(joins.sql_join_salaries_to_persons(spark, s, p).collect())
    assert sorted(joins.sql_join_salaries_to_persons(spark, s, p, ["Ann"], 4).collect()) == plain
    st = records.topic_records(log, "payroll", ("value", "timestamp")).select(
        "partition", "offset", F.lit(1).alias("amount"), F.col("value").cast("string").alias("name"), F.col("timestamp").alias("ts"))
    pt = records.topic_records(log, "people", ("value", "timestamp")).select(
        "partition", "offset", F.lit(1).alias("age"), F.lit("id").alias("id"),
        F.col("value").cast("string").alias("namePerson"), F.lit(1).alias("versionNumber"), F.col("timestamp").alias("ts"))
    assert sorted(joins.time_bounded_join(st, pt, hot_names=["Ann"], salt_buckets=4).collect()) == sorted(
        joins.time_bounded_join(st, pt).collect()
    )


def test_dropping_copies_inside_the_join_shuffle(spark, run_dir):
    from logweave.plans.stream_joins import person_salary_join_of
    from logweave.sources.log import stream_archived_log
    from logweave.streaming.runner import SinkPaths, drain_to_files
    from tests.helpers import write_log

    log = name_log(spark)
    expect = sorted(joins.join_salaries_to_persons(records.salary_records(log), records.person_records(log)).collect())
    for salting in ({}, {"hot_names": ["Ann"], "salt_buckets": 3}):
        assert sorted(person_salary_join_of(log, **salting).collect()) == expect
    write_log(log, f"{run_dir}/in/a")
    stream = stream_archived_log(spark, f"{run_dir}/in/a")
    streamed = drain_to_files(spark, person_salary_join_of(stream, hot_names=["Ann"], salt_buckets=3), SinkPaths.under(run_dir))
    assert sorted(streamed.collect()) == expect
