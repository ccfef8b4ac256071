"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from logweave.plans import orders, stream_joins
from tests.conftest import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    """Plans without AQE or automatic broadcasts, so shuffles show as planned."""
    keys = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_topic_filter_and_columns_reach_the_scan(static_plans):
    spark = static_plans
    plan = physical(stream_joins.person_salary_batch_join(spark, data_dir("sf0.01")))
    assert "EqualTo(topic,people)" in plan and "EqualTo(topic,payroll)" in plan
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "timestamp" not in schema and "key:" not in schema


def test_salted_join_shuffles_each_side_once(static_plans):
    spark = static_plans
    log = stream_joins.log_batch(spark, data_dir("sf0.01"))
    plan = physical(stream_joins.person_salary_join_of(log, hot_names=["x"], salt_buckets=4))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    assert len(exchanges) == 2
    assert all(kind == "hashpartitioning" and "_salt" in cols for kind, cols in exchanges)


def test_keep_first_combines_before_the_shuffle(static_plans):
    plan = physical(orders.first_row_per_key(static_plans, data_dir("sf0.01")))
    assert "partial_min" in plan


def test_raw_payload_joins_shuffle_each_side_once(static_plans):
    from logweave.plans import stream_joins as jobs

    for job in (jobs.raw_payload_person_join, jobs.join_where_filter):
        plan = physical(job(static_plans, data_dir("sf0.01")))
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2, job.__name__
