"""Streams read a log stored as one file, a folder of files or a folder by topic alike."""

from pyspark.sql import functions as F

from logweave.plans import stream_joins
from logweave.plans.tables import log_batch
from tests.conftest import data_dir


def test_time_bounded_join_is_whole_for_shuffled_folders(spark, run_dir):
    tables = data_dir("sf0.001")
    want = stream_joins.time_bounded_stream_join(spark, tables).count()
    log = log_batch(spark, tables).repartition(5, F.rand(3))
    log.write.parquet(f"{run_dir}/folder/log_records.parquet")
    log.write.partitionBy("topic").parquet(f"{run_dir}/topics/log_records.parquet")
    for layout in ("folder", "topics"):
        assert stream_joins.time_bounded_stream_join(spark, f"{run_dir}/{layout}").count() == want > 0
