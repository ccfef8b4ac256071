"""Row callbacks, text lines and console output."""
from logweave.sinks.files import write_text_lines
from logweave.sinks.rows import for_each_row
from logweave.sources.log import stream_archived_log
from logweave.streaming.runner import run_to_end
from tests.helpers import log_rows, write_log


# Rows built here are made up for the tests.


def test_row_callback_sees_every_row_once_batch_and_stream(spark, run_dir):
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(row["offset"])

    df = log_rows(spark, [("t", 0, o, b"v") for o in range(1, 11)])
    for_each_row(df, count)
    assert seen.value == sum(range(1, 11))
    write_log(df, f"{run_dir}/in/a")
    streamed = spark.sparkContext.accumulator(0)

    def count_stream(row):
        streamed.add(1)

    run_to_end(for_each_row(stream_archived_log(spark, f"{run_dir}/in/a"), count_stream, f"{run_dir}/chk"))
    assert streamed.value == 10


def test_text_lines_round_trip(spark, run_dir):
    df = spark.createDataFrame([("a\nb",), ("c",)], "line string")
    write_text_lines(df, "line", f"{run_dir}/txt")
    assert sorted(r.value for r in spark.read.text(f"{run_dir}/txt").collect()) == ["a", "b", "c"]
