"""Run one job from the command line and store its result.

    spark-submit --py-files logweave.zip logweave/__main__.py JOB TABLES_DIR OUTPUT [--format parquet]
    python -m logweave JOB TABLES_DIR OUTPUT

JOB is the name of a job function in `logweave.plans` (for example
person_salary_stream_join or offset_gap_report); TABLES_DIR holds the input
tables as <name>.parquet; the result is written to OUTPUT, which must not
exist yet.
Settings come from the submitting command; unset ones from
`logweave.session.recommended_conf`, except the shuffle partition count,
which is kept unless --shuffle-partitions is given.
"""

from __future__ import annotations

import argparse
import sys

from logweave.plans import archive, exports, log_reports, offsets, orders, records, stream_joins, watch

JOB_MODULES = (stream_joins, exports, orders, offsets, log_reports, records, archive, watch)


def find_job(name: str):
    """The job function called `name` in the plan modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave", description="Run one logweave job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument(
        "--shuffle-partitions",
        type=int,
        default=None,
        help="shuffle (and stream state) partitions; by default the session's setting is kept",
    )
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from logweave.session import recommended_conf

    spark = SparkSession.builder.appName(f"logweave-{args.job}").getOrCreate()
    explicit = spark.conf.getAll
    wanted = recommended_conf(args.shuffle_partitions or 1)
    if args.shuffle_partitions is None:
        wanted.pop("spark.sql.shuffle.partitions")
    for key, value in wanted.items():
        if key == "spark.sql.shuffle.partitions" or key not in explicit:
            spark.conf.set(key, value)
    result = find_job(args.job)(spark, args.tables_dir)
    result.write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
