"""Shared folders for job output, stream checkpoints and staged tables.

Jobs write under the folder the cluster names in `spark.checkpoint.dir`
(or the one set with `SparkContext.setCheckpointDir`). That folder must be
on shared storage so that checkpoints and outputs survive a lost executor
or a restarted driver. Each run takes a fresh sub-folder, so a checkpoint
is never reused by accident.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of the session, from spark.checkpoint.dir or the context's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, under the shared work root."""
    return f"{work_root(spark)}/logweave/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a result to a fresh shared folder and read it back, so that every later use sees the same rows."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def holds_files(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists and holds data; any error but a missing path is raised."""
    try:
        return bool(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).inputFiles())
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def kept_settings(spark: SparkSession, folder: str, make: Callable[[], dict]) -> dict:
    """Settings that a checkpointed query must not change when it restarts.

    The first start stores what `make` returns in `folder`; every later one gets the stored values.
    """
    if not holds_files(spark, folder):
        spark.createDataFrame([(json.dumps(make()),)], "value string").coalesce(1).write.mode("append").text(folder)
    return json.loads(spark.read.text(folder).first()[0])
