"""Prepare a text collection for training in five stages.

Each stage takes (spark, docs, sf_dir), where docs has the columns of `documents` and sf_dir is
the folder of the other tables, and returns the documents that go on. `run` stores every stage's
result in the shared work folder, so that a failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.decontaminate import find_contamination
from logweave.llm.jobs import table
from logweave.llm.line_frequency import judge_documents
from logweave.llm.mixing import document_rates
from logweave.llm.near_duplicates import near_duplicate_groups
from logweave.llm.staging import quoted, staged
from logweave.llm.suffix_repeats import remove_repeats


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    gone = staged(ids.select(F.col("doc_id").alias("_gone")), "removed_documents")
    return docs.join(gone.hint("merge"), docs.doc_id.eqNullSafe(gone._gone), "left_anti")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; rows that share an id go together."""
    return _without(docs, judge_documents(docs).where(~F.col("kept")).select("row.doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    return _without(docs, near_duplicate_groups(docs).where(~F.col("kept")))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without text that repeats earlier text; those left blank go.

    A character that a cut leaves incomplete goes too.
    """
    kept = F.col("kept").cast("string")
    whole = F.translate(F.make_valid_utf8(kept), "�", "")
    text = F.when(F.col("n_removed") > 0, whole).otherwise(kept)
    cut = remove_repeats(docs).where((F.col("n_removed") == 0) | (F.trim(whole) != ""))
    columns = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length(whole)).otherwise(F.col("row.n_chars"))}
    return cut.select(*[columns.get(c, F.col(f"row.{quoted(c)}")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return _without(docs, find_contamination(docs, table(spark, sf_dir, "benchmark")).where("contaminated"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the final mix, with their rate and the number of copies to train on.

    Columns of these names that the documents have already are replaced.
    """
    rates = document_rates(docs, table(spark, sf_dir, "labels")).where("copies > 0")
    rates = staged(rates.select(F.col("doc_id").alias("_id"), "rate", "copies").dropDuplicates(["_id"]), "document_rates")
    docs = docs.drop("rate", "copies")
    return docs.join(rates.hint("merge"), docs.doc_id.eqNullSafe(rates._id)).drop("_id")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", drop_contaminated),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline_stage")
    return docs
