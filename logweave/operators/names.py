"""Reconciling the names of two topics in a cleaned form."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.decode import is_utf8
from logweave.operators.records import PERSON_TOPIC, SALARY_TOPIC, topic_records

# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def clean_name(name: str) -> str:
    """Lower case, accents composed, each run of white space one space, none at the ends."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", name.lower())).strip(" ")


def _cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(name=[clean_name(n) for n in batch["name"]])


def reconcile_names(log: DataFrame) -> DataFrame:
    """Per cleaned name: its records among persons and salaries, the pairs they make, and how many
    of these have equal payloads.

    Payloads are counted before they are cleaned, so the Python function sees each spelling once
    and a frequent name is one row. Null payloads, invalid UTF-8 and empty names are left out.
    """
    sides = [topic_records(log, topic).select("value", F.lit(int(topic == PERSON_TOPIC)).alias("person"))
             for topic in (PERSON_TOPIC, SALARY_TOPIC)]
    named = sides[0].unionByName(sides[1]).where(is_utf8("value"))
    spellings = named.groupBy(F.col("value").cast("string").alias("name")).agg(
        F.sum("person").alias("people"), F.sum(1 - F.col("person")).alias("payroll"))
    cleaned = spellings.mapInPandas(_cleaned, "name string, people long, payroll long").where("name != ''")
    counted = cleaned.groupBy("name").agg(
        F.sum("people").alias("people_records"),
        F.sum("payroll").alias("payroll_records"),
        F.sum(F.col("people") * F.col("payroll")).alias("exact_pairs"),
    )
    status = F.when(F.col("payroll_records") == 0, "people_only").when(F.col("people_records") == 0, "payroll_only").otherwise("both")
    return counted.select("name", "people_records", "payroll_records",
                          (F.col("people_records") * F.col("payroll_records")).alias("pairs"), "exact_pairs", status.alias("status"))
