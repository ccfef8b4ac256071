"""Quality rules: basic counts of each text, and lines that one source repeats across its documents.

A line is boilerplate if it stands in many documents of its source, in differing surroundings, or
belongs to a block of lines that does: inside a repeated notice, each line has the same neighbours.
Copies of a document repeat its lines too, but between the same neighbours, so copying alone
never makes a document's lines boilerplate. Documents that consist mostly of boilerplate go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.hashing import text_blocks
from logweave.llm.near_duplicates import connected
from logweave.llm.statistics import count_texts
from logweave.llm.staging import quoted, staged, with_row

# A line is above the limit in at least LEAST_DOCUMENTS documents and 1 of LINE_SHARE of its source.
LEAST_DOCUMENTS, LINE_SHARE = 10, 100
LEAST_WORDS, MOST_REPEATED = 50, 50

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
LINES = "lines array<struct<line: long, first: boolean, words: int>>"


def _counted(batches):
    for batch in batches:
        parts, numbers = [], []
        for block in text_blocks(batch.column("text")):
            counts = count_texts(block)
            numbers.append([counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, counts.n_repeat_words])
            lines = counts.lines
            order = np.lexsort((lines.key, lines.text))
            first = np.ones(len(order), bool)
            first[order[1:]] = (np.diff(lines.text[order]) != 0) | (lines.key[order][1:] != lines.key[order][:-1])
            offsets = np.searchsorted(lines.text, np.arange(len(counts.n_words) + 1))
            items = pa.StructArray.from_arrays(
                [lines.key.view(np.int64), pa.array(first), (lines.last - lines.first).astype(np.int32)],
                names=["line", "first", "words"])
            parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items))
        if parts:
            columns = np.concatenate(numbers, axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, columns), pa.concat_arrays(parts)],
                names=["row", *(c.split()[0] for c in COUNTS.split(", ")), "lines"])


def _boilerplate(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """source and line of the frequent lines in differing surroundings, and of the blocks they belong to.

    Each document counts once per line, where the line first stands in it. Two lines belong to one
    block if one follows the other in more than half of the documents of either.
    """
    places = lines.where("first").groupBy("source", "line", "seen", "previous", "next").agg(F.count(F.lit(1)).alias("n"))
    places = staged(places, "line_surroundings")
    varied = places.groupBy("source", "line", "seen").agg(F.count(F.lit(1)).alias("places")).where("places * 2 > seen")
    node = F.xxhash64("source", "line")
    follows = places.groupBy("source", "line", "seen", "next").agg(F.sum("n").alias("n")).where("n * 2 > seen")
    after = frequent.select("source", F.col("line").alias("next"), F.col("seen").alias("next_seen"))
    links = follows.join(after, ["source", "next"]).where("n * 2 > next_seen").select(node.alias("a"), F.xxhash64("source", "next").alias("b"))
    blocks = connected(links, "line_blocks").toDF("node", "block")
    # `connected` leaves out the smallest member of each component.
    block = F.coalesce("block", "node")
    found = varied.select(node.alias("node")).join(blocks, "node", "left").select(block.alias("block")).distinct()
    known = frequent.select("source", "line", node.alias("node")).join(blocks, "node", "left").select("source", "line", block.alias("block"))
    return staged(known.join(found, "block", "left_semi").select("source", "line"), "common_lines")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Each row of `documents` (doc_id, text, source and any others) without its text as `row`, with its counts and verdict.

    base_failed: under 50 words, or more than half of the words in phrases that the text repeats.
    kept: neither that nor depleted, which means that less than half of the words stand outside
    boilerplate lines. A null text has no words; documents without a source form one source.
    """
    light = documents.select(F.struct(*[quoted(c) for c in documents.columns if c != "text"]).alias("row"), "text")
    counted = light.mapInArrow(_counted, with_row(light.schema["row"].dataType, f"{COUNTS}, {LINES}"))
    counted = staged(counted.withColumn("number", F.monotonically_increasing_id()), "line_counts")
    source = F.coalesce(F.col("row.source").cast("string"), F.lit("")).alias("source")
    placed = F.transform("lines", lambda l, i: F.struct(
        l["line"].alias("line"), l["first"].alias("first"), l["words"].alias("words"),
        F.get("lines", i - 1)["line"].alias("previous"), F.get("lines", i + 1)["line"].alias("next")))
    lines = counted.select("number", source, F.explode(placed).alias("l")).select("number", "source", "l.*")
    sizes = counted.groupBy(source).agg(F.count(F.lit(1)).alias("documents"))
    seen = counted.select(source, F.explode("lines").alias("l")).where("l.first").groupBy("source", "l.line").agg(F.count(F.lit(1)).alias("seen"))
    frequent = seen.where(F.col("seen") >= LEAST_DOCUMENTS).join(sizes, "source").where(F.col("seen") * LINE_SHARE >= F.col("documents"))
    frequent = staged(frequent.select("source", "line", "seen"), "frequent_lines")
    lines = staged(lines.join(frequent, ["source", "line"]), "frequent_line_places")
    removed = lines.join(_boilerplate(lines, frequent), ["source", "line"]).groupBy("number").agg(F.sum("words").alias("boilerplate"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    boilerplate = F.coalesce("boilerplate", F.lit(0))
    out = counted.join(removed, "number", "left")
    return out.select("row", *[c.split()[0] for c in COUNTS.split(", ")], failed.alias("base_failed"),
                      (~failed & (2 * boilerplate <= F.col("n_words"))).alias("kept"), boilerplate.alias("n_boilerplate_words"))
