"""Score document quality from text statistics, learnt from labelled documents.

Random Fourier features approximate a Gaussian kernel over the statistics. Each partition sums
its share of the normal equations, whose solution gives ridge scores; isotonic regression then
turns scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.hashing import text_blocks
from logweave.llm.staging import staged
from logweave.llm.statistics import CAPITALS, DIGITS, STOPS, again, count_texts, per_text

FEATURES, RIDGE, SEED = 192, 1e-3, 7
SCORE_BINS = 512
STATISTICS = 12


def _statistics(block) -> np.ndarray:
    c = count_texts(block)
    n, size = np.maximum(c.n_words, 1), np.maximum(np.diff(block.ends), 1)
    text = np.repeat(np.arange(len(n)), c.n_words)
    lines = np.bincount(c.lines.text, minlength=len(n))
    return np.stack([
        np.log1p(c.n_words), c.word_chars / n, c.n_symbols / n, c.n_dup_lines / np.maximum(lines, 1),
        c.n_repeat_words / n, per_text(STOPS[block.data], block.ends) / n, per_text(DIGITS[block.data], block.ends) / n,
        per_text(CAPITALS[block.data], block.ends) / n, np.log1p(lines), n / np.maximum(lines, 1) / 50,
        np.bincount(text[again(text, c.words.hashes)[1]], minlength=len(n)) / n,
        per_text(block.data > 127, block.ends) / size,
    ], axis=1)


def text_statistics(column: pa.Array) -> np.ndarray:
    """STATISTICS figures for each text of a column; a null text counts as empty."""
    return np.concatenate([np.zeros((0, STATISTICS)), *map(_statistics, text_blocks(column))])


def word_counts(statistics: np.ndarray) -> np.ndarray:
    return np.rint(np.expm1(statistics[:, 0])).astype(np.int64)


def described(documents: DataFrame) -> DataFrame:
    """The columns of `documents` but its text, and the statistics of each text."""
    light = [c for c in documents.columns if c != "text"]

    def describe(batches):
        for batch in batches:
            found = text_statistics(batch.column("text"))
            offsets = pa.array(np.arange(len(found) + 1) * STATISTICS, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, light), lists], names=[*light, "statistics"])

    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in documents.schema if f.name != "text")
    return documents.mapInArrow(describe, f"{kinds}statistics array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), STATISTICS)


@dataclass
class QualityModel:
    """Scaling, random features, weights and calibration; `levels` holds a probability by score bin."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        turn = rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS / 2)
        shift = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ turn + shift)
        return np.concatenate([waves, np.ones((len(statistics), 1))], axis=1)

    def bins(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.features(statistics) @ self.weights
        return np.clip((raw + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(np.int64)

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return self.levels[self.bins(statistics)]


def summed(df: DataFrame, per_batch) -> np.ndarray | None:
    """Sum of `per_batch(batch)`, an array of fixed size, over all batches; partitions meet in two steps."""

    def own(batches):
        total = None
        for b in batches:
            if b.num_rows:
                part = per_batch(b)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    def joined(batches):
        parts = [np.frombuffer(x, np.float64) for b in batches for x in b.column("part").to_pylist()]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tobytes()], pa.binary())], names=["part"])

    parts = df.mapInArrow(own, "part binary")
    groups = max(1, int(df.rdd.getNumPartitions() ** 0.5))
    rows = parts.repartition(groups).mapInArrow(joined, "part binary").collect()
    return np.sum([np.frombuffer(r.part, np.float64) for r in rows], axis=0) if rows else None


def isotonic(hits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing rates closest to hits / counts; bins without rows take their neighbour's."""
    blocks: list[list[float]] = []
    for hit, count in zip(hits, counts, strict=True):
        blocks.append([hit, count, 1])
        while len(blocks) > 1 and (blocks[-1][1] == 0 or blocks[-2][1] == 0
                                   or blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]):
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(n), h / c if c else 0.5) for h, c, n in blocks])


def fit(train: DataFrame) -> QualityModel:
    """Learn from rows of statistics and quality (0 to 1). Without any row every score is 0.5."""

    def moments(b):
        x = matrix(b.column("statistics"))
        return np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)])

    sums = summed(train, moments)
    plain = np.zeros(FEATURES + 1)
    if sums is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), plain, np.full(SCORE_BINS, 0.5))
    mean = sums[1 : STATISTICS + 1] / sums[0]
    scale = np.sqrt(np.maximum(sums[STATISTICS + 1 :] / sums[0] - mean**2, 1e-6))
    model = QualityModel(mean, scale, plain, np.zeros(SCORE_BINS))

    def equations(b):
        z, y = model.features(matrix(b.column("statistics"))), b.column("quality").to_numpy()
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    sums = summed(train, equations)
    size = FEATURES + 1
    gram = sums[: size * size].reshape(size, size)
    fitted = QualityModel(mean, scale, np.linalg.solve(gram + RIDGE * gram[-1, -1] / FEATURES * np.eye(size), sums[size * size :]), plain)

    def histogram(b):
        at, y = fitted.bins(matrix(b.column("statistics"))), b.column("quality").to_numpy()
        return np.concatenate([np.bincount(at, y, SCORE_BINS), np.bincount(at, minlength=SCORE_BINS)])

    found = summed(train, histogram)
    fitted.levels = isotonic(found[:SCORE_BINS], found[SCORE_BINS:])
    return fitted


def scored(described_documents: DataFrame, model: QualityModel) -> DataFrame:
    """The described documents with `score`, the probability that a document's quality label is 1."""
    columns = described_documents.columns

    def score(batches):
        for b in batches:
            scores = model.probability(matrix(b.column("statistics")))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(scores)], names=[*columns, "score"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in described_documents.schema)
    return described_documents.mapInArrow(score, f"{kinds}, score double")


def held_out() -> F.Column:
    """Whether a document's id puts it among the quarter whose labels are never learnt from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) for every document.

    A quarter of the documents, chosen by the checksum of their id, is held out: their labels are
    never learnt from, so that they can measure the model. Null ids are not held out. Null labels
    are left out and repeated ones averaged.
    """
    facts = staged(described(documents.select(F.col("doc_id").cast("long"), "text")), "text_statistics")
    known = labels.where("quality is not null").where(~held_out()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.avg(F.col("quality").cast("double")).alias("quality"))
    model = fit(staged(facts.join(known, "doc_id").select("statistics", "quality"), "labelled"))
    return scored(facts, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
