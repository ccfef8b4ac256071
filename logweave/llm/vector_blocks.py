"""Search a table of vectors in blocks that each fit one task.

The space is divided into cells, fitted on a bounded sample. Every row belongs to one cell, and a
cell with many rows, such as copies of one vector, is dealt over several blocks. A query is sent
only to the cells that can hold an answer. Each task keeps one block at a time, builds its index
and lets the queries stream past, so neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.staging import staged

# Rows that one index holds, at most on average.
BLOCK_ROWS = 4096
# Rows that the cells are fitted on, and the largest number of cells.
SAMPLE_ROWS = 2048
MAX_CELLS = 256
MAX_TASKS = 20_000


def usable_vectors(vectors: DataFrame, largest_square: float = float("inf")) -> DataFrame:
    """Rows id, label, vector that can be compared, stored once.

    Left out are rows without an id or vector, vectors with a null or non-finite component or
    with a sum of squares of `largest_square` or more, and vectors of another length than most
    (of equally common lengths the greater counts). Of rows that share an id, that with the
    smallest label, then vector, counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    sound = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    sound = sound.where(square < largest_square) if largest_square < float("inf") else sound
    one_each = staged(sound.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    length = one_each.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return one_each.where(F.size("vector") == (length["length"] if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


@dataclass(frozen=True)
class Rows:
    """Some rows of the table, in memory."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> Rows:
        columns = (batch.column(c) for c in ("id", "label", "vector"))
        ids, labels, vectors = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns)
        return cls(ids.to_numpy(zero_copy_only=False), labels.fill_null(0).to_numpy(zero_copy_only=False), matrix(vectors))


def sample_of(vectors: DataFrame, rows: int = SAMPLE_ROWS) -> Rows:
    """A repeatable sample of at most `rows` rows."""
    return Rows.of(vectors.select("id", "label", "vector").orderBy(F.xxhash64("id"), "id").limit(rows).toArrow())


@dataclass(frozen=True)
class Cells:
    """Rows with the cell of each, and per cell its blocks and the largest distance from its centre."""

    rows: DataFrame
    parts: list[int]
    reach: np.ndarray

    @property
    def filled(self) -> np.ndarray:
        return np.array(self.parts) > 0


def deal(vectors: DataFrame, cells: int, place: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Cells:
    """Put every row into the cell that `place` names for its vector, with its distance there."""

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = place(matrix(batch.column("vector")))
            columns = [*batch.columns, pa.array(cell, pa.int32()), pa.array(far, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "cell", "far"])

    kind = vectors.schema["vector"].dataType.simpleString()
    rows = staged(vectors.select("id", "label", "vector").mapInArrow(put, f"id long, label int, vector {kind}, cell int, far double"), "cells")
    parts, reach = [0] * cells, np.zeros(cells)
    for r in rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far")).collect():
        parts[r.cell], reach[r.cell] = -(-r.n // BLOCK_ROWS), r.far
    return Cells(rows, parts, reach)


def search(
    cells: Cells,
    queries: DataFrame,
    build: Callable[[Rows], object],
    answer: Callable[[object, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """What `answer` returns for the queries in every block of their `cells`.

    `build` makes the index of one block, `answer` takes it with a batch of queries.
    """
    parts = F.lit(cells.parts or [0])
    held = cells.rows.drop("far").withColumn("part", F.pmod(F.xxhash64("id"), parts[F.col("cell")]).cast("int"))
    asked = queries.withColumn("cell", F.explode("cells")).drop("cells")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), parts[F.col("cell")] - 1)))
    both = held.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    # The work follows the number of blocks, not the bytes shuffled, so the number of tasks is set.
    tasks = min(max(sum(cells.parts), 1), MAX_TASKS)
    order = ("cell", "part", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, index = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in order])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if start == end:
                    continue
                own, run_of = tuple(keys[:2, start]), batch.slice(start, end - start)
                if own != block:
                    block, waiting, index = own, [], None
                if not keys[2, start]:
                    waiting.append(run_of)
                elif waiting:
                    index = index or build(Rows.of(pa.Table.from_batches(waiting)))
                    yield answer(index, run_of)

    return both.repartition(tasks, "cell", "part").sortWithinPartitions(*order).mapInArrow(run, schema)


def first_rows(found: DataFrame, keys: Sequence[str], order: Sequence[F.Column], k: int) -> DataFrame:
    """The first k rows of each key, with their `rank` from 1; each task sends k rows of a key at most."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
