"""Approximate nearest neighbours by stable random projections in a kd-tree.

A Gaussian projection to m dimensions keeps distances in distribution: the projected square,
over the true one, follows a chi-square law with m degrees of freedom. Rows are therefore taken
in the order of their projected distance from the query and measured on the original vectors,
until a row as near as the k-th best so far would have been met already with the stated
probability.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.vector_blocks import BLOCK_ROWS, MAX_CELLS, Rows, deal, first_rows, matrix, sample_of, search, usable_vectors

# Dimensions of the projection (an even number), and the chance to have met a neighbour at the stop.
DIMENSIONS = 16
CONFIDENCE = 0.99
SEED = 11
LEAF_ROWS = 64
# Rows measured between two stopping tests.
STEP = 64
# Projected distances of equal vectors may differ by rounding.
SLACK = 1 + 1e-9

FOUND = "query long, id long, score double"


def stopping_ratio(confidence: float = CONFIDENCE, m: int = DIMENSIONS) -> float:
    """The chi-square quantile: projected square over true square that is exceeded with 1 - confidence."""

    def below(x: float) -> float:
        term, total = 1.0, 1.0
        for i in range(1, m // 2):
            term *= x / 2 / i
            total += term
        return 1 - math.exp(-x / 2) * total

    low, high = 0.0, 100.0 * m
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


def projection(length: int, m: int = DIMENSIONS) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((length, m))


class Splits:
    """A division of the projected space into boxes by medians of a sample."""

    def __init__(self, points: np.ndarray, boxes: int):
        self.steps: list[tuple[int, int, float, int]] = []
        m = points.shape[1]
        self.low, self.high = [np.full(m, -np.inf)], [np.full(m, np.inf)]
        held = [points]
        while len(held) < boxes:
            box = max(range(len(held)), key=lambda i: len(held[i]))
            own = held[box]
            width = own.max(0) - own.min(0) if len(own) > 1 else np.zeros(m)
            if not width.max() > 0:
                break
            axis = int(width.argmax())
            at = float(np.median(own[:, axis]))
            if at == own[:, axis].max():
                at = float(own[own[:, axis] < at, axis].max())
            new = len(held)
            self.steps.append((box, axis, at, new))
            held[box], upper = own[own[:, axis] <= at], own[own[:, axis] > at]
            held.append(upper)
            self.low.append(self.low[box].copy())
            self.high.append(self.high[box].copy())
            self.high[box] = self.high[box].copy()
            self.high[box][axis] = self.low[new][axis] = at

    def place(self, points: np.ndarray) -> np.ndarray:
        """The box of each point."""
        own = np.zeros(len(points), np.int64)
        for box, axis, at, new in self.steps:
            own[(own == box) & (points[:, axis] > at)] = new
        return own

    def nearest_squares(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each box."""
        return _to_boxes(points, np.array(self.low), np.array(self.high))


def _to_boxes(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    out = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        x = points[:, axis, None]
        out += np.maximum(np.maximum(low[:, axis] - x, x - high[:, axis]), 0) ** 2
    return out


class KdTree:
    """Projected rows in the leaves of a kd-tree, with the box that each leaf's rows fill."""

    def __init__(self, rows: Rows):
        self.points = rows.vectors @ projection(rows.vectors.shape[1])
        order = np.arange(len(self.points))
        self.low, self.high, self.span, self.children = [], [], [], []
        waiting = [(0, len(order), -1)]
        while waiting:
            start, end, parent = waiting.pop()
            own = self.points[order[start:end]]
            if parent >= 0:
                self.children[parent].append(len(self.low))
            node = len(self.low)
            self.low.append(own.min(0))
            self.high.append(own.max(0))
            self.span.append((start, end))
            self.children.append([])
            width = self.high[node] - self.low[node]
            if end - start > LEAF_ROWS and width.max() > 0:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(own[:, width.argmax()], middle)]
                waiting += [(start, start + middle, node), (start + middle, end, node)]
        self.points, self.ids, self.vectors = self.points[order], rows.ids[order], rows.vectors[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def by_distance(self, point: np.ndarray, to_boxes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Projected squares and positions of all rows, nearest first, in runs."""
        heap = [(to_boxes[0], 0)]
        square, at = np.zeros(0), np.zeros(0, np.int64)
        while heap:
            opened = [at]
            # Open leaves until there is a full step of rows nearer than any leaf left closed.
            while heap and sum(map(len, opened)) < len(at) + STEP:
                _, node = heapq.heappop(heap)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(heap, (to_boxes[child], child))
                else:
                    opened.append(np.arange(*self.span[node]))
            fresh = np.concatenate(opened[1:]) if len(opened) > 1 else np.zeros(0, np.int64)
            square = np.concatenate([square, ((self.points[fresh] - point) ** 2).sum(1)])
            at = np.concatenate([at, fresh])
            order = np.argsort(square, kind="stable")
            square, at = square[order], at[order]
            ready = np.searchsorted(square, heap[0][0], side="right") if heap else len(at)
            if ready:
                yield square[:ready], at[:ready]
                square, at = square[ready:], at[ready:]

    def nearest(self, query: np.ndarray, own_id: int, k: int, bound: float, ratio: float, point, to_boxes) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the k nearest rows found; `bound` is a distance within which k rows are known."""
        scores, ids = np.zeros(0), np.zeros(0, np.int64)
        for square, at in self.by_distance(point, to_boxes):
            done = 0
            while done < len(at):
                # The k-th best so far decides; rows at the limit itself are still measured.
                if square[done] > ratio * bound * bound * SLACK:
                    return scores, ids
                end = int(np.searchsorted(square, square[min(done + STEP, len(at)) - 1] * SLACK, side="right"))
                own = at[done:end]
                own = own[self.ids[own] != own_id]
                done = end
                scores = np.concatenate([scores, np.sqrt(((self.vectors[own] - query) ** 2).sum(1))])
                ids = np.concatenate([ids, self.ids[own]])
                first = np.lexsort((ids, scores))[:k]
                scores, ids = scores[first], ids[first]
                if len(first) == k:
                    bound = min(bound, float(scores[-1]))
        return scores, ids


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, confidence: float = CONFIDENCE) -> DataFrame:
    """The k nearest rows found for each query: query_id, rank from 1, vec_id and the distance as `score`.

    `vectors` has id and vector; `is_query` is a condition on id. Distances are Euclidean, in double
    precision, on the original vectors; ties go to the smaller id. A query is not its own neighbour.
    Zero vectors, and rows that `usable_vectors` leaves out, take no part. A true neighbour is missed
    with a chance of at most 1 - confidence in each block of rows.
    """
    rows = usable_vectors(vectors.select("id", F.lit(0).alias("label"), "vector").where(F.exists("vector", lambda x: x != 0)))
    seeds, ratio = sample_of(rows), stopping_ratio(confidence)
    length = seeds.vectors.shape[1]
    splits = Splits(seeds.vectors @ projection(length), min(max(rows.count() // BLOCK_ROWS, 1), MAX_CELLS))

    def place(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return splits.place(own @ projection(length)), np.zeros(len(own))

    cells = deal(rows, len(splits.low), place)
    filled = cells.filled

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = Rows.of(batch)
            squares = splits.nearest_squares(asked.vectors @ projection(length))
            bounds, sent = [], []
            for i, query in enumerate(asked.vectors):
                # k rows of the sample lie within this distance, so farther ones are not wanted.
                far = np.sort(np.sqrt(((seeds.vectors[seeds.ids != asked.ids[i]] - query) ** 2).sum(1)))
                bounds.append(float(far[k - 1]) if len(far) >= k else math.inf)
                sent.append(np.flatnonzero(filled & (squares[i] <= ratio * bounds[-1] ** 2 * SLACK)).tolist())
            columns = [*batch.columns, pa.array(bounds, pa.float64()), pa.array(sent, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "bound", "cells"])

    def answer(tree: KdTree, batch: pa.RecordBatch) -> pa.RecordBatch:
        queries, ids = matrix(batch.column("vector")), batch.column("id").to_pylist()
        points = queries @ projection(length)
        to_boxes = _to_boxes(points, tree.low, tree.high)
        found = [tree.nearest(queries[i], own, k, bound, ratio, points[i], to_boxes[i])
                 for i, (own, bound) in enumerate(zip(ids, batch.column("bound").to_pylist(), strict=True))]
        asked = np.repeat(np.array(ids, np.int64), [len(f[0]) for f in found])
        scores, near = (np.concatenate([f[j] for f in found]) for j in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(asked), pa.array(near), pa.array(scores)], names=["query", "id", "score"])

    kind = rows.schema["vector"].dataType.simpleString()
    routed = rows.where(is_query).select("id", "label", "vector").mapInArrow(
        route, f"id long, label int, vector {kind}, bound double, cells array<int>")
    best = first_rows(search(cells, routed, KdTree, answer, FOUND), ["query"], [F.col("score"), F.col("id")], k)
    return best.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
