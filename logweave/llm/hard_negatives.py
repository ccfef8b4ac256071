"""Mine hard negatives: rows of another label that score a little below an anchor's positives.

Scores are inner products. Adding one component, sqrt(largest square - own square), gives all
candidates one norm, so that a larger inner product means a smaller distance. A cover tree over
these vectors then bounds the scores below each node by its covering radius: a search goes down
best node first, skips nodes that lie outside every wanted range of scores, and scores the rows
of the leaves exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import staged
from logweave.llm.vector_blocks import BLOCK_ROWS, MAX_CELLS, Rows, deal, first_rows, sample_of, search, usable_vectors

LEAF_ROWS = 128
# Children of a node at most; each has its own covering radius, so this changes no result.
FAN_OUT = 16
# Anchors searched together, and the leaves that each takes at a time.
ANCHORS, LEAVES = 512, 4
# Sums of squares below this keep every score within a long.
LARGEST_SQUARE = float(1 << 62)
LONG = np.iinfo(np.int64)

FOUND = "anchor long, wanted int, id long, score long"


def augmented(vectors: np.ndarray, largest: float) -> np.ndarray:
    """The vectors with one more component that gives them all the norm of the largest."""
    square = (vectors * vectors).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(largest - square, 0))])


def spread_points(points: np.ndarray, count: int, radius: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to `count` rows, each the farthest from those before it, until all lie within `radius`;
    with the nearest of them for every row, and its distance."""
    chosen = [0]
    nearest, far = np.zeros(len(points), np.int64), np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and far.max() > radius:
        chosen.append(int(far.argmax()))
        distance = np.linalg.norm(points - points[chosen[-1]], axis=1)
        closer = distance < far
        nearest[closer], far[closer] = len(chosen) - 1, distance[closer]
    return np.array(chosen), nearest, far


def highest_scores(products: np.ndarray, centres_far: np.ndarray, reach: np.ndarray, square: float) -> np.ndarray:
    """No row within `reach` of a node's centre scores more; `centres_far` is the distance to the centre."""
    near = np.maximum(centres_far - reach, 0)
    return np.maximum((square - near * near) / 2, products) + 1 + square * 1e-9


class CoverTree:
    """Rows in leaves below nodes, each with a centre among the rows and a covering radius."""

    def __init__(self, rows: Rows, largest: float):
        points = augmented(rows.vectors, largest)
        order = np.arange(len(points))
        self.centre, self.radius, self.span, self.children = [], [], [], []
        waiting = [(0, len(points), -1)]
        while waiting:
            start, end, parent = waiting.pop()
            own = order[start:end]
            node = len(self.centre)
            if parent >= 0:
                self.children[parent].append(node)
            far = np.linalg.norm(points[own] - points[own[0]], axis=1)
            self.centre.append(own[0])
            self.radius.append(far.max())
            self.span.append((start, end))
            self.children.append([])
            if len(own) <= LEAF_ROWS:
                continue
            if far.max() == 0:
                waiting += [(start, start + LEAF_ROWS, node), (start + LEAF_ROWS, end, node)]
                continue
            # The next level covers the rows with balls of half the radius.
            chosen, nearest, _ = spread_points(points[own], FAN_OUT, far.max() / 2)
            by_child = np.lexsort((np.arange(len(own)) != chosen[nearest], nearest))
            order[start:end] = own[by_child]
            edges = start + np.searchsorted(nearest[by_child], np.arange(len(chosen) + 1))
            waiting += [(a, b, node) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        self.rows = Rows(rows.ids[order], rows.labels[order], rows.vectors[order])
        self.centres = points[self.centre]
        self.radius = np.array(self.radius)
        self.leaves = np.array([i for i, children in enumerate(self.children) if not children])
        # Doubles hold whole numbers up to 2**53 exactly; larger scores are summed as integers.
        self.scored = self.rows.vectors if largest < 1 << 52 else self.rows.vectors.astype(np.int64)
        self.largest = largest

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score below each node (columns) for each anchor (rows)."""
        square = (anchors * anchors).sum(1)[:, None] + self.largest
        products = anchors @ self.centres[:, :-1].T
        far = np.sqrt(np.maximum(square - 2 * products, 0))
        low = (square - (far + self.radius) ** 2) / 2 - 1 - square * 1e-9
        high = highest_scores(products, far, self.radius, square)
        # A node is bounded by the nodes above it too; parents come before their children.
        for node, children in enumerate(self.children):
            for child in children:
                np.maximum(low[:, child], low[:, node], out=low[:, child])
                np.minimum(high[:, child], high[:, node], out=high[:, child])
        return low, high

    def best(self, asked: Rows, same: bool, lowest: np.ndarray, highest: np.ndarray, k: int) -> list[np.ndarray]:
        """The first k rows for each anchor (rows) and range of scores (columns): anchor, range, id and score.

        Every anchor takes the leaves best first, some at a time, and the anchors that want the
        same leaf are scored together.
        """
        low, high = self.bounds(asked.vectors)
        order = self.leaves[np.argsort(-high[:, self.leaves], axis=1)]
        floor, anchors = lowest.copy(), asked.vectors.astype(self.scored.dtype)
        found = [np.zeros(0, np.int64)] * 4
        for step in range(0, order.shape[1], LEAVES):
            leaf = order[:, step : step + LEAVES]
            who, leaf = np.repeat(np.arange(len(leaf)), leaf.shape[1]), leaf.ravel()
            wants = ((high[who, leaf][:, None] >= floor[who]) & (low[who, leaf][:, None] <= highest[who])).any(1)
            who, leaf = who[wants], leaf[wants]
            by_leaf = np.argsort(leaf, kind="stable")
            who, leaf = who[by_leaf], leaf[by_leaf]
            cuts = np.flatnonzero(np.diff(leaf)) + 1
            parts = [found]
            for start, end in zip([0, *cuts], [*cuts, len(leaf)], strict=True):
                if start == end:
                    continue
                rows, own = slice(*self.span[leaf[start]]), who[start:end]
                scores = (anchors[own] @ self.scored[rows].T).astype(np.int64)
                fits = (self.rows.labels[rows] == asked.labels[own, None]) == same
                fits &= (self.rows.ids[rows] != asked.ids[own, None]) & (scores >= floor[own].min(1)[:, None])
                a, r = np.nonzero(fits)
                score = scores[a, r]
                for i in range(floor.shape[1]):
                    inside = (score >= floor[own[a], i]) & (score <= highest[own[a], i])
                    parts.append([own[a[inside]], np.full(inside.sum(), i), self.rows.ids[rows][r[inside]], score[inside]])
            if len(parts) > 1:
                found, full = _first_of_each([np.concatenate(c) for c in zip(*parts, strict=True)], k)
                floor[found[0][full], found[1][full]] = found[3][full]
        return found


def _first_of_each(found: list[np.ndarray], k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The k highest scores of each anchor and range, and which of these rows are the k-th."""
    anchor, wanted, ids, score = found
    order = np.lexsort((ids, -score, wanted, anchor))
    anchor, wanted = anchor[order], wanted[order]
    opens = np.append(True, (anchor[1:] != anchor[:-1]) | (wanted[1:] != wanted[:-1]))[: len(order)]
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    kept = place < k
    return [c[order[kept]] for c in found], place[kept] == k - 1


def _negative_range(positive: int, low: int, high: int) -> tuple[int, int]:
    return -(-positive * low // 100), positive * high // 100


def _search(cells, anchors: DataFrame, seeds: Rows, centres: np.ndarray, largest: float, same: bool, k: int, share: tuple[int, int]) -> DataFrame:
    """The first k rows of the same or another label for each anchor and range of scores.

    With `positives` among the columns, each gives a range; without it there is one, of all scores.
    """

    filled, reach = cells.filled, cells.reach

    def wanted(batch: pa.RecordBatch) -> list[list[tuple[int, int]]]:
        if same:
            return [[(LONG.min, LONG.max)]] * batch.num_rows
        return [[_negative_range(p, *share) for p in row] for row in batch.column("positives").to_pylist()]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The sample's own answers are answers; no cell that only scores less is asked.
        exact = seeds.vectors if largest < 1 << 52 else seeds.vectors.astype(np.int64)
        for batch in batches:
            asked = Rows.of(batch)
            square = (asked.vectors * asked.vectors).sum(1)[:, None] + largest
            products = asked.vectors @ centres[:, :-1].T
            high = highest_scores(products, np.sqrt(np.maximum(square - 2 * products, 0)), reach, square)
            floors, sent = [], []
            for i, ranges in enumerate(wanted(batch)):
                fits = ((seeds.labels == asked.labels[i]) == same) & (seeds.ids != asked.ids[i])
                scores = np.sort((exact[fits] @ asked.vectors[i].astype(exact.dtype)).astype(np.int64))
                own = []
                for lowest, highest in ranges:
                    inside = scores[(scores >= lowest) & (scores <= highest)]
                    own.append(int(inside[-k]) if len(inside) >= k else lowest)
                floors.append(own)
                sent.append(np.flatnonzero(filled & (high[i] >= min(own, default=LONG.max))).tolist())
            columns = [*batch.columns, pa.array(floors, pa.list_(pa.int64())), pa.array(sent, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "floors", "cells"])

    def answer(tree: CoverTree, batch: pa.RecordBatch) -> pa.RecordBatch:
        asked = Rows.of(batch)
        ranges, floors = wanted(batch), batch.column("floors").to_pylist()
        # Anchors may have different numbers of ranges; those that are missing hold no score.
        shape = (len(ranges), max(map(len, ranges)))
        lowest, highest = np.full(shape, LONG.max), np.full(shape, LONG.min)
        for i, own in enumerate(ranges):
            lowest[i, : len(own)], highest[i, : len(own)] = floors[i], [r[1] for r in own]
        out = []
        for start in range(0, len(ranges), ANCHORS):
            some = slice(start, start + ANCHORS)
            part = Rows(asked.ids[some], asked.labels[some], asked.vectors[some])
            anchor, *rest = tree.best(part, same, lowest[some], highest[some], k)
            out.append([part.ids[anchor], *rest])
        columns = [np.concatenate(c) for c in zip(*out, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                                          names=["anchor", "wanted", "id", "score"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    routed = anchors.mapInArrow(route, f"{kinds}, floors array<long>, cells array<int>")
    found = search(cells, routed, lambda rows: CoverTree(rows, largest), answer, FOUND)
    return first_rows(found, ["anchor", "wanted"], [F.desc("score"), F.col("id")], k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    share: Sequence[int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its first positives, the first rows of another label that
    score from share[0] to share[1] per cent of the positive's score.

    `vectors` has id, label and vector; `is_anchor` is a condition on id. Every component becomes
    floor(scale * x), so scores are whole numbers. Higher scores come first, then smaller ids.
    Rows without a label, and those that `usable_vectors` leaves out, take no part; nor do vectors
    whose scores would not fit a long. An anchor without positives, or a positive without such
    negatives, gives no row.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))
    rows = usable_vectors(vectors.where(F.col("label").isNotNull()).select("id", F.col("label").cast("int").alias("label"), whole.alias("vector")),
                          LARGEST_SQUARE)
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")).first()
    largest = size.square or 0.0
    seeds = sample_of(rows)
    points = augmented(seeds.vectors, largest) if len(seeds.ids) else np.zeros((1, 2))
    chosen, _, _ = spread_points(points, min(max(size.n // BLOCK_ROWS, 1), MAX_CELLS))
    centres = points[chosen]

    def place(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        full = augmented(own, largest)
        far = np.stack([np.linalg.norm(full - c, axis=1) for c in centres])
        return far.argmin(0), far.min(0)

    cells = deal(rows, len(centres), place)
    anchors = rows.where(is_anchor).select("id", "label", "vector")
    near = staged(_search(cells, anchors, seeds, centres, largest, True, positives, tuple(share)), "positives")
    listed = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("own"))
    asked = anchors.join(listed, "id").select("id", "label", "vector", F.col("own.score").alias("positives"))
    far = _search(cells, asked, seeds, centres, largest, False, negatives, tuple(share))
    a, b = near.alias("a"), far.alias("b")
    return a.join(b, (F.col("a.anchor") == F.col("b.anchor")) & (F.col("a.rank") == F.col("b.wanted") + 1)).select(
        F.col("a.anchor").alias("anchor_id"), F.col("a.id").alias("positive_id"), F.col("b.rank").alias("rank"),
        F.col("b.id").alias("negative_id"), F.col("a.score").alias("positive_score"), F.col("b.score").alias("negative_score"))
