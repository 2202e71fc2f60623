"""Exact top-k search by inner product with two cover trees.

Queries and vectors are cut into blocks, and each pair of blocks is searched in one task.  Both
sides get a cover tree: every node is a ball around one of its vectors.  The centers and radii of
two balls bound the inner product of any query in the one with any vector in the other, and a pair
of nodes is left out when that bound is below the worst kth score of the query group.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.operators.ordering import top_per_group

LEAF_ROWS = 64
SHRINK = 0.75
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


@dataclass
class Ball:
    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Balls within balls: the children of a ball cover it with balls of at most SHRINK times its radius."""
    rows = np.arange(len(points)) if rows is None else rows
    root = Ball(rows, points[rows[0]], float(np.linalg.norm(points[rows] - points[rows[0]], axis=1).max()))
    open_balls = [root]
    while open_balls:
        ball = open_balls.pop()
        if len(ball.rows) <= LEAF_ROWS or ball.radius == 0:
            continue
        left, small = ball.rows, []
        while len(left):
            apart = np.linalg.norm(points[left] - points[left[0]], axis=1)
            near = apart <= SHRINK * ball.radius
            child = Ball(left[near], points[left[0]], float(apart[near].max()))
            (small.append(child) if len(child.rows) < LEAF_ROWS // 4 else ball.children.append(child))
            left = left[~near]
        for low in range(0, len(small), LEAF_ROWS // 4):  # lone vectors share a leaf
            own = np.concatenate([c.rows for c in small[low:low + LEAF_ROWS // 4]])
            center = points[own].mean(axis=0)
            ball.children.append(Ball(own, center, float(np.linalg.norm(points[own] - center, axis=1).max())))
        open_balls += [c for c in ball.children if len(c.rows) < len(ball.rows)]
    return root


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ids and scores of its ``k`` best vectors, its own id left out; ties go to the smaller id.

    Missing places have the score NaN.
    """
    found = np.full((len(queries), k), -1, np.int64)
    scores = np.full((len(queries), k), -np.inf)
    slack = 1e-9 * (1 + np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1])

    def look(group: np.ndarray, balls: list[Ball]) -> None:
        own = np.concatenate([b.rows for b in balls])
        new = queries[group] @ vectors[own].T
        new[query_ids[group][:, None] == ids[own][None, :]] = -np.inf
        every = np.concatenate([scores[group], new], axis=1)
        names = np.concatenate([found[group], np.broadcast_to(ids[own], new.shape)], axis=1)
        order = np.lexsort((names, -every), axis=1)[:, :k]
        scores[group], found[group] = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)

    def search(group: Ball, balls: list[Ball]) -> None:
        centers, radii = np.stack([b.center for b in balls]), np.array([b.radius for b in balls])
        bound = (centers @ group.center + np.linalg.norm(group.center) * radii
                 + np.linalg.norm(centers, axis=1) * group.radius + radii * group.radius + slack)
        balls = [balls[i] for i in np.argsort(-bound)]
        bound = np.sort(-bound) * -1
        if group.children:
            worst = scores[group.rows, -1].min()
            rest = [b for b, most in zip(balls, bound, strict=True) if most >= worst]
            for child in group.children:
                if rest:
                    search(child, rest)
            return
        low = 0
        while low < len(balls) and bound[low] >= scores[group.rows, -1].min():
            part = balls[low:low + 16]
            leaves = [b for b in part if not b.children]
            if leaves:
                look(group.rows, leaves)
            inner = [c for b in part for c in b.children]
            if inner:
                search(group, inner)
            low += 16

    search(cover_tree(queries), [cover_tree(vectors)])
    return found, np.where(np.isneginf(scores), np.nan, scores)


def scaled_vector(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null for vectors that are null or hold null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` vectors with the largest inner product, not itself.

    ``vectors`` has ``vec_id`` (long, unique) and ``vector`` (array of long); null vectors take no part, and of
    vectors of different length the shorter counts as filled up with zeros.  Products must stay below 2**53.
    """
    rows = vectors.filter("vector is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = 1 + total // BLOCK_VECTORS, 1 + asking // BLOCK_QUERIES
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = (rows.select("vec_id", "vector", F.lit(False).alias("asks"), own(blocks).alias("block"), every(groups).alias("group"))
             .union(rows.filter("asks").select("vec_id", "vector", "asks", every(blocks).alias("block"), own(groups).alias("group"))))

    def search(table: pa.Table) -> pa.Table:
        lists = table.column("vector").to_pylist()
        points = np.zeros((len(lists), max(1, *map(len, lists))))
        for point, values in zip(points, lists, strict=True):
            point[:len(values)] = values
        asks, ids = table.column("asks").to_numpy(), table.column("vec_id").to_numpy()
        if asks.all() or not asks.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        found, scores = best_products(points[asks], ids[asks], points[~asks], ids[~asks], k)
        real = ~np.isnan(scores)
        return pa.table({"query_id": np.repeat(ids[asks], real.sum(axis=1)), "vec_id": found[real],
                         "score": scores[real].astype(np.int64)})

    best = pairs.groupBy("group", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    return (top_per_group(best, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
            .select("query_id", "rank", "vec_id", "score"))
