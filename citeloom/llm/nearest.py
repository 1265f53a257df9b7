"""Approximate nearest neighbours in robust-pruned directed graphs, one per shard.

Distinct vectors are dealt over shards by hash.  In each shard, greedy searches
from a fixed entry propose neighbours for every vector; pruning with relaxed
distances keeps near ones that lie in different directions.  Queries run a beam
search in every shard, and the best of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeloom.llm.tables import stored, table


def _distances(vectors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of points (b, d) to the vectors ids (b, c)."""
    apart = vectors[ids] - points[:, None, :]
    return np.einsum("bcd,bcd->bc", apart, apart)


def beam_search(vectors: np.ndarray, graph: np.ndarray, points: np.ndarray, width: int, entry: int = 0, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the ``width`` nearest vectors found for each point, nearest first.

    All points search at once; each round follows the edges of the ``step``
    nearest vectors not yet followed.  Unused places hold -1 and infinity.
    """
    n = len(points)
    ids, far = np.full((n, width), -1), np.full((n, width), np.inf, np.float32)
    followed = np.zeros((n, width), bool)
    seen = np.zeros((n, len(vectors) + 1), bool)
    ids[:, 0], seen[:, entry], seen[:, -1] = entry, True, True
    far[:, 0] = _distances(vectors, ids[:, :1], points)[:, 0]
    active = np.arange(n)
    while len(active):
        open_far = np.where(followed[active], np.inf, far[active])
        active = active[np.isfinite(open_far).any(axis=1)]
        if not len(active):
            break
        open_far = np.where(followed[active], np.inf, far[active])
        at = np.argsort(open_far, axis=1)[:, :step]
        usable = np.isfinite(np.take_along_axis(open_far, at, 1))
        followed[active[:, None], at] = True
        new = np.where(usable[:, :, None], graph[np.take_along_axis(ids[active], at, 1)], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        new_far = np.where(new < 0, np.inf, _distances(vectors, new, points[active])).astype(np.float32)
        all_ids, all_far = np.hstack([ids[active], new]), np.hstack([far[active], new_far])
        all_followed = np.hstack([followed[active], np.zeros(new.shape, bool)])
        best = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        ids[active], far[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_far, best, 1)
        followed[active] = np.take_along_axis(all_followed, best, 1)
    return ids, far


def robust_prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for the vectors ``own`` among their candidates (-1: none).

    The nearest candidate stays and removes every other one to which it is
    ``slack`` times nearer than the vector itself is; then the next nearest.
    """
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == own[:, None]] = -1
    far = np.where(candidates < 0, np.inf, _distances(vectors, candidates, vectors[own]))
    points = vectors[candidates]
    norms = np.einsum("bcd,bcd->bc", points, points)
    between = np.maximum(norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1), 0)
    rows, kept = np.arange(len(own)), np.full((len(own), degree), -1)
    for k in range(degree):
        nearest = far.argmin(axis=1)
        alive = np.isfinite(far[rows, nearest])
        if not alive.any():
            break
        kept[:, k] = np.where(alive, candidates[rows, nearest], -1)
        gone = slack**2 * between[rows, nearest] <= far
        gone[rows, nearest] = True
        far[gone & alive[:, None]] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = 32, width: int = 64, slack: float = 1.2, batch: int = 256) -> np.ndarray:
    """Out-neighbours (n, degree) of every vector; vector 0 is the entry.

    Vectors enter in growing batches, each searching the graph of those before;
    a second round over all vectors lets early ones find late ones.
    """
    n = len(vectors)
    graph = np.full((n + 1, degree), -1)  # the last row serves the absent neighbour -1
    start, rounds = 1, []
    while start < n:
        rounds.append(np.arange(start, min(n, start + min(start, batch))))
        start += len(rounds[-1])
    rounds += [np.arange(a, min(n, a + batch)) for a in range(0, n, batch)]
    for own in rounds:
        found, _ = beam_search(vectors, graph, vectors[own], width)
        graph[own] = robust_prune(vectors, own, np.hstack([found, graph[own]]), degree, slack)
        sources, targets = np.repeat(own, degree), graph[own].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        rank = np.arange(len(targets)) - np.searchsorted(targets, targets)
        for part in range(0, int(rank.max(initial=-1)) + 1, degree):  # a popular target takes its new edges in parts
            now = (rank >= part) & (rank < part + degree)
            at, row = np.unique(targets[now], return_inverse=True)
            added = np.full((len(at), degree), -1)
            added[row, rank[now] - part] = sources[now]
            graph[at] = robust_prune(vectors, at, np.hstack([graph[at], added]), degree, slack)
    return graph


def usable(vector: str) -> Column:
    """Whether a vector is there, is finite throughout and isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    shard_size: int = 2500, query_block: int = 10_000, width: int = 64, degree: int = 32,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: (query_id, rank, vec_id, score).

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  A query never finds its own id.  Vectors that are null or zero,
    or hold a null or non-finite component, take no part on either side, nor do
    rows without id.  Of rows that repeat an id the smallest vector counts.
    Only vectors of the query's length are candidates.  Equal vectors take one
    place in the graph, which loses none of the ``k`` smallest ids among them.
    """
    def read(frame: DataFrame) -> DataFrame:
        named = frame.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
        return named.where(F.col("vec_id").isNotNull() & usable("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    same = Window.partitionBy("vector").orderBy("vec_id")
    firsts = read(vectors).withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    points = stored(firsts.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "nearest-points")
    asked = stored(read(queries), "nearest-queries")
    shards = max(1, math.ceil(points.count() / shard_size))
    blocks = max(1, math.ceil(asked.count() / query_block))

    def search(part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(part) and len(wanted):
            original, questions = np.stack(part["vector"]).astype(np.float64), np.stack(wanted["vector"]).astype(np.float64)
            small = original.astype(np.float32)
            graph = build_graph(small, degree, width)
            ids = part["ids"].to_numpy()
            for a in range(0, len(questions), 1000):
                found, _ = beam_search(small, graph, questions[a:a + 1000].astype(np.float32), width)
                for query, point, row in zip(wanted["vec_id"][a:a + 1000], questions[a:a + 1000], found):
                    row = row[row >= 0]
                    scores = np.sqrt(((original[row] - point) ** 2).sum(axis=1))
                    hits = sorted((s, i) for s, at in zip(scores.tolist(), row) for i in ids[at] if i != query)
                    out += [(query, i, s) for s, i in hits[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    length, shard = F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.withColumns({"length": length, "shard": shard.cast("int")}).withColumn("block", every(blocks))
    right = (
        asked.withColumns({"length": length, "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")})
        .withColumn("shard", every(shards))
    )
    keys = ["length", "shard", "block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))
