"""Exact top-k search by inner product with multi-resolution segment statistics.

The mean and the deviation of each segment of two vectors bound their
distance from below, and so their inner product from above. Bounds over one
segment, then over ever shorter ones, discard candidates that no query at hand
can want; exact products are taken for the survivors only, and no true
neighbour is ever discarded. How much is discarded depends on the vectors:
where all their components vary alike, the bounds are loose and most survive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that meet in one block of the search.
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 4096
#: Segments, coarse to fine.
RESOLUTIONS = (1, 4, 16)
QUERIES_AT_ONCE = 256
FOUND = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and vector: each component x as floor(scale * x), an array of long.

    Vectors that are null, empty, or hold a null or non-finite component go.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    return vectors.filter(finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
        .alias("vector"))


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations whose inner product bounds that of the vectors."""
    parts = [p.astype(np.float64) for p in np.array_split(vectors, segments, axis=1)]
    means = np.stack([p.mean(axis=1) for p in parts], axis=1)
    sizes = np.array([p.shape[1] for p in parts])
    deviations = np.stack([np.sqrt(((p - m[:, None]) ** 2).sum(axis=1))
                           for p, m in zip(parts, means.T)], axis=1)
    return np.concatenate([means * np.sqrt(sizes), deviations], axis=1)


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray,
                vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vec_id and score of at least the k best candidates of each query."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
    if float(largest) * vectors.shape[1] < 1 << 52:  # whole numbers that floats hold exactly
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    levels = [s for s in RESOLUTIONS if s < vectors.shape[1]] or [1]
    sides = [(segment_features(queries, s), segment_features(vectors, s)) for s in levels]
    found = []
    for at in range(0, len(query_ids), QUERIES_AT_ONCE):
        rows = slice(at, at + QUERIES_AT_ONCE)
        alive = np.arange(len(vec_ids))
        # The k candidates that look best at the coarsest level, and one for the
        # query itself, give a score that each other has to be able to reach.
        for level, (query_side, vector_side) in enumerate(sides):
            bounds = query_side[rows] @ vector_side[alive].T
            if level == 0 and len(vec_ids) > k + 1:
                likely = np.argpartition(-bounds, k, axis=1)[:, :k + 1]
                products = np.einsum("qd,qkd->qk", queries[rows], vectors[likely])
                own = vec_ids[likely] == query_ids[rows, None]
                least = np.where(own, np.inf, products).min(axis=1)[:, None]
            elif level == 0:
                break
            # Scores are whole numbers, so half of one covers the bounds' rounding.
            reachable = bounds * (1 + 1e-12) >= least - 0.5
            alive = alive[reachable.any(axis=0)]
        scores = queries[rows] @ vectors[alive].T
        own = query_ids[rows, None] == vec_ids[None, alive]
        scores[own] = np.iinfo(np.int64).min
        if len(alive) > k:
            enough = scores >= np.partition(scores, len(alive) - k, axis=1)[:, [len(alive) - k]]
        else:
            enough = np.ones(scores.shape, dtype=bool)
        query, candidate = np.nonzero(enough & ~own)
        scores = scores[query, candidate].astype(np.int64)
        candidate = alive[candidate]
        order = np.lexsort((vec_ids[candidate], -scores, query))
        query, candidate, scores = query[order], candidate[order], scores[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query_ids[rows][query[top]], vec_ids[candidate[top]], scores[top]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _blocks(vectors: DataFrame, name: str, size: int, rows: int) -> DataFrame:
    """Rows dealt at random to blocks of about ``size``, one row of arrays for each."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(-(-max(rows, 1) // size)))
    return (vectors.groupBy(F.size("vector").alias("dimension"), block.alias(f"{name}_block"))
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias(name)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: each query's k highest inner products.

    Both sides have a unique vec_id and vector (array of long). A query is not
    its own neighbour; ties go to the smaller vec_id. Only vectors of the
    query's length count. Blocks of queries meet blocks of candidates, each
    pair of blocks in a task's memory on its own.
    """
    candidates = _blocks(vectors, "candidates", CANDIDATE_BLOCK, vectors.count())
    asked = _blocks(queries, "queries", QUERY_BLOCK, queries.count())
    places = candidates.select("dimension", "candidates_block")
    pairs = (asked.join(places, "dimension").repartition("dimension", "candidates_block")
             .join(candidates, ["dimension", "candidates_block"]))

    def side(column: pa.ListArray, at: int) -> tuple[np.ndarray, np.ndarray]:
        rows = column[at].values
        ids = rows.field("vec_id").to_numpy()
        return ids, rows.field("vector").flatten().to_numpy().reshape(len(ids), -1)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(batch.num_rows):
                found = block_top_k(*side(batch.column("queries"), at),
                                    *side(batch.column("candidates"), at), k)
                yield pa.RecordBatch.from_arrays(
                    list(found), names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select("queries", "candidates").mapInArrow(batches, FOUND)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
