"""The vectors with the highest inner products, exactly, by a uniform threshold in three phases.

A vector's score is the sum over a few groups of its components. First every partition names its best vectors by
each group alone, and their whole scores give a safe cutoff per query. A vector that reaches the cutoff has a group
that reaches the cutoff's equal share, so the second phase collects only those, and the third adds up their other
groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that one search answers; more take several searches. They and their cutoffs are sent to all executors.
BLOCK_QUERIES = 4096
GROUPS = 4
#: Vectors that a task compares with the queries at once.
BLOCK_VECTORS = 1024

SCORES = "query_id bigint, vec_id bigint, score bigint"


def _groups(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """For each group of components the scores of all vectors (columns) for all queries (rows)."""
    largest = float(max(np.abs(queries).max(initial=0), 1)) * float(max(np.abs(vectors).max(initial=0), 1)) * queries.shape[1]
    if largest < 2**53:  # products of whole numbers are exact in floating point below that
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    cuts = np.linspace(0, queries.shape[1], GROUPS + 1).astype(int)
    return [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts, cuts[1:], strict=False)]


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each row, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    first = np.searchsorted(rows[order], rows[order])
    return order[np.arange(len(order)) - first < k]


def _search(vectors: DataFrame, queries, k: int, cutoffs=None) -> DataFrame:
    """Candidates of each query: at most k from each block of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = queries.value
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                some = batch.slice(start, BLOCK_VECTORS)
                lengths = np.asarray(pc.list_value_length(some.column("vector")))
                for size in np.intersect1d(lengths, list(sizes)):
                    rows = some.filter(pa.array(lengths == size))
                    yield found(rows, size, *sizes[size])

    def found(rows: pa.RecordBatch, size: int, query_ids: np.ndarray, wanted: np.ndarray) -> pa.RecordBatch:
        ids = np.asarray(rows.column("vec_id"))
        groups = _groups(wanted, np.asarray(rows.column("vector").flatten()).reshape(-1, size))
        near = np.zeros(groups[0].shape, bool)
        if cutoffs is None:
            for g in groups:  # one more than asked for, as the query itself may be among them
                n = min(k + 1, g.shape[1])
                np.put_along_axis(near, np.argpartition(-g, n - 1, axis=1)[:, :n], True, axis=1)
        else:
            cutoff = np.array([cutoffs.value.get(q, -np.inf) for q in query_ids.tolist()])[:, None]
            for g in groups:
                near |= g >= cutoff / GROUPS - 1e-6 * np.abs(np.where(np.isfinite(cutoff), cutoff, 0))
        near &= query_ids[:, None] != ids[None, :]
        query, vector = np.nonzero(near)
        score = sum(g[query, vector].astype(np.int64) for g in groups)
        if cutoffs is not None:
            keep = score >= cutoff[query, 0]
            query, vector, score = query[keep], vector[keep], score[keep]
        top = _best(query, ids[vector], score, k)
        columns = query_ids[query[top]], ids[vector[top]], score[top]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, SCORES)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(queries: DataFrame) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Query ids and vectors in blocks, by the number of components."""

    def block(rows: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        by_size: dict[int, list] = {}
        for r in rows:
            by_size.setdefault(len(r["vector"]), []).append(r)
        return {n: (np.array([r["vec_id"] for r in x]), np.array([r["vector"] for r in x], np.int64)) for n, x in by_size.items()}

    held = []
    for row in queries.toLocalIterator():
        held.append(row)
        if len(held) == BLOCK_QUERIES:
            yield block(held)
            held = []
    if held:
        yield block(held)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have `vec_id` (long) and `vector` (array of whole numbers); only vectors of the query's length
    are compared. Rows with a null id, vector or component, and empty vectors, take no part, nor do rows with the
    query's own id. Ties go to smaller ids. Repeated rows among the vectors all count; of queries with the
    same id the one with the smallest vector is answered. Fewer than k vectors give fewer rows.
    """
    whole = F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = (
        t.where(F.col("vec_id").isNotNull() & whole).select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
        for t in (vectors, queries)
    )
    spark, out = vectors.sparkSession, None
    for block in _blocks(queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))):
        sent = spark.sparkContext.broadcast(block)
        first = _ranked(_search(vectors, sent, k), k)
        # the k-th best of some vectors is no higher than the k-th best of all
        lowest = first.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).where(F.col("n") == k)
        cutoffs = spark.sparkContext.broadcast({r["query_id"]: r["score"] for r in lowest.collect()})
        found = _ranked(_search(vectors, sent, k, cutoffs), k)
        out = found if out is None else out.unionAll(found)
    if out is None:
        out = spark.createDataFrame([], SCORES + ", rank int")
    return out.select("query_id", "rank", "vec_id", "score")


def nearest_summary(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The nearest other vectors of each vector whose id is divisible by `every`, in steps of 1/256."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = embeddings.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)
