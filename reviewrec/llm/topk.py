"""Exact top-k search by integer inner product, in three phases with a uniform threshold.

Phase 1 scores one row in sixteen: every task sends the best of its scores, and the k-th
best of all is a cutoff that no result can lie below. Phase 2 sends this cutoff to all rows
and scores only the first part of their dimensions: a row stays if that score, and the
most the lengths of the remaining parts allow, reach the cutoff. Phase 3 adds the remaining
dimensions for the entries that stay, and keeps the best k. Queries are sent to the rows in blocks
of fixed size; each block's result is written before the next is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewrec.llm.common import checkpointed

QUERY_BLOCK = 16_384
ROW_BLOCK = 2_048
#: One row in this many is scored for the cutoff.
SAMPLED = 16


def usable(vector: str) -> F.Column:
    """Whether a vector is neither null nor empty and holds only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(False))


def integer_vectors(vectors: DataFrame, id: str, vector: str, scale: int = 256) -> DataFrame:
    """(id, vector): floor(scale * x) of each component in double precision; unusable vectors are left out."""
    return vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).where(usable("vector")).select(
        "id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int, first_part: float = 0.5) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best candidates other than itself.

    Both tables are (id, vector) from ``integer_vectors``, with vectors of one length. Ties go to
    the smaller id; a query with fewer candidates gets them all. Repeated rows count once: of several
    candidates with one id the highest score, of several queries any one. Scores are exact while the
    products of a pair add up to less than 2^53. ``first_part`` is the share of dimensions scored for all rows.
    """
    queries = queries.dropDuplicates(["id"])
    blocks = queries.select(F.count("*")).first()[0] // QUERY_BLOCK + 1
    spark, found = queries.sparkSession, None
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    columns = "query_id long, id long, score double"
    for block in range(blocks):
        packed = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        ids = packed["id"].to_numpy()
        if not len(ids):
            continue
        # One block of at most about QUERY_BLOCK vectors, whatever the number of queries.
        sent = spark.sparkContext.broadcast((ids, _matrix(packed["vector"].combine_chunks())))
        some = candidates.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(SAMPLED)) == 0)
        lists = some.mapInArrow(_phase_one(sent, k), columns).groupBy("query_id", "id").agg(F.max("score").alias("score"))
        cutoff = lists.withColumn("n", F.row_number().over(by_score)).where(F.col("n") == k)
        cut = {r["query_id"]: r["score"] for r in cutoff.collect()}
        low = spark.sparkContext.broadcast(np.array([cut.get(i, -np.inf) for i in ids.tolist()]))
        entries = candidates.mapInArrow(_phases_two_and_three(sent, low, k, first_part), columns)
        best = entries.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(by_score))
        top = checkpointed(best.where(F.col("rank") <= k))
        sent.unpersist()
        low.unpersist()
        found = top if found is None else found.unionByName(top)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    return found.select("query_id", "rank", "id", F.col("score").cast("long").alias("score"))


def _row_blocks(batches: Iterator[pa.RecordBatch], queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, type]]:
    """Ids and vectors of up to ROW_BLOCK rows, and the narrowest type in which their scores are exact."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROW_BLOCK):
            part = batch.slice(start, ROW_BLOCK)
            rows = _matrix(part.column(1))
            top = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
            if top >= 2**53:
                raise OverflowError("inner products of these vectors are not exact in double precision")
            yield part.column(0).to_numpy(), rows, np.float32 if top < 2**24 else np.float64


def _table(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(query, pa.int64()), pa.array(row, pa.int64()), pa.array(score, pa.float64())], ["query_id", "id", "score"])


_STEP = 1_024


class _Best:
    """The best scores of different ids for each query among the rows of one task."""

    def __init__(self, queries: int, k: int):
        self.ids, self.scores, self.k = np.full((queries, k), -1), np.full((queries, k), -np.inf), k

    def add(self, part: slice, row_ids: np.ndarray, scores: np.ndarray) -> None:
        n = min(2 * self.k, len(row_ids))
        listed = np.argpartition(-scores, n - 1, axis=1)[:, :n]
        ids = np.concatenate([self.ids[part], row_ids[listed]], axis=1)
        scores = np.concatenate([self.scores[part], np.take_along_axis(scores, listed, 1)], axis=1)
        order = np.lexsort((-scores, ids), axis=1)
        ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
        keep = np.argsort(-scores, axis=1, kind="stable")[:, :self.k]
        self.ids[part], self.scores[part] = np.take_along_axis(ids, keep, 1), np.take_along_axis(scores, keep, 1)


def _leading(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best of these entries, so that thousands of equal vectors send k of them."""
    order = np.lexsort((-score, row, query))
    query, row, score = query[order], row[order], score[order]
    new = np.ones(len(query), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (row[1:] != row[:-1])
    query, row, score = query[new], row[new], score[new]
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], row[keep], score[keep]


def _phase_one(sent, k: int):
    """The best whole scores of a task's rows for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = sent.value
        best = _Best(len(ids), k)
        for row_ids, rows, kind in _row_blocks(batches, queries):
            for at in range(0, len(ids), _STEP):
                part = slice(at, at + _STEP)
                scores = (queries[part].astype(kind) @ rows.astype(kind).T).astype(np.float64)
                scores[ids[part][:, None] == row_ids] = -np.inf
                best.add(part, row_ids, scores)
        query, place = np.nonzero(np.isfinite(best.scores))
        yield _table(ids[query], best.ids[query, place], best.scores[query, place])
    return run


def _phases_two_and_three(sent, low, k: int, first_part: float):
    """Entries that reach the cutoff: the first dimensions of all rows, the others only where they can still matter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, queries), cutoff = sent.value, low.value
        cut = max(1, int(queries.shape[1] * first_part))
        rest_of_query = np.sqrt((queries[:, cut:] ** 2).sum(axis=1))
        for row_ids, rows, kind in _row_blocks(batches, queries):
            rest_of_row = np.sqrt((rows[:, cut:] ** 2).sum(axis=1))
            for at in range(0, len(ids), _STEP):
                part = slice(at, at + _STEP)
                first = queries[part, :cut].astype(kind) @ rows[:, :cut].astype(kind).T
                # One more than the lengths allow, so that their rounding rules nothing out.
                most = rest_of_query[part][:, None] * rest_of_row + 1
                query, row = np.nonzero((first + most >= cutoff[part][:, None]) & (ids[part][:, None] != row_ids))
                for start in range(0, len(query), _STEP * 64):
                    q, r = query[start:start + _STEP * 64], row[start:start + _STEP * 64]
                    score = first[q, r] + np.einsum("ij,ij->i", queries[part][q, cut:], rows[r, cut:])
                    keep = score >= cutoff[part][q]
                    yield _table(*_leading(ids[part][q[keep]], row_ids[r[keep]], score[keep], k))
    return run
