"""Exact top-k by inner product of whole-number vectors, found by distributed histogram selection.

Every vector is scored against every query of a block. Tasks count scores in histograms, the
counts are added up, and the bin that holds a query's k-th score is divided again until that
score is known exactly. One more pass returns what lies above it, and ties by ascending id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096  # queries scored together; their vectors are broadcast
BIN_BITS = 10  # a histogram has 2 ** BIN_BITS bins
SCORES_AT_ONCE = 1 << 20
SCALE = 256


def usable(vector: str = "embedding") -> F.Column:
    """True for vectors that are neither null nor empty and hold finite numbers only."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equal lengths as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _score_blocks(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some vectors and their scores (vectors x queries); a query's own row scores below all others."""
    size = max(1, SCORES_AT_ONCE // len(ids))
    most = np.abs(queries).max(initial=0)
    for batch in batches:
        own = pc.equal(pc.list_value_length(batch.column(1)), queries.shape[1])
        batch = batch.filter(own)
        for at in range(0, len(batch), size):
            part = batch.slice(at, size)
            rows = np.floor(SCALE * matrix(part.column(1)))
            # Doubles hold whole numbers exactly below 2 ** 53; larger products are added up as integers.
            if most * np.abs(rows).max(initial=0) * queries.shape[1] < 2.0 ** 53:
                scores = (rows @ queries.T).astype(np.int64)
            else:
                scores = rows.astype(np.int64) @ queries.T.astype(np.int64)
            keys = part.column(0).to_numpy()
            scores[keys[:, None] == ids[None, :]] = np.iinfo(np.int64).min
            yield keys, scores


def _count_bins(ids: np.ndarray, queries: np.ndarray, low: np.ndarray, shift: int, bins: int, need: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(len(ids) * bins, np.int64)
        for _, scores in _score_blocks(batches, ids, queries):
            place = scores - low
            inside = (scores >= low) & (place >> shift < bins)
            table += np.bincount(((place >> shift) + np.arange(len(ids)) * bins)[inside], minlength=len(table))
        table = table.reshape(len(ids), bins)
        # Bins below the task's own k-th score cannot hold the k-th score of all.
        above = table[:, ::-1].cumsum(axis=1)[:, ::-1] - table
        query, place = np.nonzero((table > 0) & (above < need[:, None]))
        yield pa.record_batch([pa.array(query, pa.int32()), pa.array(place, pa.int32()), pa.array(table[query, place], pa.int64())], ["query", "bin", "n"])

    return count


def _select(ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, ties: np.ndarray) -> Callable:
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for keys, scores in _score_blocks(batches, ids, queries):
            row, query = np.nonzero(scores > bound)
            yield pa.record_batch([pa.array(ids[query]), pa.array(keys[row]), pa.array(scores[row, query])], ["query_id", "vec_id", "score"])
            row, query = np.nonzero((scores == bound) & (ties > 0))
            order = np.lexsort([keys[row], query])
            for q, found in zip(*_runs(query[order], keys[row][order]), strict=True):
                held[q] = np.sort(np.concatenate([held.get(q, found[:0]), found]))[:ties[q]]
        for q, found in held.items():
            yield pa.record_batch([pa.array(np.full(len(found), ids[q])), pa.array(found), pa.array(np.full(len(found), bound[q]))], ["query_id", "vec_id", "score"])

    return select


def _runs(labels: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Values of each run of equal labels."""
    cuts = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    return (labels[np.concatenate([[0], cuts])].tolist(), np.split(values, cuts)) if len(labels) else ([], [])


def exact_top_k(vectors: DataFrame, is_query: F.Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best scores of every query against all other rows: ``query_id, rank, vec_id, score``.

    Components count as ``floor(256 * x)``; the score is their inner product. Ties go to the smaller id. Fewer
    than ``k`` candidates are all returned. Unusable vectors and those of another length take no part. Queries
    come in blocks of about ``QUERY_BLOCK``, each scored against all rows in parallel.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(usable("v"))
    asked = vectors.where(is_query).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(usable("v"))
    groups = asked.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n")).collect()  # one row per vector length
    found = []
    for width, n in groups:
        parts = max(1, -(-n // QUERY_BLOCK))
        for part in range(parts):
            block = asked.where((F.size("v") == width) & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part)).toArrow().to_pandas()
            if len(block):
                found.append(_block_top_k(rows, block["id"].to_numpy(np.int64), np.floor(SCALE * np.stack(block["v"])), k))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _block_top_k(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Rows that can be among the ``k`` best of one block of queries; no more than ``k`` ties per task and query."""
    longest = rows.where(F.size("v") == queries.shape[1]).agg(
        F.max(F.aggregate("v", F.lit(0.0), lambda total, x: total + F.floor(SCALE * x) * F.floor(SCALE * x)))).first()[0] or 0.0
    reach = int(np.sqrt(longest) * np.sqrt((queries ** 2).sum(axis=1).max())) + 1
    width = (2 * reach).bit_length()  # scores lie in a range of this many bits from ``low``
    low, above, few = np.full(len(ids), -reach), np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    while width:
        shift = max(0, width - BIN_BITS)
        bins = 1 << (width - shift)
        counts = rows.mapInArrow(_count_bins(ids, queries, low, shift, bins, k - above), "query int, bin int, n long") \
            .groupBy("query", "bin").agg(F.sum("n").alias("n")).toArrow().to_pandas()  # a few bins per query of the block
        table = np.zeros((len(ids), bins), np.int64)
        table[counts["query"], counts["bin"]] = counts["n"]
        higher = table[:, ::-1].cumsum(axis=1)[:, ::-1] - table + above[:, None]
        holds = (higher < k) & (higher + table >= k)
        few |= ~holds.any(axis=1)
        place = holds.argmax(axis=1)
        low = low + (place << shift)
        above = higher[np.arange(len(ids)), place]
        width = shift
    low = np.where(few, -reach - 1, low)  # fewer than k candidates: all of them
    return rows.mapInArrow(_select(ids, queries, low, k - above), "query_id long, vec_id long, score long")
