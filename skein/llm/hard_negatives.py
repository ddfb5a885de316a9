"""Hard negatives for contrastive training, found on lists that similar anchors share.

Anchors are clustered by direction. By the triangle inequality for angles, a vector at angle ``t`` from a cluster's
centre is at least ``t - r`` from every anchor within ``r`` of it, which bounds its inner product with all of them
from above. Vectors are put in the order of that bound once per cluster. Every anchor of the cluster walks the list
from the top and stops as soon as the bound of all that is left falls below the last score it still needs, so the
result is exact however far the walk went.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.exact_topk import SCALE, matrix, usable
from skein.session import materialize

ANCHOR_BLOCK = 4096  # anchors searched for together; their vectors are broadcast
CLUSTER = 64  # anchors in a cluster, on average
STEP = 2048  # vectors scored at once along a list
SAMPLE = 16  # one vector in so many is searched first, to start all tasks with scores that must be beaten
NONE = -(1 << 62)  # score of a free place
LAST = (1 << 63) - 1  # above all scores and ids
SLACK = 1e-6  # radians by which rounding may shift an angle

FOUND = "anchor int, want int, vec_id long, score long"


@dataclass
class Anchors:
    """A block of anchors, and the clusters' members with their centre and radius."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    clusters: list[tuple[np.ndarray, np.ndarray, float]]


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _angles(directions: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centre, -1.0, 1.0))


def cluster_anchors(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, rounds: int = 8) -> Anchors:
    """Cluster anchors by direction (spherical k-means, started from evenly spaced rows)."""
    to = _directions(vectors)
    centres = to[np.linspace(0, len(to) - 1, -(-len(to) // CLUSTER)).astype(int)]
    for _ in range(rounds):
        nearest = (to @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, to)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _directions(sums), centres)
    nearest = (to @ centres.T).argmax(axis=1)
    members = [(np.flatnonzero(nearest == i), centre) for i, centre in enumerate(centres)]
    return Anchors(ids, labels, vectors, [(own, centre, _angles(to[own], centre).max()) for own, centre in members if len(own)])


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact while they fit 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _keep_best(scores: np.ndarray, ids: np.ndarray, place: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray) -> None:
    """Enter new finds into the sorted rows ``place`` of the best so far; ties go to the smaller id."""
    rows, row = np.unique(place, return_inverse=True)
    k = scores.shape[1]
    row = np.concatenate([row, np.repeat(np.arange(len(rows)), k)])
    all_scores = np.concatenate([new_scores, scores[rows].ravel()])
    all_ids = np.concatenate([new_ids, ids[rows].ravel()])
    order = np.lexsort([all_ids, -all_scores, row])
    best = order[np.searchsorted(row[order], np.arange(len(rows)))[:, None] + np.arange(k)]
    scores[rows], ids[rows] = all_scores[best], all_ids[best]


def _walk(anchors: Anchors, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> Callable:
    """Per anchor and range ``low`` to ``high`` (anchors x ranges): the ``k`` best scores in it among a task's vectors."""
    ranges = low.shape[1]
    lengths = np.linalg.norm(anchors.vectors, axis=1)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.full((low.size, k), NONE, np.int64)
        ids = np.full((low.size, k), LAST)
        needed = lambda own: np.maximum(low[own], scores[:, -1].reshape(low.shape)[own])
        for batch in batches:
            keys, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors = matrix(batch.column(2))
            to, size = _directions(vectors), np.linalg.norm(vectors, axis=1)
            for own, centre, radius in anchors.clusters:
                bound = size * np.cos(np.maximum(_angles(to, centre) - radius - SLACK, 0))
                order = np.argsort(-bound)
                for at in range(0, len(order), STEP):
                    own = own[lengths[own] * bound[order[at]] + 1 >= needed(own).min(axis=1)]
                    if not len(own):
                        break
                    part = order[at:at + STEP]
                    found = _scores(anchors.vectors[own], vectors[part])
                    fits = (anchors.labels[own][:, None] == labels[part]) == same_label
                    fits &= anchors.ids[own][:, None] != keys[part]
                    wanted = fits[:, None, :] & (found[:, None, :] >= needed(own)[:, :, None]) & (found[:, None, :] <= high[own][:, :, None])
                    anchor, want, row = np.nonzero(wanted)
                    if len(row):
                        _keep_best(scores, ids, own[anchor] * ranges + want, found[anchor, row], keys[part[row]])
        place, rank = np.nonzero(scores > NONE)
        yield pa.record_batch([pa.array(place // ranges, pa.int32()), pa.array(place % ranges, pa.int32()),
                               pa.array(ids[place, rank]), pa.array(scores[place, rank])], ["anchor", "want", "vec_id", "score"])

    return walk


def _best(rows: DataFrame, anchors: Anchors, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best of all rows in each range, ranked: ``anchor, want, vec_id, score, rank``."""
    ranking = Window.partitionBy("anchor", "want").orderBy(F.desc("score"), "vec_id")
    search = lambda some, least: some.mapInArrow(_walk(anchors, least, high, k, same_label), FOUND) \
        .withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    # The k-th best of some vectors is a bound that the k-th best of all cannot fall below.
    first = search(rows.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0), low).where(F.col("rank") == k).toPandas()
    low = low.copy()
    low[first["anchor"], first["want"]] = first["score"]
    return search(rows, low)


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the best rows of other labels that are not too near.

    A negative's score lies between ``least`` and ``most`` percent of the positive's. Components count as ``floor(256 * x)``,
    scores are inner products, ties go to the smaller id. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; fewer than asked for are all returned, and a positive without any gives no row.
    Rows whose label or vector is null, and vectors that are empty or hold null or non-finite numbers, take no part;
    vectors meet only others of their length. Keys should be unique; of rows that repeat one, each counts.

    Anchors come in blocks of about ``ANCHOR_BLOCK``, each searched for among all rows in parallel and stored when done.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("v"), is_anchor.alias("asked")) \
        .where(usable("v") & F.col("label").isNotNull()).withColumn("v", F.transform("v", lambda x: F.floor(SCALE * x).cast("double")))
    rows, _ = materialize(rows, "labelled-vectors")
    asked, rows = rows.where("asked").drop("asked"), rows.drop("asked")
    done = []
    for width, n in asked.groupBy(F.size("v")).count().collect():  # one row per vector length
        parts = -(-n // ANCHOR_BLOCK)
        alike = rows.where(F.size("v") == width)
        for part in range(parts):
            block = asked.where((F.size("v") == width) & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part)).toArrow()
            if len(block):
                done.append(materialize(_block(alike, block, positives, negatives, least, most), "hard-negatives")[1])
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return vectors.sparkSession.read.schema(columns).parquet(*done) if done else vectors.sparkSession.createDataFrame([], columns)


def _block(rows: DataFrame, block: pa.Table, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """Hard negatives of one block of anchors (``id, label, v``)."""
    ids, labels, vectors = (block.column(i).combine_chunks() for i in range(3))
    anchors = cluster_anchors(ids.to_numpy(), labels.to_numpy(), matrix(vectors))
    everything = np.full((len(block), 1), NONE), np.full((len(block), 1), LAST)
    near = _best(rows, anchors, *everything, positives, True).toPandas()
    low, high = np.ones((2, len(block), positives), np.int64) * np.array([LAST, NONE])[:, None, None]  # no positive: an empty range
    place = near["anchor"], near["rank"] - 1
    low[place], high[place] = -(-least * near["score"] // 100), most * near["score"] // 100
    low[low > high] = LAST
    known = rows.sparkSession.createDataFrame(
        near.assign(want=near["rank"] - 1, anchor_id=anchors.ids[near["anchor"]])[["anchor", "want", "anchor_id", "vec_id", "score"]],
        "anchor int, want int, anchor_id long, positive_id long, positive_score long")
    return _best(rows, anchors, low, high, negatives, False).join(F.broadcast(known), ["anchor", "want"]) \
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
