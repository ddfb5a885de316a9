"""Approximate nearest neighbours by inner product on a neighbour graph built with NN-descent.

The graph starts from neighbours within small random-projection leaves. Rounds of joins then let
the neighbours of each vector meet and keep what is nearer than they had, until a round changes
hardly any edge. Queries search the graph greedily, all at once: every hop joins the best vectors
found so far with their neighbours, until no query finds anything better.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.exact_topk import matrix, usable
from skein.session import materialize, remove_own

NEIGHBOURS = 40
MEETING = 20  # neighbours of each kind (near to a vector, and those it is near to) that meet in a round
LEAF = 1024
TREES = 8
SETTLED = 0.001  # the graph is done when a round changes no more than this share of its edges
BEAM = 128
QUERY_BLOCK = 4096


def _top(rows: DataFrame, owner: str, other: str, most: int) -> DataFrame:
    """The ``most`` best rows of each owner, ties to the smaller id, as column ``place``."""
    order = Window.partitionBy(owner).orderBy(F.desc("score"), other)
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def _leaves(nodes: DataFrame, count: int, width: int, seed: int) -> DataFrame:
    """First neighbours: each tree cuts space by random planes, and vectors of one leaf are compared.

    A leaf that holds more than ``LEAF`` vectors, however alike they are, is cut into parts by hash.
    """
    planes = max(0, int(np.ceil(np.log2(max(1, count / LEAF)))))
    directions = np.random.default_rng(seed).normal(size=(width, TREES * planes))
    middle = nodes.select("v").limit(2000).toArrow().to_pandas()["v"]  # where to cut; any few vectors will do
    cuts = np.median(np.stack(middle) @ directions, axis=0) if planes else np.zeros(0)

    @F.arrow_udf("array<int>")
    def codes(column: pa.Array) -> pa.Array:
        sides = (matrix(column) @ directions > cuts).reshape(len(column), TREES, planes)
        found = (sides * (1 << np.arange(planes))).sum(axis=2)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * TREES, pa.int32()), pa.array(found.ravel(), pa.int32()))

    placed = nodes.select("node", "v", F.posexplode(codes("v")).alias("tree", "leaf"))
    sizes = placed.groupBy("tree", "leaf").agg(F.count("*").alias("n"))  # some leaves per tree, as many as vectors / LEAF
    placed = placed.join(sizes, ["tree", "leaf"]) \
        .withColumn("part", F.pmod(F.xxhash64("node", "tree"), F.ceil(F.col("n") / (2 * LEAF))).cast("int"))

    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        ids, rows = leaf["node"].to_numpy(), np.stack(leaf["v"])
        most = min(NEIGHBOURS, len(ids) - 1)
        if most < 1:
            return pd.DataFrame({"node": ids[:0], "other": ids[:0], "score": np.zeros(0)})
        scores = rows @ rows.T
        np.fill_diagonal(scores, -np.inf)
        best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        return pd.DataFrame({"node": np.repeat(ids, most), "other": ids[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel()})

    found = placed.groupBy("tree", "leaf", "part").applyInPandas(compare, "node long, other long, score double")
    return found.groupBy("node", "other").agg(F.max("score").alias("score"))


def _meetings(graph: DataFrame) -> DataFrame:
    """Which vectors meet at each vector, ``at, member``: the best it is near to, and the best that are near to it."""
    near = graph.where(F.col("place") <= MEETING).select(F.col("node").alias("at"), F.col("other").alias("member"))
    back = _top(graph.select(F.col("other").alias("at"), F.col("node").alias("member"), "score"), "at", "member", MEETING).select("at", "member")
    return near.unionByName(back).distinct()


def _meet(graph: DataFrame, nodes: DataFrame, meetings: DataFrame, before: DataFrame | None) -> DataFrame:
    """One round of NN-descent: the vectors that meet are compared with each other.

    Returns pairs that beat the last neighbour one of them has, in that direction. Two vectors that met at the
    same place in the round ``before`` are not compared again: the last neighbours have only become better since.
    """
    if before is None:
        marked = meetings.withColumn("new", F.lit(True))
    else:
        marked = meetings.join(before.withColumn("old", F.lit(True)), ["at", "member"], "left").select("at", "member", F.col("old").isNull().alias("new"))
        marked = marked.join(marked.where("new").select("at").distinct(), "at", "left_semi")
    worst = graph.groupBy("node").agg(F.min("score").alias("worst"))
    known = nodes.join(worst, "node", "left").select(F.col("node").alias("member"), F.coalesce("worst", F.lit(float("-inf"))).alias("worst"), F.col("v").cast("array<float>").alias("v"))
    lists = marked.join(known, "member").groupBy("at").agg(F.collect_list(F.struct("member", "worst", "v", "new")).alias("m"))  # at most 2 * MEETING

    def compare(batches):
        for batch in batches:
            column = batch.column(0)
            ends, items = column.offsets.to_numpy() - column.offsets[0].as_py(), column.flatten()
            ids, worst, rows = items.field(0).to_numpy(), items.field(1).to_numpy(), matrix(items.field(2))
            new = items.field(3).to_numpy(zero_copy_only=False)
            found = []
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                scores = rows[a:b] @ rows[a:b].T
                np.fill_diagonal(scores, -np.inf)
                i, j = np.nonzero((scores > worst[a:b, None]) & (new[a:b, None] | new[a:b]))
                found.append((ids[a:b][i], ids[a:b][j], scores[i, j]))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["node", "other", "score"])

    return lists.select("m").mapInArrow(compare, "node long, other long, score double").groupBy("node", "other").agg(F.max("score").alias("score"))


def build_graph(nodes: DataFrame, seed: int = 1) -> DataFrame:
    """The neighbour graph of ``nodes (node, v)`` with vectors of one length: ``node, other, score, place``."""
    spark, count, first = nodes.sparkSession, nodes.count(), nodes.select(F.size("v")).first()
    leaves = _top(_leaves(nodes, count, first[0] if first else 1, seed), "node", "other", NEIGHBOURS)
    graph, folder = materialize(leaves.withColumn("new", F.lit(True)), "neighbour-graph")
    before, met = None, None
    settled = count <= LEAF  # one leaf has compared all pairs
    while not settled:
        meetings, meeting = materialize(_meetings(graph), "neighbour-meetings")
        # An edge that was there stays as it was, though a meeting may score it again.
        both = graph.select("node", "other", "score", F.lit(False).alias("new")).unionByName(_meet(graph, nodes, meetings, before).withColumn("new", F.lit(True))) \
            .groupBy("node", "other").agg(F.max("score").alias("score"), F.min("new").alias("new"))
        graph, following = materialize(_top(both, "node", "other", NEIGHBOURS), "neighbour-graph")
        for old in filter(None, (folder, met)):
            remove_own(spark, old)
        before, met, folder = meetings, meeting, following
        settled = graph.where("new").count() <= SETTLED * NEIGHBOURS * count
    if met:
        remove_own(spark, met)
    return graph


def _search(graph: DataFrame, nodes: DataFrame, starts: pd.DataFrame, most: int) -> DataFrame:
    """Greedy search for one block of queries, which are vectors of the graph: ``query, node, score``."""
    spark = graph.sparkSession
    ids = np.sort(starts["node"].to_numpy())
    asked = spark.sparkContext.broadcast((ids, np.stack(starts.set_index("node").loc[ids, "v"])))

    @F.arrow_udf("double")
    def score(query: pa.Array, column: pa.Array) -> pa.Array:
        own, rows = asked.value
        return pa.array(np.einsum("ij,ij->i", rows[np.searchsorted(own, query.to_numpy())], matrix(column)))

    queries = spark.createDataFrame(pd.DataFrame({"query": ids}))
    edges = graph.select(F.col("node").alias("from"), F.col("other").alias("node"))
    fresh = queries.select("query", F.col("query").alias("from"))
    beam, folder = None, None
    for hop in itertools.count():
        met = fresh.join(edges, "from").where("node != query").select("query", "node").distinct()
        if beam is not None:
            met = met.join(beam.select("query", "node"), ["query", "node"], "left_anti")
        met = met.join(nodes, "node").select("query", "node", score("query", "v").alias("score"), F.lit(hop).alias("hop"))
        found = met if beam is None else beam.drop("place").unionByName(met)
        beam, following = materialize(_top(found, "query", "node", max(BEAM, most)), "search-beam")
        if folder:
            remove_own(spark, folder)
        folder = following
        fresh = beam.where(F.col("hop") == hop).select("query", F.col("node").alias("from"))
        if fresh.isEmpty():
            break
    return beam.select("query", "node", "score")


def nearest(vectors: DataFrame, is_query: F.Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id, rank, vec_id, score``, nearest first.

    The score is the inner product in double precision. A query's own row is no candidate; ties go to the smaller
    id. Null and zero vectors and those with null or non-finite components take no part; vectors meet only others
    of their length. Equal vectors are one point of the graph, so that copies do not crowd out other neighbours.
    """
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.transform(F.col(vector).cast("array<double>"), lambda x: x + F.lit(0.0)).alias("v"),
                          is_query.alias("asked")).where(usable("v")).where(norm > 0)
    points = rows.groupBy("v").agg(F.min("id").alias("node"))
    points, _ = materialize(points, "vector-points")
    rows, _ = materialize(rows.join(points, "v").select("id", "node", "asked"), "vector-rows")
    # No answer needs more than the first k + 1 copies of a point.
    copies = rows.withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("n") <= k + 1).select("node", F.col("id").alias("vec_id"))
    results = []
    for (width,) in points.select(F.size("v")).distinct().collect():
        nodes = points.where(F.size("v") == width)
        graph = build_graph(nodes)
        asked = rows.where("asked").select("node").distinct().join(nodes, "node")
        blocks = max(1, -(-asked.count() // QUERY_BLOCK))
        for block in range(blocks):
            starts = asked.where(F.pmod(F.xxhash64("node"), F.lit(blocks)) == block).toArrow().to_pandas()
            if len(starts):
                own = asked.where(F.pmod(F.xxhash64("node"), F.lit(blocks)) == block).select(F.col("node").alias("query"), "node", norm.alias("score"))
                results.append(_search(graph, nodes, starts, k).unionByName(own))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    pairs = _top(found.join(copies, "node"), "query", "vec_id", k + 1).drop("place")  # of the point; its copies share the answer
    pairs = rows.where("asked").select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(pairs, "query").where("query_id != vec_id")
    return _top(pairs, "query_id", "vec_id", k).select("query_id", F.col("place").alias("rank"), "vec_id", "score")
