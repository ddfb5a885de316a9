"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import materialize, remove_own


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links (a long, b long)`` with one node of its component: ``node, label``.

    Each round maps a node to the first of itself and its neighbours, by hash, and draws the links between those,
    until no link is left. The order by hash keeps rounds near the logarithm of the longest path. Nodes without
    links do not appear. Every round is stored, so a lost executor costs no more than that.
    """
    edges, folder = materialize(links.where("a != b").select("a", "b").distinct(), "component-links")
    steps = []
    ranked = lambda node: F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step, _ = materialize(both.groupBy("a").agg(F.min(ranked("b")).alias("to")).select(F.col("a").alias("node"), F.least(ranked("a"), "to")["node"].alias("to")), "component-step")
        steps.append(step)
        done = folder
        edges, folder = materialize(
            edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "component-links")
        remove_own(links.sparkSession, done)
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("a").alias("label")).limit(0)
    # The last round's labels are final; earlier nodes follow theirs through the later rounds.
    labels = steps[-1].select("node", F.col("to").alias("label"))
    for step in reversed(steps[:-1]):
        labels = step.join(labels.select(F.col("node").alias("to"), "label"), "to", "left") \
            .select("node", F.coalesce("label", "to").alias("label"))
    return materialize(labels, "components")[0]


FREQUENT = 1000  # values held by more than one row in so many are frequent; there are fewer of them than this


def attach(rows: DataFrame, facts: DataFrame, on: str, count: str) -> DataFrame:
    """Left join of stored ``rows`` with ``facts``, one per value of ``on``, where few values may hold most rows.

    ``count`` says in ``facts`` how many rows have the value; it is dropped. Frequent values are broadcast, so that their
    rows stay where they are, as do rows without a value; the others are joined by shuffling.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    often = F.broadcast(facts.where(F.col(count) * FREQUENT > total).drop(count))
    rest = facts.where(F.col(count) * FREQUENT <= total).drop(count)
    seldom = rows.where(F.col(on).isNotNull()).join(often.select(on), on, "left_anti").join(rest, on, "left")
    return rows.join(often, on).unionByName(seldom).unionByName(rows.where(F.col(on).isNull()), allowMissingColumns=True)


def smallest_members(rows: DataFrame, node: str, links: DataFrame | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Add to stored ``rows`` with a ``key`` the ``smallest`` key of their component, given ``links`` between nodes or their ``labels``.

    Rows with the same ``node`` are one component. ``smallest`` is null for rows that are alone in theirs, and for those without a node.
    """
    labels = connected_components(links) if labels is None else labels
    nodes, _ = materialize(rows.where(F.col(node).isNotNull()).groupBy(node).agg(F.min("key").alias("first"), F.count("*").alias("n")), "component-nodes")
    linked, _ = materialize(nodes.join(labels.withColumnRenamed("node", node), node), "component-members")
    groups, _ = materialize(linked.groupBy("label").agg(F.min("first").alias("smallest"), F.count("*").alias("members")), "component-groups")
    linked = attach(linked, groups, "label", "members").select(node, "smallest", "n")
    alone = nodes.where("n > 1").join(labels.select(F.col("node").alias(node)), node, "left_anti").select(node, F.col("first").alias("smallest"), "n")
    smallest, _ = materialize(linked.unionByName(alone), "component-keys")
    return attach(rows, smallest, node, "n")
