"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.aggregates import deal_out
from cinerank.session import checkpoint_root


def connected_components(edges: DataFrame, a: str, b: str, links_per_task: int = 1_000_000) -> DataFrame:
    """``(node, component)`` for every node with an edge to another; the label is the component's smallest node.

    Each round replaces edges by edges to smaller nodes: first every node links its
    larger neighbours to its smallest one, then its smaller ones. Components turn into
    stars after a number of rounds that grows with the logarithm of their size, also
    for long chains, and the loop ends only when nothing changes. Edges are
    checkpointed every round. Edges with a null end are left out.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v").checkpoint()
    n_links, before = links.count(), None
    while True:
        # Rounds are many and small: a task for every million links, not for every shuffle partition.
        tasks = 1 + n_links // links_per_task
        links = links.coalesce(tasks)
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")).coalesce(tasks)
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks).distinct().coalesce(tasks)
        smallest = larger.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        links = larger.join(smallest, "u").select("v", "m").where("v != m").unionAll(smallest.select("u", "m")) \
            .toDF("u", "v").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return links.toDF("node", "component")
        n_links, before = now[0], now


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest ``right`` id of its connected component.

    Returns ``(left_labels(left, component), right_labels(right, component))``.
    """
    edges = edges.select(F.col(left).cast("long").alias("l"), F.col(right).cast("long").alias("r")).where("l IS NOT NULL AND r IS NOT NULL")
    # Linking all right nodes of a left node to its smallest one joins the same nodes, so left ones can stay out of the search.
    lefts = edges.groupBy("l").agg(F.min("r").alias("r0"))
    links = edges.join(lefts.hint("shuffle_hash"), "l").select("r", "r0").where("r != r0")
    found = connected_components(deal_out(links, "r", "r0").distinct(), "r", "r0")
    rights = edges.select("r").distinct().join(found, F.col("r") == F.col("node"), "left") \
        .select(F.col("r").alias(right), F.coalesce("component", "r").alias("component"))
    return lefts.join(found, F.col("r0") == F.col("node"), "left") \
        .select(F.col("l").alias(left), F.coalesce("component", "r0").alias("component")), rights
