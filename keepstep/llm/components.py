"""Connected components of a graph, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepstep.llm.frames import aggregate_for_skew_join
from keepstep.llm.scratch import Scratch


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is a materialized edge list with those two columns, where ``root < node``. The number of
    iterations is logarithmic in the graph's size. Each is a min aggregation and a join, so no task ever
    collects a node's adjacency list.
    """
    links, use_large_star = links.distinct(), True
    while not _is_star_forest(links):
        min_neighbours_df = aggregate_for_skew_join(
            links, "node", F.min("root").alias("least")
        )
        links = scratch.store(
            (_large_star if use_large_star else _small_star)(
                links, min_neighbours_df
            ).distinct()
        )
        use_large_star = not use_large_star
    return links


def _large_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, or to the node itself if none is smaller."""
    joined_df = links.join(least.withColumnRenamed("node", "root"), "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return links.join(least, "node").select(
        relinked_node.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = links.selectExpr(
        "stack(2, node, true, root, false) AS (id, has_root)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.bool_or("has_root").alias("has_root"), F.count("*").alias("n_links")
    )
    return degrees_df.filter("has_root AND n_links > 1").isEmpty()
