"""Connected components using alternating large-star/small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from gazeloom.llm.storage import materialize_and_cleanup
from gazeloom.session import enable_skew_join_optimization
from gazeloom.workspace import release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node.

    ``edges`` must have two columns of the same orderable type. Edges are treated as undirected and
    deduplicated; self-loops and edges with a null endpoint are ignored. Neighbourhoods are only
    aggregated and joined, so there is no limit on node degree. A path graph converges in a
    logarithmic number of iterations. Each iteration is materialized to the shared directory.
    """
    enable_skew_join_optimization(edges.sparkSession)
    valid_edges_df = edges.toDF("one", "other").where("one != other")
    oriented_df = valid_edges_df.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    current_edges_df = materialize_and_cleanup(oriented_df.distinct())
    while True:
        nodes_df = materialize_and_cleanup(_summarize_neighbourhoods(current_edges_df))
        if nodes_df.where("unsettled").count() == 0:
            release_materialized(current_edges_df)
            return nodes_df.select("node", "component")
        next_edges_df = materialize_and_cleanup(
            _small_star_step(_large_star_step(current_edges_df, nodes_df))
        )
        release_materialized(current_edges_df, nodes_df)
        current_edges_df = next_edges_df


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute the minimum of each node and its neighbours, and flag unconverged nodes.

    At convergence every component is a star, so each leaf has exactly one neighbour.
    """
    bidirectional_df = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    min_neighbour = F.min("neighbour")
    max_neighbour = F.max("neighbour")
    return bidirectional_df.groupBy("node").agg(
        least("node", min_neighbour).alias("component"),
        ((min_neighbour < col("node")) & (min_neighbour != max_neighbour)).alias(
            "unsettled"
        ),
    )


def _large_star_step(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    components_df = nodes.selectExpr("node AS low", "component")
    return edges.join(components_df, "low", "left").selectExpr(
        "high", "component AS low"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    centres_df = edges.groupBy("high").agg(F.min("low").alias("centre"))
    # Spark only splits skewed partitions when both sides of a join come directly from a shuffle.
    joined_df = edges.join(centres_df.hint("rebalance"), "high", "left")
    return joined_df.selectExpr(
        "IF(low = centre, high, low) AS high", "centre AS low"
    ).distinct()
