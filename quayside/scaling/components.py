"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import named_struct
from quayside.scaling.joins import lookup_join
from quayside.scaling.sizing import materialize_summary
from quayside.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes have no output row.

    ``edges_df`` has two columns, one for each endpoint of an edge.
    """
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges_df = materialize(oriented_df.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize_summary(_large_star(edges_df))))
    return edges_df.toDF("node", "root")


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = lookup_join(edges_df, min_neighbours_df, ["low"])
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges_df, _get_min_neighbours(edges_df), ["high"], "inner")
        .select(
            F.explode(F.array("high", "low")).alias("high"),
            F.col("lowest").alias("low"),
        )
        .where(F.col("high") != F.col("low"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = F.array(
        named_struct(node="high", above=F.lit(True)),
        named_struct(node="low", above=F.lit(False)),
    )
    return (
        edges_df.select(F.inline(endpoints))
        .groupBy("node")
        .agg((F.bool_or("above") & (F.count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
