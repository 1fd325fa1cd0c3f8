"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.llm.hot_keys import with_group_aggregates
from foldline.session import materialize


def find_component_roots(pairs_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the lowest node id in its component. Roots get no row.

    ``pairs_df`` has two columns of numeric node ids. The edge count never grows, and path lengths halve each iteration.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges_df = materialize(edges_df.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _large_star(materialize(_small_star(edges_df))).distinct()
        )
    return edges_df


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    with_min_df = with_group_aggregates(edges_df, "node", "root", least=F.min("root"))
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_df.select(node.alias("node"), F.col("least").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    neighbors_df = edges_df.toDF("centre", "node").union(
        edges_df.select("root", "node")
    )
    with_min_df = with_group_aggregates(
        neighbors_df, "centre", "node", least=F.min("node")
    )
    return with_min_df.filter(F.col("node") > F.col("centre")).select(
        "node", F.least("least", "centre").alias("root")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node pointing to a smaller node has no other edge."""
    nodes_df = edges_df.select("node", F.lit(True).alias("points")).union(
        edges_df.select("root", F.lit(False))
    )
    return (
        nodes_df.groupBy("node")
        .agg((F.max("points") & (F.count("*") > 1)).alias("loose"))
        .filter("loose")
        .isEmpty()
    )
