"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never grows. Each step is a partially aggregated minimum and a salted join, so the
edges of a high-degree node never end up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import HotKeys, find_hot_keys, skew_join
from ordermill.sources.workspace import materialize, successive_tables


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes, including isolated nodes, are omitted from the result.
    """
    node_cols = edges.columns
    links = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    with successive_tables(edges.sparkSession, "components") as checkpoint:
        links = checkpoint(links.filter("node <> root").distinct())
        while True:
            large_star_links = _large_star(links, find_hot_keys(links, "root"))
            updated = _small_star(large_star_links, find_hot_keys(links, "node"))
            updated = checkpoint(
                updated.groupBy("node", "root").agg(F.max("moved").alias("moved"))
            )
            links = updated.drop("moved")
            if updated.filter("moved").isEmpty():
                return materialize(links)


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    return skew_join(links, min_neighbours, "root", "left", hot, "node").select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(links: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Link each node and its smaller neighbours to its smallest neighbour."""
    redirected = F.col("root") != F.col("lowest")
    return skew_join(
        links, _find_min_neighbours(links), "node", hot=hot, deal_by="root"
    ).select(
        F.when(redirected, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("root"),
        (F.col("moved") | redirected).alias("moved"),
    )
