"""Level-wise mining of frequent itemsets of any size.

Each row of the working table holds a frequent itemset, the suffix of basket items that could extend
it, and the number of baskets with that itemset and suffix. Each level is a partially aggregated
count and a join. Both can spill to disk, so no task holds a tree of all transactions in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import union_all
from ordermill.operators.joins import salted_join, skew_join
from ordermill.sources.workspace import materialize, successive_tables


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return every set of two or more ``items`` whose ``baskets`` count is at least ``min_support``.

    Infrequent items are dropped before baskets are collected into arrays. At most
    rows / ``min_support`` items are frequent, so if the threshold is proportional to the number of
    baskets, the arrays do not grow with the data. ``basket_items`` must hold distinct
    (basket, item) rows. It is read several times, so it should be materialized.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    candidates = (
        salted_join(basket_items, frequent_items, "item", "left_semi", "basket")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("later"))
        .filter(F.size("later") > 1)
        .select(
            F.slice("later", 1, 0).alias("items"), "later", F.lit(1).alias("baskets")
        )
    )
    frequent_prefixes = _extend_itemsets(candidates)
    levels = []
    with successive_tables(basket_items.sparkSession, "item-sets") as checkpoint:
        while True:
            candidates = _extend_itemsets(
                checkpoint(_project_and_merge(frequent_prefixes))
            )
            support_counts = candidates.groupBy("items").agg(
                F.sum("baskets").alias("baskets")
            )
            levels.append(
                materialize(support_counts.filter(F.col("baskets") >= min_support))
            )
            if levels[-1].isEmpty():
                return union_all(levels)
            frequent_prefixes = skew_join(candidates, levels[-1], "items", "left_semi")


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each item in its suffix, recording that item's ``position``."""
    return itemsets.select("*", F.posexplode("later").alias("position", "next")).select(
        F.array_append("items", F.col("next")).alias("items"),
        "later",
        "position",
        "baskets",
    )


def _project_and_merge(extended: DataFrame) -> DataFrame:
    """Trim each suffix to the items after the one just added, and merge identical rows."""
    suffix = F.slice("later", F.col("position") + 2, F.size("later"))
    return (
        extended.filter(F.col("position") + 1 < F.size("later"))
        .groupBy("items", suffix.alias("later"))
        .agg(F.sum("baskets").alias("baskets"))
    )
