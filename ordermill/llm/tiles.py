"""Partition the members of each bucket into tiles of bounded size for pairwise comparison.

A normal bucket is one tile. An oversized bucket is split into blocks, and each pair of blocks is a
tile, so that all pairs are still covered without any task holding the whole bucket. Members with the
same ``label`` are already in the same group and need no comparison. This keeps the cost linear when
one large group dominates a bucket: its blocks are paired only with the blocks of other labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import salted_join
from ordermill.sources.workspace import materialize

# Values of ``side``: the row is in an all-pairs tile, in a slice, or in either block of a pair.
WHOLE, SLICE, FIRST, SECOND = range(4)


def assign_tiles(
    members: DataFrame,
    size: int,
    scratch: str,
    complete: bool = True,
    weight: Column | int = 1,
) -> DataFrame:
    """Replace the ``bucket`` of (node, label) rows with ``tile`` and ``side``, and sort by tile.

    Each block has a total row weight of about ``size``. If ``complete`` is false, each block of an
    oversized bucket is an independent slice that is not paired with any other.

    Complete tiles are also sorted by node. The edges chosen to represent a group depend on its row
    order, and a retried task must choose the same ones to stay consistent with the output that its
    first attempt has already sent downstream.
    """
    load = F.sum(F.lit(weight)).alias("load")
    oversized = materialize(
        members.groupBy("bucket").agg(load).filter(F.col("load") > size), scratch
    )
    if oversized.isEmpty():
        tiled = members.withColumns({"tile": F.col("bucket"), "side": F.lit(WHOLE)})
    elif complete:
        oversized_members = salted_join(
            members, oversized, "bucket", "left_semi", "node"
        )
        label_loads = oversized_members.groupBy("bucket", "label").agg(load)
        tiled = _build_block_pairs(members, label_loads, size, scratch)
    else:
        block = F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("load") / size))
        side = F.when(F.isnull("load"), WHOLE).otherwise(SLICE)
        with_load = salted_join(members, oversized, "bucket", "left", "node")
        tiled = with_load.withColumns(
            {"tile": F.xxhash64("bucket", block), "side": side}
        )
    rows = tiled.select("tile", "side", *members.drop("bucket").columns)
    sort_cols = ["tile", "node"] if complete else ["tile"]
    return rows.repartition("tile").sortWithinPartitions(*sort_cols)


def _build_block_pairs(
    members: DataFrame, label_loads: DataFrame, size: int, scratch: str
) -> DataFrame:
    """Replicate rows into one tile per block pair. A bucket's largest label gets the last blocks."""
    layouts = label_loads.groupBy("bucket").agg(
        F.max_by("label", "load").alias("main_label"),
        F.ceil(F.max("load") / size).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / size).alias("outer_blocks"),
    )
    with_layout = salted_join(
        members, materialize(layouts, scratch), "bucket", "left", "node"
    )
    is_main = F.col("label") == F.col("main_label")
    node_hash = F.xxhash64("node")
    n_main = F.zeroifnull("main_blocks")
    n_outer = F.coalesce("outer_blocks", F.lit(1))
    block = F.when(is_main, n_outer + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_tiles = F.when(is_main, n_outer).otherwise(n_outer + n_main)
    other = F.col("other")
    return (
        with_layout.filter(n_outer > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumn(
            "tile",
            F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)),
        )
        .withColumn(
            "side",
            F.when(block < other, FIRST).when(block > other, SECOND).otherwise(WHOLE),
        )
    )
