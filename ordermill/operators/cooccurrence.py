"""Exact top-N item co-occurrence that scales to many very large baskets.

Items below the minimum support are filtered out first. Pairs in a regular basket are generated by
exploding an array of its items. An oversized basket may contain the whole catalogue, so its pairs
are not enumerated. Instead, items that appear in exactly the same oversized baskets form an
equivalence class, and classes are compared using bitmasks of 64 baskets, in tiles of bounded size.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import find_hot_keys, salted_join, skew_join
from ordermill.operators.picking import top_per_group
from ordermill.operators.split_window import SplitWindow
from ordermill.sources.workspace import materialize, scratch_folder

# Baskets with more items than the tile size are treated as oversized.
TILE_SIZE = 128
WORD_BITS = 64


def top_cooccurring_items(
    basket_items: DataFrame, top_n: int, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the ``top_n`` co-occurring items for each item, given distinct (basket, item) rows.

    Pairs must share at least ``min_support`` baskets and are ranked by that count, then by id.
    The output columns are item, rank, companion, together, confidence and lift.
    """
    with scratch_folder(basket_items.sparkSession, "companions") as scratch:
        checkpoint = partial(materialize, scratch=scratch)
        basket_items = checkpoint(basket_items)
        basket_count = basket_items.select("basket").distinct().count()
        frequent = checkpoint(
            basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
        )
        basket_items = checkpoint(
            salted_join(basket_items, frequent, "item", "left_semi", "basket")
        )

        sizes = (
            basket_items.groupBy("basket").count().filter(F.col("count") > tile_size)
        )
        size_window = SplitWindow([], [F.desc("count"), "basket"])
        oversized = checkpoint(
            size_window.row_number(checkpoint(sizes), "number", scratch)
        )
        regular_rows = salted_join(
            basket_items, oversized, "basket", "left_anti", "item"
        )
        oversized_rows = salted_join(basket_items, oversized, "basket", deal_by="item")
        oversized_rows = checkpoint(oversized_rows.select("number", "item"))
        items = checkpoint(
            frequent.toDF("item", "baskets").join(
                _assign_item_classes(oversized_rows), "item", "left"
            )
        )
        basket_classes = checkpoint(
            salted_join(oversized_rows, items, "item")
            .select("number", "class")
            .distinct()
        )
        overlaps = checkpoint(
            _count_overlaps(checkpoint(_build_bitmasks(basket_classes)), tile_size)
        )

        candidates = _select_candidate_pairs(
            items, overlaps.filter(F.col("shared") >= min_support), top_n
        )
        all_pairs = _generate_pairs(regular_rows).unionByName(
            candidates, allowMissingColumns=True
        )
        pairs = checkpoint(
            all_pairs.groupBy("a", "b").agg(F.count("seen").alias("seen"))
        )
        enriched = pairs
        for side, other_side in ("ab", "ba"):
            item_stats = items.toDF(side, f"baskets_{side}", f"class_{side}")
            hot_items = find_hot_keys(pairs, side)
            enriched = skew_join(
                enriched, item_stats, side, "inner", hot_items, other_side
            )
        class_cols = ["class_a", "class_b"]
        pair_counts = salted_join(
            checkpoint(enriched), overlaps, class_cols, "left", ["a", "b"]
        )
        pair_counts = pair_counts.withColumn(
            "together", F.col("seen") + F.zeroifnull("shared")
        )
        frequent_pairs = pair_counts.filter(F.col("together") >= min_support)
        return materialize(_rank_pairs(frequent_pairs, top_n, basket_count))


def _rank_pairs(pairs: DataFrame, top_n: int, basket_count: int) -> DataFrame:
    both_directions = F.expr(
        "stack(2, a, baskets_a, b, baskets_b, b, baskets_b, a, baskets_a)"
    )
    directed = pairs.select(
        "together", both_directions.alias("item", "baskets", "companion", "others")
    )
    top_pairs = top_per_group(
        directed, ["item"], [F.desc("together"), "companion"], top_n, "rank"
    )
    confidence = (F.col("together") / F.col("baskets")).alias("confidence")
    lift = (confidence / (F.col("others") / basket_count)).alias("lift")
    return top_pairs.select("item", "rank", "companion", "together", confidence, lift)


def _generate_pairs(regular_rows: DataFrame) -> DataFrame:
    """Emit one (a, b) row with a < b, flagged ``seen``, per item pair in each regular basket."""
    baskets = regular_rows.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    suffix = F.slice("items", F.col("position") + 2, F.size("items"))
    return baskets.select("items", F.posexplode("items").alias("position", "a")).select(
        "a", F.explode(suffix).alias("b"), F.lit(True).alias("seen")
    )


def _assign_item_classes(oversized_rows: DataFrame) -> DataFrame:
    """Assign each item a ``class``: a 128-bit hash of the set of oversized baskets containing it."""
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "number")).alias(half)
        for half in ("high", "low")
    )
    return oversized_rows.groupBy("item").agg(F.struct(*hash_halves).alias("class"))


def _build_bitmasks(basket_classes: DataFrame) -> DataFrame:
    """Build a membership ``mask`` per class and basket ``group``, with the group's ``size``.

    The 64 baskets in a word form one group if they overlap enough for that to save comparisons.
    """
    bit = F.expr(f"shiftleft(1L, int(number % {WORD_BITS}))")
    with_bits = basket_classes.withColumns(
        {"word": F.expr(f"number DIV {WORD_BITS}"), "bit": bit}
    )
    basket_sizes = with_bits.groupBy("word", "number").count()
    unmerged_costs = basket_sizes.groupBy("word").agg(
        F.sum(F.pow("count", 2)).alias("cost_apart")
    )
    word_sizes = with_bits.groupBy("word").agg(F.count_distinct("class").alias("union"))
    should_merge = F.pow("union", 2) < F.col("cost_apart")
    groups = basket_sizes.join(word_sizes.join(unmerged_costs, "word"), "word").select(
        "number",
        F.when(should_merge, F.col("word") * WORD_BITS)
        .otherwise(F.col("number"))
        .alias("group"),
        F.when(should_merge, F.col("union")).otherwise(F.col("count")).alias("size"),
    )
    hot_baskets = find_hot_keys(basket_classes, "number")
    grouped = skew_join(with_bits, groups, "number", "inner", hot_baskets, "class")
    return grouped.groupBy("group", "size", "class").agg(F.bit_or("bit").alias("mask"))


def _count_overlaps(masks: DataFrame, tile_size: int) -> DataFrame:
    """Count the oversized baskets ``shared`` by each ordered pair of classes, including self-pairs.

    Groups larger than ``tile_size`` are split into tiles, and each tile pair has its own join key.
    """
    num_tiles = F.ceil(F.col("size") / tile_size)
    tile = F.pmod(F.xxhash64("class"), num_tiles)
    other_tile = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    tiled = masks.select("group", "class", "mask", tile, other_tile)
    left = tiled.toDF("group", "class_a", "mask_a", "x", "y")
    right = tiled.toDF("group", "class_b", "mask_b", "y", "x")
    shared_count = F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
    overlapping = left.join(right.hint("merge"), ["group", "x", "y"]).filter(
        shared_count > 0
    )
    return overlapping.groupBy("class_a", "class_b").agg(
        F.sum(shared_count).alias("shared")
    )


def _select_candidate_pairs(
    items: DataFrame, overlaps: DataFrame, top_n: int
) -> DataFrame:
    """Select up to ``top_n + 1`` pairs per item that could rank on oversized baskets alone.

    Items in the same class tie on those baskets and the smaller id wins, so only the first few
    items of each class are needed. The extra candidate makes up for dropping the self-pair.
    """
    item_classes = items.select("item", "class").dropna().toDF("item", "class_a")
    representatives = top_per_group(
        item_classes, ["class_a"], ["item"], top_n + 1, "_rank"
    ).drop("_rank")
    representatives = representatives.toDF("companion", "class_b")
    candidates = salted_join(overlaps, representatives, "class_b", deal_by="class_a")
    by_overlap = [F.desc("shared"), "companion"]
    top_candidates = top_per_group(
        candidates, ["class_a"], by_overlap, top_n + 1, "_rank"
    )
    return (
        salted_join(item_classes, top_candidates, "class_a", deal_by="item")
        .filter("item <> companion")
        .selectExpr("least(item, companion) AS a", "greatest(item, companion) AS b")
    )
