"""Pack pieces into as few fixed-length sequences as possible using hierarchical residual packing.

Pieces are partitioned into equal-sized leaves, and each leaf is packed independently with best-fit
decreasing. Nearly full bins are final. Underfilled bins move up a tree as single items and are
packed with the residuals of neighbouring leaves, level by level. Packing uses only numeric columns;
the remaining columns are joined to the placements once at the end.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import rebatch_by_key
from ordermill.llm.documents import unique_column_name
from ordermill.operators.split_window import SplitWindow
from ordermill.sources.workspace import materialize, materialize_small

SEQUENCE_LENGTH = 2048
# Stop adding levels when a node would exceed this many residual bins. Those bins are then final.
MAX_NODE_ITEMS = 500_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    order: Column | None = None,
    leaf_items: int = 20_000,
    fan_in: int = 16,
    nearly_full: float = 0.995,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id`` and a ``length``.

    Pieces in a sequence are contiguous from offset 0. Leaves are ranges of ``order``, and sequence
    ids increase with it, so packing preserves curriculum order. The default order is a deterministic
    shuffle, which gives every leaf the same length distribution.

    Every row is placed exactly once, including duplicates and rows with a null id; ties on length go
    to the earlier row. A null length counts as 0, and one above ``capacity`` raises ``ValueError``.
    The two new columns overwrite any of the same name. Empty input returns no rows.
    """
    row_id_col = unique_column_name(pieces)
    with_ids = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    materialized = materialize(with_ids)
    count, max_length = materialized.agg(F.count("*"), F.max("length")).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens fits no sequence of {capacity}"
        )
    lengths = materialized.select(
        F.col(row_id_col).alias("row"),
        F.zeroifnull("length").cast("long").alias("length"),
        (F.xxhash64("doc_id", "length") if order is None else order).alias("order"),
    )
    window = SplitWindow([], ["order", "row"], materialize_small)
    items = window.row_number(lengths, "item").drop("order")

    span = leaf_items
    levels = [_pack_nodes(items, span, capacity)]
    while span < count:
        is_underfilled = (F.col("item") == F.col("bin")) & (
            F.col("fill") < nearly_full * capacity
        )
        residuals = (
            levels[-1]
            .filter(is_underfilled)
            .select("item", F.col("fill").alias("length"))
        )
        (max_residuals,) = (
            residuals.groupBy(_node_id(span)).count().agg(F.max("count")).first()
        )
        if (
            max_residuals is None
            or (level_fan_in := min(fan_in, MAX_NODE_ITEMS // max_residuals)) < 2
        ):
            break
        span *= level_fan_in
        levels.append(_pack_nodes(residuals, span, capacity))

    placements = reduce(_apply_parent_placements, reversed(levels)).select(
        F.col("row").alias(row_id_col), F.col("bin").alias("sequence_id"), "offset"
    )
    return materialized.join(placements, row_id_col).drop(row_id_col)


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough remaining capacity.

    Returns each item's bin, identified by the index of the bin's first item, and its offset in it.
    """
    bins_by_remaining = defaultdict(list)
    remaining_capacities = []
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        bin_id, remaining = index, capacity
        if (pos := bisect_left(remaining_capacities, length)) < len(
            remaining_capacities
        ):
            remaining = remaining_capacities[pos]
            bin_id = bins_by_remaining[remaining].pop()
            if not bins_by_remaining[remaining]:
                del remaining_capacities[pos]
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        if not bins_by_remaining[remaining - length]:
            insort(remaining_capacities, remaining - length)
        bins_by_remaining[remaining - length].append(bin_id)
    return bins, offsets


def _node_id(span: int) -> Column:
    return F.expr(f"(item - 1) div {span}").alias("node")


def _pack_nodes(items: DataFrame, span: int, capacity: int) -> DataFrame:
    """Pack each node at one tree level, adding each item's ``bin``, ``offset`` and bin ``fill``."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in rebatch_by_key(batches, "node"):
            lengths = node["length"].to_numpy()
            bins, offsets = best_fit(lengths.tolist(), capacity)
            fills = np.bincount(bins, lengths).astype(np.int64)[bins]
            columns = [
                *node.columns,
                node["item"].take(bins),
                pa.array(offsets),
                pa.array(fills),
            ]
            yield pa.record_batch(
                columns, [*node.column_names, "bin", "offset", "fill"]
            )

    partitioned = items.select("*", _node_id(span)).repartition("node")
    sorted_items = partitioned.sortWithinPartitions("node", F.desc("length"), "item")
    schema = ", ".join(
        f"`{name}` long" for name in [*partitioned.columns, "bin", "offset", "fill"]
    )
    return materialize_small(sorted_items.mapInArrow(pack_partition, schema))


def _apply_parent_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Update each item's bin and offset from its bin's placement at the parent level."""
    parent_placements = upper.selectExpr(
        "item AS bin", "bin AS outer_bin", "offset AS shift"
    )
    return lower.join(parent_placements, "bin", "left").withColumns(
        {
            "bin": F.coalesce("outer_bin", "bin"),
            "offset": F.col("offset") + F.zeroifnull("shift"),
        }
    )
