"""Mix sources to target weights that change over the course of training.

A source's schedule is a piecewise linear function, given by its weights at evenly spaced knots from
the start of training to the end. Its integral sets the source's share of all words, and its
cumulative integral gives the words it should have supplied at any time. Each source's documents
repeat in the same pseudorandom order every epoch, and inverting the cumulative integral at a
document's word offset gives its training position. Running totals use split windows, so no source
is processed by a single task.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts
from ordermill.llm.documents import (
    DOC_KEY,
    DOC_KEY_TYPE,
    join_results_deduplicated,
    doc_key,
    unique_column_name,
    sanitized_text,
)
from ordermill.llm.words import WordSpans, as_bytes
from ordermill.operators.joins import find_hot_keys, skew_join
from ordermill.operators.split_window import SplitWindow, sum_before
from ordermill.sources.workspace import materialize, materialize_small

# All sources start with equal weight and then diverge, for mean weights of 1, 2 and 3.
DEFAULT_SCHEDULES = ((2.0, 0.0), (2.0, 2.0), (2.0, 4.0))


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc``, ``source`` and ``size`` (word count) per row."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(WordSpans.of(as_bytes(texts)).counts())

    size = map_texts(sanitized_text(), count_words, "long").alias("size")
    return materialize(docs.select(doc_key(), F.col("source").cast("string"), size))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: tuple[tuple[float, ...], ...] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign ``weights`` to each ``source`` round-robin, in code point order with nulls last."""
    source_window = SplitWindow([], [F.asc_nulls_last("source")], materialize_small)
    numbered = source_window.row_number(docs.select("source").distinct(), "number")
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_idx = ((F.col("number") - 1) % len(schedules)).cast("int")
    return numbered.select("source", schedule_array[schedule_idx].alias("weights"))


def plan_curriculum(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``positions`` and ``taken`` to ``doc_sizes``.

    ``doc_sizes`` is the output of ``compute_document_sizes``. ``schedules`` has one row per
    ``source``, each with the same number (at least two) of non-negative ``weights``. A total of
    ``budget`` times the corpus word count is allocated to sources by mean weight. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.

    A document is sampled whole, once per epoch in which its midpoint falls before the target, so a
    source misses its target by at most half a document. Each occurrence has a position: the number
    of words scheduled across all sources up to that point. The result is deterministic regardless
    of partitioning.

    A null source is treated as a separate source, and a source without a schedule is not sampled.
    Null or empty text has size 0 and no positions. Duplicate rows and rows without an id are each
    counted. Empty input returns no rows.
    """
    # Wrap the source in a struct to get a null-safe join key.
    keyed = doc_sizes.withColumn("origin", F.struct("source"))
    sources = _with_targets(keyed, schedules, budget, max_epochs)
    randomized = keyed.withColumn("draw", F.xxhash64(DOC_KEY, F.lit(seed)))
    source_window = SplitWindow(["source"], ["draw", DOC_KEY], materialize_small)
    with_offsets = source_window.apply(randomized, ahead=sum_before(F.col("size")))
    planned = skew_join(
        with_offsets, sources, "origin", "inner", find_hot_keys(keyed, "origin"), "draw"
    )

    midpoint = F.col("ahead") + F.col("size") / 2
    epoch_size = F.col("source_size")
    epochs = F.ceil(F.try_divide(F.col("target") - midpoint, epoch_size))
    word_offsets = F.transform(
        F.sequence(F.lit(0), epochs - 1), lambda epoch: epoch * epoch_size + midpoint
    )
    times = F.transform(
        word_offsets,
        lambda offset: _inverse_integral(F.col("rates"), F.col("areas"), offset),
    )
    total_rates = F.lit(_total_rates(sources))
    positions = F.transform(
        times, lambda time: F.rint(_integral_at(total_rates, time)).cast("long")
    )
    positions = F.when((F.col("size") > 0) & (epochs > 0), positions).otherwise(
        F.array()
    )
    return planned.select(
        *doc_sizes.columns, "source_size", "target", positions.alias("positions")
    ).withColumn("taken", F.col("size") * F.size("positions"))


def apply_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one full document row per planned position, globally sorted by position.

    A document that occurs in several sources uses the row from the source scheduled there.
    """

    def source_doc_key(doc: Column) -> Column:
        return F.struct(doc, "source").cast(
            f"struct<{DOC_KEY}: {DOC_KEY_TYPE}, source: string>"
        )

    position_col = unique_column_name(docs, "position")
    occurrences = plan.select(
        source_doc_key(F.col(DOC_KEY)).alias(DOC_KEY),
        F.explode("positions").alias(position_col),
    )
    joined = join_results_deduplicated(docs, occurrences, source_doc_key(doc_key()))
    return joined.orderBy(position_col, "doc_id", F.xxhash64("text", "source")).drop(
        position_col
    )


def mix_sources(
    docs: DataFrame, schedules: DataFrame | None = None, **plan_kwargs
) -> DataFrame:
    """Plan and apply a curriculum. Schedules default to ``assign_schedules_round_robin``."""
    doc_sizes = compute_document_sizes(docs)
    schedules = (
        assign_schedules_round_robin(doc_sizes) if schedules is None else schedules
    )
    return apply_training_order(
        docs, plan_curriculum(doc_sizes, schedules, **plan_kwargs)
    )


def _with_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, the ``rates`` scaled to it and their cumulative ``areas``.

    Sources reach their caps in ascending order of cap / weight. Assuming that a prefix of this
    order is capped leaves the rest some words per unit of weight; the correct prefix maximizes it.
    """
    weights = F.coalesce(F.col("weights").cast("array<double>"), F.lit([0.0, 0.0]))
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            schedules.select(F.struct("source").alias("origin"), "weights"),
            "origin",
            "left",
        )
        .withColumn("weights", weights)
        .withColumn("weight", F.element_at(_cumulative_integral(F.col("weights")), -1))
        .withColumn("most", F.col("source_size") * max_epochs)
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted = sources.filter("weight > 0").withColumn(
        "room", F.col("most") / F.col("weight")
    )
    prefix_sums = SplitWindow([], ["room", "origin"], materialize_small).apply(
        weighted,
        capped=sum_before(F.col("most")),
        capped_weight=sum_before(F.col("weight")),
    )
    uncapped_weight = F.greatest(F.lit(total_weight) - F.col("capped_weight"), "weight")
    (words_per_weight,) = prefix_sums.agg(
        F.max((budget * F.lit(total_words) - F.col("capped")) / uncapped_weight)
    ).first()
    target = F.least(F.col("most"), F.col("weight") * (words_per_weight or 0.0))
    scale = F.zeroifnull(F.try_divide(target, F.col("weight")))
    rates = F.transform("weights", lambda weight: weight * scale)
    scaled = sources.select(
        "origin", "source_size", target.alias("target"), rates.alias("rates")
    )
    return scaled.withColumn("areas", _cumulative_integral(F.col("rates")))


def _total_rates(sources: DataFrame) -> list[float]:
    """Sum the rates of all sources at each schedule knot."""
    knot_totals = sources.select(F.posexplode("rates")).groupBy("pos").agg(F.sum("col"))
    return [rate for _, rate in sorted(knot_totals.collect())] or [0.0, 0.0]


def _cumulative_integral(rates: Column) -> Column:
    """Integrate a schedule up to each knot, using the trapezoidal rule with unit spacing."""

    def append_area(areas: Column, segment: Column) -> Column:
        return F.array_append(
            areas, areas[segment] + (rates[segment] + rates[segment + 1]) / 2
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(rates) - 2), F.array(F.lit(0.0)), append_area
    )


def _integral_at(rates: Column, time: Column) -> Column:
    """Integrate a schedule from 0 to ``time``."""
    segment = F.least(time.cast("int"), F.size(rates) - 2)
    elapsed = time - segment
    slope = rates[segment + 1] - rates[segment]
    return _cumulative_integral(rates)[segment] + elapsed * (
        rates[segment] + slope * elapsed / 2
    )


def _inverse_integral(rates: Column, areas: Column, target_area: Column) -> Column:
    """Invert ``_integral_at``: locate the segment using ``areas``, then solve its quadratic."""
    segment = F.least(
        F.size(F.filter(areas, lambda area: area <= target_area)) - 1, F.size(rates) - 2
    )
    remaining = target_area - areas[segment]
    rate = rates[segment]
    slope = rates[segment + 1] - rates[segment]
    rate_at_target = F.sqrt(F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0)))
    return segment + F.zeroifnull(F.try_divide(2 * remaining, rate + rate_at_target))
