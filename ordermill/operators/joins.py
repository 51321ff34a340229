"""Skew-tolerant joins for hot keys, such as a guest account or a catch-all order.

Skew is handled in two ways. Hot keys detected by sampling are salted, regardless of session config.
The plan also lets adaptive query execution (AQE) split any other skewed partition.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import is_broadcastable

SAMPLE_SETTING = "spark.ordermill.hotKeys.sampleFraction"
DEFAULT_SAMPLE = "0.01"
MIN_SAMPLE_COUNT = 20
# A key is hot if this many keys of its size would fill a partition. Also caps the hot key count.
HOT_KEYS_PER_PARTITION = 4
# Salt buckets are hash-partitioned and may collide, so keep each much smaller than a partition.
SALTS_PER_PARTITION = 16
# Maximum number of words (rows) in a Bloom filter, giving a broadcast table of about 50 MB.
SIEVE_WORDS = 1 << 20

Columns = str | Sequence[str]

_SALT = "_lane"


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of ``columns``. ``lanes`` maps each key's 64-bit hash to its salt bucket count."""

    columns: Sequence[str]
    lanes: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.lanes)

    @property
    def is_hot(self) -> Column:
        return F.expr(self._is_among(self.lanes)) if self else F.lit(False)

    @property
    def lane_count(self) -> Column:
        """A hot key's salt bucket count. Counts are powers of two, so a few set lookups suffice."""
        cases = (
            f"WHEN {self._is_among(key for key in self.lanes if self.lanes[key] == count)} "
            f"THEN {count}"
            for count in sorted(set(self.lanes.values()), reverse=True)
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    def _is_among(self, hashes: Iterable[int]) -> str:
        columns = ", ".join(f"`{name}`" for name in self.columns)
        return f"xxhash64({columns}) IN ({', '.join(f'{h}L' for h in hashes)})"


def find_hot_keys(df: DataFrame, key: Columns) -> HotKeys | None:
    """Return the keys that would each fill at least a quarter of a shuffle partition, or None.

    Samples the key columns of ``df``, which should be materialized. The result affects only join
    performance, never correctness. There are at most four hot keys per partition, and all of them
    are returned.
    """
    if is_broadcastable(df):
        return None
    conf = df.sparkSession.conf
    columns = _as_list(key)
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = float(conf.get(SAMPLE_SETTING, DEFAULT_SAMPLE))
    sample = df.select(*columns).dropna().sample(fraction, 0)
    counts = sample.select(F.xxhash64(*columns).alias("key")).rollup("key").count()
    frequent = counts.filter(F.col("count") >= MIN_SAMPLE_COUNT).orderBy(
        F.desc("count"), "key"
    )
    counts_by_hash = dict(frequent.take(HOT_KEYS_PER_PARTITION * num_partitions + 1))
    rows_per_partition = counts_by_hash.pop(None, 0) / num_partitions
    rows_per_salt = max(rows_per_partition / SALTS_PER_PARTITION, 1)
    salt_counts = {
        key_hash: 2 ** ceil(log2(count / rows_per_salt))
        for key_hash, count in counts_by_hash.items()
        if count * HOT_KEYS_PER_PARTITION >= rows_per_partition
    }
    return HotKeys(columns, salt_counts) if salt_counts else None


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Columns,
    how: str = "inner",
    hot: HotKeys | None = None,
    deal_by: Columns = (),
) -> DataFrame:
    """Run an inner or left equi-join that spreads skewed keys of ``left`` across many tasks.

    A salt is added to the join key. Each left row with a ``hot`` key is assigned to one of that
    key's salt buckets, and the few matching right rows are replicated to all of them. The salt is a
    hash of ``deal_by``: narrow columns that distinguish rows within a key, such as a row id. This
    preserves predicate pushdown and column pruning. Without ``deal_by``, the salt comes from the
    input partition id, which spreads even exact duplicates; filter ``left`` first in that case.

    For all other rows the salt is derived from the key, which gives the join its own partitioning.
    AQE splits a skewed partition only if no upstream or downstream operator relies on the join's
    partitioning, as a ``groupBy`` on the same key otherwise would. This salt is 0 for all but one
    key in billions, so it compresses well but cannot be constant-folded by the optimizer.

    No join hints are used: Spark broadcasts a side it measures as small and shuffles otherwise.
    If both sides have one row per key, use a plain join, which reuses their partitioning.
    """
    keys = _as_list(on)
    already_salted = _SALT in left.columns
    if hot and not already_salted and is_broadcastable(right):
        hot = None
    if not already_salted:
        left = left.withColumn(_SALT, _lane(keys, hot, deal_by))
    right_salt = _lane(keys)
    if hot:
        all_salts = F.sequence(F.lit(0), hot.lane_count - 1)
        right_salt = F.explode(
            F.when(hot.is_hot, all_salts).otherwise(F.array(right_salt))
        )
    return left.join(right.withColumn(_SALT, right_salt), [*keys, _SALT], how).drop(
        _SALT
    )


def distinct_in_lanes(rows: DataFrame, hot: HotKeys, deal_by: str) -> DataFrame:
    """Salt and deduplicate rows for the left side of a ``skew_join`` with the same ``hot`` keys.

    Duplicates have the same key and salt, so they are dropped in the shuffle the join already
    needs. AQE cannot split that shuffle, so ``hot`` must include every skewed key. Rows with hot
    keys are also deduplicated up front, so one heavily repeated row cannot overload a salt bucket.
    """
    if hot:
        rows = rows.filter(~hot.is_hot).unionByName(rows.filter(hot.is_hot).distinct())
    salted = rows.withColumn(_SALT, _lane(hot.columns, hot, deal_by))
    return salted.repartition(*hot.columns, _SALT).distinct()


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Columns,
    how: str = "inner",
    deal_by: Columns = (),
) -> DataFrame:
    """Sample ``left`` for hot keys, then run ``skew_join``. ``left`` should be cheap to reread."""
    hot = None if is_broadcastable(right) else find_hot_keys(left, on)
    return skew_join(left, right, on, how, hot, deal_by)


def having_match(
    rows: DataFrame,
    others: DataFrame,
    key: str,
    hot: HotKeys | None = None,
    deal_by: Columns = (),
) -> DataFrame:
    """Return rows whose key is in ``others`` (semi join). Either side may be skewed."""
    return skew_join(
        rows, others.select(key).distinct(), key, "left_semi", hot, deal_by
    )


def without_match(
    rows: DataFrame,
    others: DataFrame,
    key: str,
    hot: HotKeys | None = None,
    deal_by: Columns = (),
) -> DataFrame:
    """Return rows whose key is not in ``others`` (anti join). Either side may be skewed."""
    return skew_join(
        rows, others.select(key).distinct(), key, "left_anti", hot, deal_by
    )


def with_match_flag(
    rows: DataFrame,
    others: DataFrame,
    key: str,
    flag_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``flag_col``, true if the row's key is in ``others``. Either side may be skewed."""
    flagged_keys = others.select(key).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(rows, flagged_keys, key, "left", hot).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


class BloomFilter:
    """A broadcast Bloom filter for filtering rows by key without shuffling them.

    It has no false negatives and a few false positives. Its size is capped, so with tens of
    millions of keys or more it passes most rows. Key column types must match on both sides.
    """

    def __init__(self, keys: DataFrame, on: Columns):
        key_hash = F.xxhash64(*_as_list(on))
        word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(SIEVE_WORDS))
        mask = F.lit(0)
        for shift in (0, 6, 12):
            bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_set")
        )
        self._words = F.broadcast(words)
        self._passes = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.bitwise_not("_set")) == 0
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._passes, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._passes, "left_anti")

    def flagged(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col``, true if the filter might contain the row's key."""
        joined = rows.join(self._words, self._passes, "left")
        return joined.withColumn(flag_col, F.isnotnull("_word")).drop("_word", "_set")


def bloom_semi_join(
    rows: DataFrame,
    others: DataFrame,
    key: str,
    hot: HotKeys | None = None,
    deal_by: Columns = (),
) -> DataFrame:
    """Like ``having_match``, for when few rows match. Only Bloom filter hits are shuffled."""
    non_null_keys = others.select(key).filter(F.isnotnull(key))
    return having_match(
        BloomFilter(non_null_keys, key).passed(rows), non_null_keys, key, hot, deal_by
    )


def bloom_anti_join(
    rows: DataFrame, others: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Like ``without_match``, for when few rows match.

    ``rows`` is read twice and should be materialized. Only Bloom filter hits are shuffled.
    """
    bloom = BloomFilter(others.select(F.col(key).cast(rows.schema[key].dataType)), key)
    return bloom.stopped(rows).unionByName(
        without_match(bloom.passed(rows), others, key, hot)
    )


def find_rare_unmatched(
    rows: DataFrame,
    others: DataFrame,
    key: str,
    hot: HotKeys | None = None,
    deal_by: Columns = (),
) -> DataFrame:
    """Return rows whose non-null key is missing from ``others``, assuming there are few.

    For the remaining rows, only the keys are shuffled.
    """
    left_keys, right_keys = (
        side.select(key).filter(F.isnotnull(key)).distinct() for side in (rows, others)
    )
    return bloom_semi_join(
        rows, left_keys.join(right_keys, key, "left_anti"), key, hot, deal_by
    )


def _lane(
    keys: Sequence[str], hot: HotKeys | None = None, deal_by: Columns = ()
) -> Column:
    default_salt = (F.hash(*keys) == 0).cast("int")
    if not hot:
        return default_salt
    hot_salt = F.pmod(
        F.hash(*(_as_list(deal_by) or [F.spark_partition_id()])), hot.lane_count
    )
    # Keep the salt non-nullable so the join does not add a null filter that would recompute it.
    return F.coalesce(F.when(hot.is_hot, hot_salt), default_salt)


def _as_list(columns: Columns) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
