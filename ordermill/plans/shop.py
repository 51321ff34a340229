"""The shop's data model: the cleaned tables and the base views shared by all reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.frames import union_all
from ordermill.operators.joins import (
    HotKeys,
    distinct_in_lanes,
    find_hot_keys,
    bloom_semi_join,
    find_rare_unmatched,
    skew_join,
    with_match_flag,
)
from ordermill.operators.picking import min_row_per_key
from ordermill.operators.validation import (
    Feed,
    FeedValidator,
    clean,
    valid_rows,
    valid_text,
)
from ordermill.plans.enrichment import (
    NEGATIVE_NET_FILTER,
    ORDER_TYPES,
    ORPHAN_COLUMNS,
    PROFILE_TYPES,
    PUBLISHABLE_FILTER,
    attach_customers,
    attach_orders,
    collapse_to_orders,
    with_month,
    with_net_amount,
)
from ordermill.plans.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PARENTS,
    RETURNS,
    read_delivered,
    read_raw,
)
from ordermill.session import run_concurrently
from ordermill.sources.buckets import BucketSpec
from ordermill.sources.workspace import materialize


class Shop:
    """Lazy views over one input batch. A table is read only when a view needs it.

    Cleaning removes only exact duplicates, so an id may still have several rows. The line table
    keeps every combination; the order-level views deduplicate to one row per order and per customer.
    """

    def __init__(
        self,
        raw_reader: Callable[[Feed], DataFrame],
        hot_keys: Callable[[Feed], HotKeys | None] | None = None,
        scratch: str | None = None,
        **overrides: DataFrame,
    ):
        """``raw_reader`` reads a feed as strings. ``overrides`` replace views of the same name.

        ``hot_keys`` returns a feed's skewed foreign key values, or ``None`` if they are unknown.
        By default they are detected by sampling, once per feed and only when a join needs them.
        Intermediate tables are written to the ``scratch`` directory, if provided.
        """
        unknown = [
            name
            for name in overrides
            if not isinstance(vars(Shop).get(name), cached_property)
        ]
        if unknown:
            raise TypeError(f"Shop has no view named {', '.join(unknown)}")
        self.raw = cache(raw_reader)
        self.hot_keys = hot_keys or cache(self._sample_hot_keys)
        self.scratch, self._given = scratch, overrides
        vars(self).update(overrides)

    @classmethod
    def from_delivery(
        cls, spark: SparkSession, input_dir: str, multiline: bool = False
    ) -> Shop:
        """Create a shop from a directory of CSV exports, read as in the batch job."""
        return cls(partial(read_delivered, spark, input_dir, multiline=multiline))

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> Shop:
        """Create a shop from a directory of raw Parquet tables."""
        return cls(partial(read_raw, spark, tables_dir))

    @classmethod
    def from_views(cls, scratch: str | None = None, **views: DataFrame) -> Shop:
        """Create a shop from precomputed views, without access to raw tables."""

        def raise_missing_feed(feed: Feed) -> DataFrame:
            raise LookupError(f"This shop was given no {feed.name}")

        return cls(raise_missing_feed, scratch=scratch, **views)

    @classmethod
    def from_lines(cls, lines: DataFrame, returns: DataFrame, scratch: str) -> Shop:
        """Create a shop for the summaries from a materialized line table and cleaned returns."""
        flagged_orders = cls.from_views(returns=returns).with_returned(
            collapse_to_orders(lines)
        )
        grain = materialize(flagged_orders, scratch)
        orders = grain.drop(*PROFILE_TYPES)
        customers = materialize(
            grain.select("customer_id", *PROFILE_TYPES).distinct(), scratch
        )
        shop = cls.from_views(
            scratch,
            orders=orders.drop("returned"),
            customers=customers,
            returns=returns,
        )
        return shop.as_published(lines, orders)

    def as_published(self, lines: DataFrame, orders_with_returned: DataFrame) -> Shop:
        """Return a copy for the summaries, backed by materialized line and order tables."""
        orders = orders_with_returned.drop("returned")
        # An order's lines are co-located in the line table, so they aggregate before any shuffle.
        return self.replacing(
            **dict.fromkeys(("publishable_orders", "published_orders"), orders),
            **dict.fromkeys(("lines", "order_items"), lines),
            orders_with_returned=orders_with_returned,
            possibly_returned_orders=orders_with_returned.filter("returned").drop(
                "returned"
            ),
        )

    def replacing(self, **views: DataFrame) -> Shop:
        """Return a copy with views overridden, e.g. by merged orders or materialized lines."""
        return Shop(self.raw, self.hot_keys, self.scratch, **(self._given | views))

    def working_in(self, scratch: str) -> Shop:
        """Return a copy that uses the ``scratch`` directory, which must outlive its views."""
        return Shop(self.raw, self.hot_keys, scratch, **self._given)

    def storing(self, *view_names: str) -> Shop:
        """Return a shop with the named views materialized in order, for reuse across reports."""
        shop = self
        for name in view_names:
            shop = shop.replacing(**{name: materialize(getattr(shop, name))})
        return shop

    def cleaned_where(
        self, feed: Feed, id_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return a feed's cleaned rows, filtered on id columns by ``id_filter``.

        Cleaning does not change ids, so the filter is pushed down to the raw rows, and excluded
        rows are never parsed or deduplicated.
        """
        if feed.name in self._given:
            return id_filter(self._given[feed.name])
        return clean(id_filter(self.raw(feed)), feed)

    def items_of(self, orders: DataFrame) -> DataFrame:
        """Return the cleaned line items for a small set of orders."""
        hot = self.hot_keys(ORDER_ITEMS)
        return self.cleaned_where(
            ORDER_ITEMS, lambda items: bloom_semi_join(items, orders, "order_id", hot)
        )

    def unmatched(self, child: Feed, parents: DataFrame | None = None) -> DataFrame:
        """Return cleaned rows with no match in ``parents`` (default: the cleaned parent feed)."""
        parent, hot = PARENTS[child], self.hot_keys(child)
        parent_df = self.valid_text(parent) if parents is None else parents
        return self.cleaned_where(
            child, lambda df: find_rare_unmatched(df, parent_df, parent.key, hot)
        )

    def lines_of(self, orders: DataFrame, few: bool = False) -> DataFrame:
        """Build the line table for a subset of ``orders_with_customers``.

        Set ``few`` for a small subset, where it is cheaper to filter the items before cleaning.
        """
        if few:
            return attach_orders(
                self.items_of(orders), orders, self.hot_keys(ORDER_ITEMS)
            )
        buckets = self.buckets(ORDER_ITEMS)
        return union_all(self.with_parents(ORDER_ITEMS, orders, attach_orders, buckets))

    def all_orders_with_customers(self) -> DataFrame:
        """Return ``orders_with_customers`` for near-full scans, where bucketing is worthwhile."""
        if "orders_with_customers" in self._given or not (
            buckets := self.buckets(ORDERS)
        ):
            return self.orders_with_customers
        return union_all(
            self.with_parents(ORDERS, self.customers, attach_customers, buckets)
        )

    def buckets(self, feed: Feed) -> BucketSpec | None:
        """Return the bucket spec for a large feed's parent join, if its hot keys are known."""
        if feed.name in self._given or self.hot_keys(feed) is None:
            return None
        parent = PARENTS[feed]
        return BucketSpec.fitting(
            self.raw(feed),
            parent.key,
            lambda: self._source(parent).count(),
            self.scratch,
        )

    def with_parents(
        self,
        feed: Feed,
        parents: DataFrame,
        join_fn: Callable[..., DataFrame],
        buckets: BucketSpec | None,
    ) -> list[DataFrame]:
        """Join a cleaned feed to ``parents``, returning DataFrames with disjoint parent ids.

        With ``buckets``, both sides are written eagerly and the first result needs no shuffle.
        Rows with hot keys would skew a bucket, so they go through a separate salted join.
        """
        hot = self.hot_keys(feed)
        if not buckets:
            return [join_fn(self.bound_for_parents(feed), parents, hot)]
        validator = FeedValidator(self.raw(feed), feed)

        def bucket_non_hot_rows(df: DataFrame) -> DataFrame:
            return buckets.store_scanned(df.filter(~hot.is_hot)).distinct()

        def distinct_hot_rows(df: DataFrame) -> DataFrame:
            return df.filter(hot.is_hot).distinct()

        writers = partial(validator.cleaned, bucket_non_hot_rows), partial(
            buckets.store, parents
        )
        children, parents = run_concurrently(parents.sparkSession, writers)
        joined_dfs = [join_fn(children, parents, bucketed=True)]
        if hot:
            salted = join_fn(
                validator.cleaned(distinct_hot_rows), parents.filter(hot.is_hot), hot
            )
            joined_dfs.append(materialize(salted, self.scratch))
        return joined_dfs

    def bound_for_parents(self, feed: Feed) -> DataFrame:
        """Like ``cleaned``, but deduplication shares a shuffle with the join to the parent feed."""
        if feed.name in self._given or (hot := self.hot_keys(feed)) is None:
            return self.cleaned(feed)
        deduplicate = partial(distinct_in_lanes, hot=hot, deal_by=feed.key)
        return FeedValidator(self.raw(feed), feed).cleaned(deduplicate)

    def cleaned(self, feed: Feed) -> DataFrame:
        """Return the cleaned rows of any of the four feeds."""
        return getattr(self, feed.name)

    def valid(self, feed: Feed) -> DataFrame:
        """Like ``cleaned``, but skips deduplication, saving a shuffle if duplicates are harmless."""
        if feed.name in self._given:
            return self._given[feed.name]
        return valid_rows(self.raw(feed), feed)

    def valid_text(self, feed: Feed) -> DataFrame:
        """Like ``valid``, but cheaper, for steps that read only ids and labels."""
        if feed.name in self._given:
            return self._given[feed.name]
        return valid_text(self.raw(feed), feed)

    @cached_property
    def orders(self) -> DataFrame:
        return clean(self.raw(ORDERS), ORDERS)

    @cached_property
    def order_items(self) -> DataFrame:
        return clean(self.raw(ORDER_ITEMS), ORDER_ITEMS)

    @cached_property
    def customers(self) -> DataFrame:
        return clean(self.raw(CUSTOMERS), CUSTOMERS)

    @cached_property
    def returns(self) -> DataFrame:
        return clean(self.raw(RETURNS), RETURNS)

    @cached_property
    def orders_with_customers(self) -> DataFrame:
        orders = self.bound_for_parents(ORDERS)
        return attach_customers(orders, self.customers, self.hot_keys(ORDERS))

    @cached_property
    def lines(self) -> DataFrame:
        """The published lines, i.e. those of orders with a non-negative net amount."""
        return self.lines_of(
            self.all_orders_with_customers().filter(PUBLISHABLE_FILTER)
        )

    @cached_property
    def lines_with_returned(self) -> DataFrame:
        """The published lines with a ``returned`` flag, computed per order rather than per line."""
        orders = self.orders_with_customers.filter(PUBLISHABLE_FILTER)
        flagged_orders = with_match_flag(
            orders, self.valid_text(RETURNS), "order_id", "returned"
        )
        return self.lines_of(flagged_orders)

    @cached_property
    def negative_lines(self) -> DataFrame:
        """The lines quarantined because their order's net amount is negative."""
        return self.lines_of(
            self.orders_with_customers.filter(NEGATIVE_NET_FILTER), few=True
        )

    @cached_property
    def orphaned_items(self) -> DataFrame:
        """Line items whose order is missing from the input or was rejected."""
        return self.unmatched(ORDER_ITEMS).select(*ORPHAN_COLUMNS)

    @cached_property
    def order_categories(self) -> DataFrame:
        """The distinct (order_id, category) pairs of all cleaned lines."""
        return self.valid_text(ORDER_ITEMS).select("order_id", "category").distinct()

    @cached_property
    def categories_with_returned(self) -> DataFrame:
        """The distinct (order_id, category) pairs of the published lines, with ``returned``."""
        orders = self.with_returned(
            self.publishable_orders.select("order_id").distinct()
        )
        return skew_join(self.order_categories, orders, "order_id")

    @cached_property
    def publishable_orders(self) -> DataFrame:
        """The ``valid`` order rows with a non-negative net amount, with or without lines."""
        return with_net_amount(self.valid(ORDERS)).filter(PUBLISHABLE_FILTER)

    @cached_property
    def settled_orders(self) -> DataFrame:
        """Publishable orders deduplicated by order id, keeping the row that sorts first."""
        deduplicated = min_row_per_key(
            self.publishable_orders, ["order_id"], ORDERS.columns[1:]
        )
        return with_month(deduplicated)

    @cached_property
    def published_orders(self) -> DataFrame:
        """One row per order in the line table, without customer details.

        This avoids building the line table: items are reduced to distinct order ids map-side,
        so even a very large order shuffles only one row per task.
        """
        item_order_ids = self.valid_text(ORDER_ITEMS).select("order_id").distinct()
        return self.settled_orders.join(item_order_ids, "order_id", "left_semi")

    @cached_property
    def orders_with_returned(self) -> DataFrame:
        """The published orders with a ``returned`` flag."""
        return self.with_returned(self.published_orders)

    @cached_property
    def possibly_returned_orders(self) -> DataFrame:
        """The published orders, excluding any already known to have no return."""
        return self.published_orders

    @cached_property
    def published_returns(self) -> DataFrame:
        """Every return of a published order, with that order's columns."""
        orders = self.possibly_returned_orders
        hot = self.hot_keys(RETURNS)
        return skew_join(self.returns, orders, "order_id", "inner", hot, "return_id")

    @cached_property
    def profiles(self) -> DataFrame:
        """Customers deduplicated by customer id, keeping the row that sorts first."""
        return min_row_per_key(
            self.valid(CUSTOMERS), ["customer_id"], list(PROFILE_TYPES)
        )

    @cached_property
    def order_grain(self) -> DataFrame:
        """The published orders with their customer's details."""
        grain = self.with_profile(self.published_orders, "order_id")
        return grain.selectExpr(*ORDER_TYPES, *PROFILE_TYPES)

    def with_profile(self, df: DataFrame, *deal_by: str) -> DataFrame:
        """Left join the customer profiles to ``df``, preserving its row count."""
        return skew_join(
            df, self.profiles, "customer_id", "left", self.hot_keys(ORDERS), deal_by
        )

    def with_returned(self, orders: DataFrame) -> DataFrame:
        """Add a ``returned`` flag to order-grain rows, true if the order has any return."""
        returned_ids = self.valid_text(RETURNS).select("order_id").distinct()
        joined = orders.join(
            returned_ids.withColumn("returned", F.lit(True)), "order_id", "left"
        )
        return joined.withColumn("returned", F.isnotnull("returned"))

    def with_refunds(self, orders: DataFrame) -> DataFrame:
        """Add ``return_count``, ``refunded`` and ``largest_refund`` to order-grain rows.

        The amounts are unrounded, and null if the order has no return with a refund amount.
        """
        refunds = self.returns.groupBy("order_id").agg(
            F.count("*").alias("return_count"),
            F.sum("refund_amount").alias("refunded"),
            F.max("refund_amount").alias("largest_refund"),
        )
        joined = orders.join(refunds, "order_id", "left")
        return joined.withColumn("return_count", F.zeroifnull("return_count"))

    def _source(self, feed: Feed) -> DataFrame:
        return self._given[feed.name] if feed.name in self._given else self.raw(feed)

    def _sample_hot_keys(self, feed: Feed) -> HotKeys:
        join_key = PARENTS[feed].key
        return find_hot_keys(self._source(feed), join_key) or HotKeys([join_key], {})
