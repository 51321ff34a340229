"""Declare a source table once, and derive its validation and cleaning from the declaration.

Validation is a single pass without joins: every row is validated during the scan, and the accepted
and rejected rows are two filters on the same DataFrame.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.parsing import parse_date, parse_number, parse_quantity
from ordermill.functions.text import (
    empty_to_null,
    normalize_text,
    is_blank,
    concat_matching_names,
)

ROW_ID = "_source_row_id"
REASON = "rejection_reason"
REASON_SEPARATOR = "; "


@dataclass(frozen=True)
class FieldType:
    """A column's parser, and its SQL type in accepted and in cleaned rows.

    Dates remain strings in accepted rows because deduplication compares the raw date strings: the
    same date in two formats counts as two distinct rows.
    """

    accepted_type: str
    cleaned_type: str
    parse: Callable[[Column], Column] | None = None


TEXT = FieldType("string", "string")
DATE = FieldType("string", "date", parse_date)
NUMBER = FieldType("double", "double", parse_number)
QUANTITY = FieldType("int", "int", parse_quantity)


@dataclass(frozen=True)
class Field:
    """A source column definition.

    A blank value rejects the row if the field is ``required``. Cleaning trims and lowercases a
    ``folded`` field, and replaces nulls with ``default``.
    """

    name: str
    kind: FieldType = TEXT
    required: bool = False
    folded: bool = False
    default: str | float | None = None

    @property
    def numeric(self) -> bool:
        return self.kind in (NUMBER, QUANTITY)


@dataclass(frozen=True)
class Feed:
    """A source table definition. Fields are in file order, and the first is the business key.

    ``flags`` are (column name, SQL condition) pairs, added to the cleaned rows as boolean columns.
    """

    name: str
    fields: tuple[Field, ...]
    flags: tuple[tuple[str, str], ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{field.name} string" for field in self.fields)

    @property
    def typed_schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.kind.accepted_type}" for field in self.fields
        )

    @property
    def cleaned_schema(self) -> str:
        fields = [f"{field.name} {field.kind.cleaned_type}" for field in self.fields]
        return ", ".join([*fields, *(f"{name} boolean" for name, _ in self.flags)])

    @property
    def rejected_schema(self) -> str:
        return f"{self.text_schema}, {ROW_ID} bigint, {REASON} string"


class _FeedExpressions:
    """The validation and cleaning expressions derived from a feed definition.

    Building them takes hundreds of JVM calls, so they are built once per feed and cached.
    """

    def __init__(self, feed: Feed):
        fields = feed.fields
        self.nulled = {
            name: empty_to_null(F.col(name).cast("string")) for name in feed.columns
        }
        self.numbers = {
            f.name: F.col(_parsed_column_name(f)).alias(f.name)
            for f in fields
            if f.numeric
        }
        self.dates = [
            _parsed_column_name(field) for field in fields if field.kind == DATE
        ]
        typed_fields = [field for field in fields if field.kind != TEXT]
        self.parsed = [
            f.kind.parse(F.col(f.name)).alias(_parsed_column_name(f))
            for f in typed_fields
        ]

        # Predicate pushdown would copy a plain projection's expressions into every filter. Filters
        # are not pushed through a generator, so each value is parsed only once.
        self.parsed_once = (
            [F.inline(F.array(F.struct(*self.parsed)))] if self.parsed else []
        )

        checks = [
            (
                "missing_required_{}",
                _is_missing,
                [f for f in fields if f.required and not f.numeric],
            ),
            ("invalid_{}", _is_unparseable, [f for f in fields if f.kind == DATE]),
            ("invalid_numeric_{}", _is_unparseable, [f for f in fields if f.numeric]),
            (
                "missing_{}",
                _is_missing,
                [f for f in fields if f.required and f.numeric],
            ),
        ]
        self.faults = {
            reason_template.format(field.name): predicate(field)
            for reason_template, predicate, checked_fields in checks
            for field in checked_fields
        }
        self.is_rejected = reduce(operator.or_, self.faults.values(), F.lit(False))
        self.reason = F.when(
            self.is_rejected, concat_matching_names(self.faults, REASON_SEPARATOR)
        )

        fields_to_normalize = [
            f for f in fields if f.kind == DATE or f.folded or f.default is not None
        ]
        self.normalised = {
            field.name: _normalised(field) for field in fields_to_normalize
        }
        self.flags = {name: F.expr(condition) for name, condition in feed.flags}


_get_feed_expressions = cache(_FeedExpressions)


@dataclass(frozen=True)
class ValidationResult:
    """The cleaned and rejected rows of a source table."""

    cleaned: DataFrame
    rejected: DataFrame


class FeedValidator:
    """Validate the string values of a batch or streaming DataFrame against a feed's rules.

    Columns that the feed does not declare, such as a file name or a message id, pass through. These
    expressions apply to ``rows``: ``faults`` maps each rejection reason to its condition, in
    reporting order; ``is_rejected`` is true if any matches; ``reason`` concatenates those that do.
    """

    def __init__(self, raw_df: DataFrame, feed: Feed):
        exprs = self._implied = _get_feed_expressions(feed)
        self._columns = raw_df.columns
        self.rows = raw_df.withColumns(exprs.nulled).select("*", *exprs.parsed_once)
        self.typed_columns = [exprs.numbers.get(name, name) for name in self._columns]
        self.faults = exprs.faults
        self.is_rejected = exprs.is_rejected
        self.reason = exprs.reason

    def accepted(self) -> DataFrame:
        """Return the valid rows with numeric fields parsed, keeping duplicates."""
        return self.rows.filter(~self.is_rejected).select(*self.typed_columns)

    def rejected(self) -> DataFrame:
        """Return the invalid rows with their raw values and all rejection reasons."""
        return self.rows.filter(self.is_rejected).select(
            *self._columns, self.reason.alias(REASON)
        )

    def cleaned(self, deduplicate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``deduplicate`` to the accepted rows and normalize the result."""
        typed_df = self.rows.filter(~self.is_rejected).select(
            *self.typed_columns, *self._implied.dates
        )
        return self._normalise(deduplicate(typed_df))

    def cleaned_and_rejected(
        self, materialize: Callable[[DataFrame], DataFrame]
    ) -> ValidationResult:
        """Return cleaned and rejected rows from one scan, written and read back by ``materialize``.

        Rejected rows keep their raw values and a unique row id during deduplication, so only
        accepted rows are deduplicated.
        """
        rejection_details = F.struct(*self._columns, ROW_ID, self.reason.alias(REASON))
        validated_df = with_row_ids(self.rows).select(
            *self.typed_columns,
            *self._implied.dates,
            F.when(self.is_rejected, rejection_details).alias("_rejection"),
        )
        stored_df = materialize(self._normalise(validated_df.distinct()))
        was_rejected = F.isnotnull(f"_rejection.{REASON}")
        return ValidationResult(
            cleaned=stored_df.filter(~was_rejected).drop("_rejection"),
            rejected=stored_df.filter(was_rejected).select("_rejection.*"),
        )

    def sorted_out(
        self, materialize: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the raw rows into (accepted, rejected) in a single scan without a shuffle."""
        rejection_columns = F.when(self.is_rejected, F.col(ROW_ID)).alias(
            ROW_ID
        ), self.reason.alias(REASON)
        stored_df = materialize(
            with_row_ids(self.rows).select(*self._columns, *rejection_columns)
        )
        was_rejected = F.isnotnull(REASON)
        return stored_df.filter(~was_rejected).select(*self._columns), stored_df.filter(
            was_rejected
        )

    def _normalise(self, typed_df: DataFrame) -> DataFrame:
        """Replace date strings with parsed dates, normalize text, fill defaults and add flags."""
        exprs = self._implied
        normalized_df = typed_df.withColumns(exprs.normalised).drop(*exprs.dates)
        return normalized_df.withColumns(exprs.flags) if exprs.flags else normalized_df


def _parsed_column_name(field: Field) -> str:
    return f"_parsed_{field.name}"


def _is_missing(field: Field) -> Column:
    return is_blank(field.name)


def _is_unparseable(field: Field) -> Column:
    return F.isnull(_parsed_column_name(field)) & ~is_blank(field.name)


def _normalised(field: Field) -> Column:
    value = F.col(_parsed_column_name(field) if field.kind == DATE else field.name)
    if field.folded:
        value = normalize_text(value)
    return value if field.default is None else F.coalesce(value, F.lit(field.default))


def with_row_ids(raw_df: DataFrame) -> DataFrame:
    """Add a row id: the partition id in the upper bits, the row's position in the lower 33.

    The id is for tracing a rejected row to its source. It depends on how the input files are split,
    so it must not be used as a join key.
    """
    return raw_df.withColumn(ROW_ID, F.monotonically_increasing_id())


def rejected_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid rows with their source row id and all rejection reasons."""
    return FeedValidator(with_row_ids(raw_df), feed).rejected()


def valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize the accepted rows, keeping duplicates. Unlike ``clean``, this needs no shuffle."""
    return FeedValidator(raw_df, feed).cleaned(lambda df: df)


def valid_text(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the text fields of ``valid_rows``.

    Date and numeric fields are validated during the scan and then dropped.
    """
    exprs = _get_feed_expressions(feed)
    parsed_df = raw_df.withColumns(exprs.nulled).select("*", *exprs.parsed)
    normalized_df = parsed_df.filter(~exprs.is_rejected).withColumns(exprs.normalised)
    return normalized_df.selectExpr(
        *(field.name for field in feed.fields if field.kind == TEXT)
    )


def clean(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate and normalize the accepted rows. Distinct rows that share an id are all kept.

    Partial aggregation removes duplicates before the shuffle, which is keyed by the whole row, so
    neither a heavily duplicated row nor a hot key causes skew.
    """
    return FeedValidator(raw_df, feed).cleaned(lambda df: df.distinct())
