"""Skew-resistant window functions over ordered groups.

Spark sends a whole window partition to one task, and adaptive execution cannot split it. An event log
usually has an encounter that never closes, and a histogram has only a few groups, so one task would
sort a large share of the data. ``OrderedGroups`` returns the same results as a plain window without the skew:

1. A small sample identifies groups larger than ``spark.caseflow.sliceRows`` and provides range boundaries
   that split them into slices of about that size. Boundaries use the full sort key, so even a burst of
   events with the same timestamp is split.
2. Each row is assigned to a slice by binary search, and windows run per slice after a single shuffle.
3. Small auxiliary tables resolve dependencies between slices: copies of the boundary rows for ``lead``
   and ``lag``, and one subtotal per slice for running aggregates. Both are computed in one pass over the
   skewed groups.

If no group is skewed, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from caseflow.functions.columns import ColumnOrName, as_column
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize, with_pushdown_barrier
from caseflow.plans.skew import SAMPLES_PER_SLICE, slice_sample

# Slice index, increasing in sort order within a skewed group; null for groups that are not split.
SLICE = "_slice"

_IS_SLICE_START = "_opens_slice"
_SHIFT = "_slices_moved"
_LAST_ROW = "_last_row"


@dataclass(frozen=True)
class OffsetValue:
    """The value of ``column`` at ``offset`` rows after the current row, or before it if negative."""

    column: str
    offset: int

    def __post_init__(self) -> None:
        # Every slice but a group's last has at least its sampled rows, so the target row is at most one slice away.
        if abs(self.offset) >= SAMPLES_PER_SLICE:
            raise ValueError(
                f"A neighbour must be fewer than {SAMPLES_PER_SLICE} rows away"
            )


class FirstRow:
    """A flag for the first row of each group. Unlike ``position``, it does not depend on other slices."""


@dataclass(frozen=True)
class WindowAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` from a group's first row up to ``last_row``, a window frame bound.

    ``per`` lists additional columns to partition the window by.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    last_row: int
    per: tuple[str, ...] = ()

    @property
    def is_overall(self) -> bool:
        """Whether the window frame covers the whole group."""
        return self.last_row == Window.unboundedFollowing

    def carried(self, subtotal: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the preceding slices' subtotals, or all subtotals if ``is_overall``."""
        frame = slice_window.rowsBetween(
            Window.unboundedPreceding, self.last_row if self.is_overall else -1
        )
        return self.aggregate(self.aggregate(subtotal)).over(frame)

    def complete(self, slice_value: Column, carry: Column) -> Column:
        """Merge the value within a slice with the carry-over from other slices to get the group-level result."""
        if self.is_overall:
            return coalesce(carry, slice_value)
        if self.aggregate is F.sum:
            return coalesce(carry + slice_value, slice_value, carry)
        return {F.min: least, F.max: greatest}[self.aggregate](slice_value, carry)


def lead(column: str, offset: int = 1) -> OffsetValue:
    """Return the value ``offset`` rows later in the group, or null if there is no such row."""
    return OffsetValue(column, offset)


def lag(column: str, offset: int = 1) -> OffsetValue:
    """Return the value ``offset`` rows earlier in the group, or null if there is no such row."""
    return OffsetValue(column, -offset)


def running_aggregate(
    aggregate: Callable[[Column], Column], value: ColumnOrName
) -> WindowAggregate:
    """Aggregate over the current row and all preceding rows."""
    return WindowAggregate(aggregate, as_column(value), Window.currentRow)


def preceding_aggregate(
    aggregate: Callable[[Column], Column], value: ColumnOrName
) -> WindowAggregate:
    """Aggregate over all preceding rows; the result is null for the first row."""
    return WindowAggregate(aggregate, as_column(value), -1)


def group_aggregate(
    aggregate: Callable[[Column], Column], value: ColumnOrName
) -> WindowAggregate:
    """Aggregate over the whole group."""
    return WindowAggregate(aggregate, as_column(value), Window.unboundedFollowing)


def position(*partition_cols: str) -> WindowAggregate:
    """Return the 1-based row number within the group, optionally subdivided by ``partition_cols``."""
    return WindowAggregate(F.sum, lit(1), Window.currentRow, partition_cols)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. Create instances with ``OrderedGroups.of``.

    Chained ``with_columns`` calls share one shuffle, provided that only the first uses ``lead`` or ``lag``.
    """

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool
    _partitions: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Eagerly sample ``df`` and split its skewed groups. With no ``keys``, all rows form one group.

        ``order`` must uniquely identify each row within a group. ``df`` is read more than once, so
        materialize it first if it is expensive to compute.
        """
        bounds_df = _find_slice_boundaries(df, keys, order)
        df = (
            df.withColumn(SLICE, lit(None).cast("int"))
            if bounds_df is None
            else _assign_slices(df, keys, bounds_df)
        )
        return cls(df, tuple(keys), tuple(order), is_sliced=bounds_df is not None)

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, plus the ``SLICE`` column required by ``count_with_groups``."""
        return self._rows.drop(_IS_SLICE_START)

    @property
    def result(self) -> DataFrame:
        """The rows with all added columns."""
        return self._rows.drop(_IS_SLICE_START, SLICE)

    def in_partitions(self, n_partitions: int) -> OrderedGroups:
        """Set the partition count for the next ``with_columns``; useful before memory-intensive operations."""
        return replace(self, _partitions=n_partitions)

    def with_columns(
        self, **functions: OffsetValue | FirstRow | WindowAggregate
    ) -> OrderedGroups:
        """Add columns computed by this module's window functions in a single pass over the sorted rows."""
        offsets = [
            function.offset
            for function in functions.values()
            if isinstance(function, OffsetValue)
        ]
        aggs = {
            name: function
            for name, function in functions.items()
            if isinstance(function, WindowAggregate)
        }
        max_lead = max([0, *offsets])
        max_lag = -min([0, *offsets])
        subtotals_df = (
            self._subtotals(aggs, with_last_row=max_lag == 1)
            if self.is_sliced and aggs
            else None
        )
        df, is_copy = self._rows, lit(False)
        if self.is_sliced and offsets:
            df, is_copy = (
                self._with_border_copies(max_lead, max_lag, subtotals_df),
                col(_SHIFT) != 0,
            )
        if self._partitions:
            df = df.repartition(
                self._partitions, *self.keys, *([SLICE] if self.is_sliced else [])
            )
        columns = {
            name: self._within_slice(function, is_copy)
            for name, function in functions.items()
        }
        df = df.withColumns(columns).filter(~is_copy).drop(_SHIFT)
        df = df if subtotals_df is None else self._add_carries(df, aggs, subtotals_df)
        return replace(self, _rows=df, _partitions=None)

    def _window(
        self, *partition_cols: str, direction: Callable[[str], Column] = asc
    ) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE, *partition_cols).orderBy(
            *map(direction, self.order)
        )

    def _within_slice(
        self, function: OffsetValue | FirstRow | WindowAggregate, is_copy: Column
    ) -> Column:
        if isinstance(function, OffsetValue):
            return F.lead(function.column, function.offset).over(self._window())
        if isinstance(function, FirstRow):
            is_first = row_number().over(self._window()) == 1
            return is_first & ~col(_IS_SLICE_START) if self.is_sliced else is_first
        frame = self._window(*function.per).rowsBetween(
            Window.unboundedPreceding, function.last_row
        )
        return function.aggregate(when(~is_copy, function.value)).over(frame)

    def _divided_rows(self) -> DataFrame:
        return self._rows.filter(col(SLICE).isNotNull())

    def _with_border_copies(
        self, max_lead: int, max_lag: int, subtotals_df: DataFrame | None
    ) -> DataFrame:
        """Pad each slice with the next slice's first ``max_lead`` rows and the previous one's last ``max_lag``."""
        # The first row of each slice is already flagged as its boundary, so the most common case needs no second pass.
        shifts = explode(when(col(_IS_SLICE_START), lit([0, -1])).otherwise(lit([0])))
        df = self._rows.withColumn(_SHIFT, shifts if max_lead == 1 else lit(0))
        if max_lead > 1:
            df = df.unionByName(
                self._outermost_rows(max_lead, asc).withColumn(_SHIFT, lit(-1))
            )
        if max_lag == 1 and subtotals_df is not None:
            last_row = max_by(
                _LAST_ROW, struct(*(col(_LAST_ROW)[name] for name in self.order))
            ).alias(_LAST_ROW)
            last_rows_df = (
                subtotals_df.groupBy(*self.keys, SLICE)
                .agg(last_row)
                .select(f"{_LAST_ROW}.*")
            )
            df = df.unionByName(last_rows_df.withColumn(_SHIFT, lit(1)))
        elif max_lag:
            df = df.unionByName(
                self._outermost_rows(max_lag, desc).withColumn(_SHIFT, lit(1))
            )
        return df.withColumn(SLICE, col(SLICE) + col(_SHIFT))

    def _outermost_rows(
        self, limit: int, direction: Callable[[str], Column]
    ) -> DataFrame:
        """Return each slice's top ``limit`` rows. Spark pushes the limit down, so other rows are not shuffled."""
        rank = row_number().over(self._window(direction=direction))
        return (
            self._divided_rows()
            .withColumn("_rank", rank)
            .filter(col("_rank") <= limit)
            .drop("_rank")
        )

    def _subtotals(
        self, aggs: dict[str, WindowAggregate], with_last_row: bool
    ) -> DataFrame:
        """Compute per-slice subtotals at the finest grain required, materializing them if they are reused."""
        grains = {agg.per for agg in aggs.values()}
        agg_exprs = [agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
        if with_last_row:
            agg_exprs.append(max_by(struct("*"), struct(*self.order)).alias(_LAST_ROW))
        subtotals_df = (
            self._divided_rows()
            .groupBy(*self.keys, SLICE, *sorted(set().union(*grains)))
            .agg(*agg_exprs)
        )
        return (
            materialize(subtotals_df)
            if with_last_row or len(grains) > 1
            else subtotals_df
        )

    def _add_carries(
        self, df: DataFrame, aggs: dict[str, WindowAggregate], subtotals_df: DataFrame
    ) -> DataFrame:
        """Merge the per-slice aggregates in ``df`` with the subtotals of the group's other slices."""
        for grain in sorted({agg.per for agg in aggs.values()}):
            join_keys, slice_window = [*self.keys, SLICE, *grain], Window.partitionBy(
                *self.keys, *grain
            ).orderBy(SLICE)
            carry_exprs = (
                agg.carried(col(name), slice_window).alias(f"_carried_{name}")
                for name, agg in aggs.items()
                if agg.per == grain
            )
            df = join_lookup(
                df,
                subtotals_df.groupBy(*join_keys).agg(*carry_exprs),
                join_keys,
                "left",
            )
        merged_cols = {
            name: agg.complete(col(name), col(f"_carried_{name}"))
            for name, agg in aggs.items()
        }
        return df.withColumns(merged_cols).drop(*(f"_carried_{name}" for name in aggs))


def count_with_groups(
    df: DataFrame, key: str, group_cols: Sequence[str], **sum_cols: Column
) -> DataFrame:
    """Count rows (``n``) and distinct ``key`` values (``n_groups``), and sum ``sum_cols``, by ``group_cols``.

    ``df`` must derive from ``OrderedGroups.rows``. ``count_distinct`` would shuffle one row per group and
    value; instead, unsplit groups are counted in their existing partitions and only split groups keep their key.
    """
    totals = [F.sum(name).alias(name) for name in ("n", *sum_cols)]
    per_slice_df = df.groupBy(key, SLICE, *group_cols).agg(
        count("*").alias("n"),
        *(F.sum(column).alias(name) for name, column in sum_cols.items()),
    )
    skewed_key = when(col(SLICE).isNotNull(), col(key)).alias("_divided_group")
    partial_counts_df = per_slice_df.groupBy(skewed_key, *group_cols).agg(
        count("*").alias("_parts"), *totals
    )
    n_groups = when(col("_divided_group").isNull(), col("_parts")).otherwise(1)
    return partial_counts_df.groupBy(*group_cols).agg(
        F.sum(n_groups).alias("n_groups"), *totals
    )


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Return one materialized row of sorted slice boundaries and group hashes, or None if there is no skew."""
    with slice_sample(df.select(*keys, *order), keys) as sample_df:
        if sample_df is None:
            return None
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        bounds_df = sample_df.withColumn("_rank", rank).filter(
            col("_rank") % SAMPLES_PER_SLICE == 0
        )
        sorted_bounds = sort_array(collect_list(struct(*keys, *order)))
        return materialize(
            bounds_df.agg(
                sorted_bounds.alias("cuts"),
                collect_set(_group_hash(keys)).alias("groups"),
            )
        )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], bounds_df: DataFrame
) -> DataFrame:
    """Assign each row of a skewed group a slice index: the number of boundaries at or before it.

    The binary search is unrolled into one projection per bit so that Spark compiles it; a lambda would be
    interpreted, at ten times the cost. Hash collisions are harmless: a small group that collides with a
    skewed one is treated as a split group with a single slice.
    """
    n_bounds, skewed_hashes = bounds_df.select(size("cuts"), "groups").first()
    key_type = bounds_df.schema["cuts"].dataType.elementType
    bounds = bounds_df.select("cuts").scalar()
    key = col("_key")
    slice_index = col("_passed")
    df = df.withColumns(
        {
            "_key": struct(*key_type.names).cast(key_type),
            "_passed": when(_group_hash(keys).isin(skewed_hashes), 0),
        }
    )
    for bit in reversed(range(n_bounds.bit_length())):
        is_at_or_after_bound = get(bounds, slice_index + (2**bit - 1)) <= key
        df = df.withColumn(
            "_passed",
            when(is_at_or_after_bound, slice_index + 2**bit).otherwise(slice_index),
        )
    slice_cols = {
        SLICE: slice_index,
        _IS_SLICE_START: get(bounds, slice_index - 1).eqNullSafe(key),
    }
    return with_pushdown_barrier(df, **slice_cols).drop("_key", "_passed")
