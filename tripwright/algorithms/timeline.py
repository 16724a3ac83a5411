"""Skew-tolerant window functions over ordered groups of any size.

`Window.partitionBy("bus_id")` sends all of a bus's rows to one task. A `Timeline` first counts the rows
per key. Ordinary groups use that plain window, with one shuffle shared by all later steps. Hot groups
are split into slices and windowed per slice, and a summary table with one row per slice propagates
lag/lead values and running totals across slice boundaries. Both paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripwright.algorithms.slicing import SLICE_COLUMN, split_off_hot_groups
from tripwright.storage import materialize

# The name of an aggregate that can be reapplied to its own partial results, and its input column.
AggregateSpec = tuple[Literal["sum", "min", "max"], Column | str]

AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "min": F.least,
    "max": F.greatest,
}
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class CollectList:
    """A `Timeline.agg` aggregate that collects `element` from rows matching `where`. The list must fit in one row."""

    element: Column
    where: Column | None = None

    def in_order(self, order: Sequence[str]) -> Column:
        """Return an aggregate expression that collects the list, sorted by the `order` columns."""
        entry = F.struct(*order, self.element.alias("element"))
        return F.sort_array(
            F.collect_list(entry if self.where is None else F.when(self.where, entry))
        )["element"]


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by non-null `keys` and sorted by `order` within each group.

    Rows with the same key and order values must be exact duplicates.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None
    # A superset of the input rows that is cheap to count.
    sizes_from: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        keep_copies: bool = True,
        sizes_from: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from rows that are cheap to rescan. `sizes_from` is a superset that is cheaper to count."""
        sizes_from = df if sizes_from is None else sizes_from
        splits = split_off_hot_groups(df, keys, order, sizes_from, keep_copies)
        timeline = cls(tuple(keys), tuple(order), *splits, sizes_from)
        return timeline if keep_copies else timeline.transform(timeline._without_copies)

    @classmethod
    def of_computed(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        """Build a timeline from an expensive DataFrame, materializing it first to avoid recomputation."""
        return cls.of(materialize(df), keys, order)

    @property
    def rows(self) -> DataFrame:
        """All rows as a plain DataFrame."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(SLICE_COLUMN))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply `func`, which must process each group independently and pass through unknown columns."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def where(self, condition: Column | str) -> Timeline:
        """Filter rows by `condition`; later window functions see only the matching rows."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns computed from each row."""
        return self.transform(lambda df: df.withColumns(columns))

    def select(self, *columns: str) -> Timeline:
        """Select the given columns along with the key and order columns."""
        selected = {*self.keys, *self.order, SLICE_COLUMN, *columns}
        return self.transform(
            lambda df: df.select(*(name for name in df.columns if name in selected))
        )

    def within(self, *keys: str) -> Timeline:
        """Add grouping keys. This requires no additional shuffle."""
        return replace(self, keys=self.keys + keys)

    def across(self, *keys: str) -> Timeline:
        """Remove grouping keys added by `within`."""
        return replace(self, keys=tuple(key for key in self.keys if key not in keys))

    def with_next(self, *columns: str) -> Timeline:
        """Add a `next` struct with the given columns of the following row; null on a group's last row."""
        return self._windowed(
            next=_offset_column(columns, F.lead, self.first(*columns))
        )

    def with_previous(self, *columns: str) -> Timeline:
        """Add a `prev` struct with the given columns of the preceding row; null on a group's first row."""
        return self._windowed(prev=_offset_column(columns, F.lag, self.last(*columns)))

    def with_neighbours(self, *columns: str) -> Timeline:
        """Add both `prev` and `next` in one pass."""
        return self._windowed(
            prev=_offset_column(columns, F.lag, self.last(*columns)),
            next=_offset_column(columns, F.lead, self.first(*columns)),
        )

    def with_running(self, **agg_specs: AggregateSpec) -> Timeline:
        """Add running aggregates over each group, up to and including the current row."""
        return self._windowed(
            **{name: _running_aggregate(*spec) for name, spec in agg_specs.items()}
        )

    def with_overall(self, **agg_specs: AggregateSpec) -> Timeline:
        """Add whole-group aggregates to each row."""
        return self._windowed(
            **{name: _group_aggregate(*spec) for name, spec in agg_specs.items()}
        )

    def numbered(self, name: str = "seq") -> Timeline:
        """Add a 1-based row number within each group."""
        return self.with_running(**{name: ("sum", F.lit(1))})

    def runs(self, name: str, continues: Column) -> Timeline:
        """Sessionize each group into runs numbered in column `name`. A run starts wherever `continues` is not true."""
        return self.with_running(
            **{name: ("sum", F.when(continues, 0).otherwise(1))}
        ).within(name)

    def first(self, *columns: str) -> Column:
        """Return an aggregate expression for a struct of the given columns from the group's first row."""
        return F.min_by(F.struct(*columns), F.struct(*self.order))

    def last(self, *columns: str) -> Column:
        """Return an aggregate expression for a struct of the given columns from the group's last row."""
        return F.max_by(F.struct(*columns), F.struct(*self.order))

    def agg(self, *aggregates: Column, **named: Column | CollectList) -> DataFrame:
        """Return one row per group with its keys, then the aggregates, then the collected lists.

        Lists for hot groups are collected and sorted per slice, so the final task
        only has to concatenate them.
        """
        lists = {
            name: value.in_order(self.order)
            for name, value in named.items()
            if isinstance(value, CollectList)
        }
        agg_exprs = [
            *aggregates,
            *(value.alias(name) for name, value in named.items() if name not in lists),
        ]
        sorted_lists = [column.alias(name) for name, column in lists.items()]
        ordinary = self.ordinary.groupBy(*self.keys).agg(*agg_exprs, *sorted_lists)
        if self.hot is None:
            return ordinary

        hot_results = (
            [self.hot.groupBy(*self.keys).agg(*agg_exprs)] if agg_exprs else []
        )
        if lists:
            slice_lists = self.hot.groupBy(*self.keys, SLICE_COLUMN).agg(*sorted_lists)
            merged_lists = (
                F.flatten(CollectList(F.col(name)).in_order([SLICE_COLUMN])).alias(name)
                for name in lists
            )
            hot_results.append(slice_lists.groupBy(*self.keys).agg(*merged_lists))
        return ordinary.unionByName(
            reduce(lambda left, right: left.join(right, list(self.keys)), hot_results)
        )

    def _window(self, df: DataFrame) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([SLICE_COLUMN] if SLICE_COLUMN in df.columns else [])
        ).orderBy(*self.order)

    def _without_copies(self, df: DataFrame) -> DataFrame:
        prev_sort_key = F.struct(
            *(F.lag(name).over(self._window(df)).alias(name) for name in self.order)
        )
        return (
            df.withColumn("_is_copy", prev_sort_key == F.struct(*self.order))
            .where("NOT _is_copy")
            .drop("_is_copy")
        )

    def _windowed(self, **columns: _WindowColumn) -> Timeline:
        def add_columns(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: column.over_rows(self._window(df))
                    for name, column in columns.items()
                }
            )

        windowed = self.transform(add_columns)
        if self.hot is None:
            return windowed

        carry_columns = {f"_carried_{name}": column for name, column in columns.items()}
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        slice_summaries = (
            self.hot.groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(
                    column.slice_summary.alias(name)
                    for name, column in carry_columns.items()
                )
            )
            .withColumns(
                {
                    name: column.over_slices(name, slice_window)
                    for name, column in carry_columns.items()
                }
            )
        )
        merged = {
            name: column.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, column in columns.items()
        }
        # Materialize the summaries so Spark knows their size and broadcasts them only if they are small enough.
        joined = windowed.hot.join(
            materialize(slice_summaries), [*self.keys, SLICE_COLUMN], "left"
        )
        return replace(windowed, hot=joined.withColumns(merged).drop(*carry_columns))


@dataclass(frozen=True)
class _WindowColumn:
    """A window function and the logic to merge its per-slice result with summaries of the other slices."""

    over_rows: Callable[[WindowSpec], Column]
    slice_summary: Column
    over_slices: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _offset_column(
    columns: Sequence[str],
    shift: Callable[[Column | str], Column],
    boundary_row: Column,
) -> _WindowColumn:
    def over_rows(window: WindowSpec) -> Column:
        # Applying lag/lead to a prebuilt struct would shuffle a second copy of its columns.
        adjacent_row = F.struct(
            *(shift(name).over(window).alias(name) for name in columns)
        )
        return F.when(shift(F.lit(True)).over(window), adjacent_row)

    return _WindowColumn(
        over_rows,
        boundary_row,
        lambda summary, window: shift(summary).over(window),
        F.coalesce,
    )


def _running_aggregate(kind: str, value: Column | str) -> _WindowColumn:
    aggregate = AGGREGATES[kind]
    return _WindowColumn(
        over_rows=lambda window: aggregate(value).over(window.rowsBetween(_START, 0)),
        slice_summary=aggregate(value),
        over_slices=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(_START, -1)
        ),
        merge=_MERGE_FUNCTIONS[kind],
    )


def _group_aggregate(kind: str, value: Column | str) -> _WindowColumn:
    aggregate = AGGREGATES[kind]
    return _WindowColumn(
        over_rows=lambda window: aggregate(value).over(
            window.rowsBetween(_START, _END)
        ),
        slice_summary=aggregate(value),
        over_slices=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(_START, _END)
        ),
        merge=lambda _slice_value, group_value: group_value,
    )
