"""Skew-tolerant window operations over ordered groups that stay exact and parallel.

A window sends each group to a single task. That is the fastest plan for small groups, and is what
:class:`Groups` does. A group larger than ``spark.tariffmill.maxGroupRows`` is instead split into
consecutive slices: :class:`SlicedGroups` applies the window per slice and carries only a small
summary between slices. Both produce the same results, so an operator is written once and
:func:`apply_over_groups` selects the strategy for each group based on its size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tariffmill.workspace import stage

MAX_GROUP_ROWS = "spark.tariffmill.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Target number of rows per task when repartitioning unsliced groups.
TASK_ROWS = 100_000

_SLICE = "_slice"

Aggregates = Mapping[tuple[str, ...], Mapping[str, Column]]


@dataclass(frozen=True)
class Groups:
    """Groups that each fit in one task, keyed by non-null ``keys`` and ascending by ``order``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The window partition columns. Callers must retain them until the final step."""
        return self.keys

    def look_ahead(
        self,
        df: DataFrame,
        max_offset: int,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Apply ``func(df, window)``, which may read at most ``max_offset`` following rows."""
        return func(df, self._window())

    def forward_fill(
        self, df: DataFrame, *cols: str, within: Sequence[str] = ()
    ) -> DataFrame:
        """Forward-fill nulls in ``cols``, partitioned by the group keys and ``within``."""
        window = self._running(within)
        return df.withColumns(
            {c: F.last(c, ignorenulls=True).over(window) for c in cols}
        )

    def running_sums(self, df: DataFrame, **terms: Column) -> DataFrame:
        """Add each term's cumulative sum within the group, including the current row."""
        return df.withColumns(
            {name: F.sum(t).over(self._running()) for name, t in terms.items()}
        )

    def with_aggregates(self, df: DataFrame, aggregates: Aggregates) -> DataFrame:
        """Add named aggregates per subgroup, keyed by the subgroup's non-null grouping columns.

        A subgroup whose columns are a prefix of the previous subgroup's reuses its sort.
        """
        for within, exprs in aggregates.items():
            window = self._peers(within) if within else Window.partitionBy(*self.keys)
            df = df.withColumns(
                {name: expr.over(window) for name, expr in exprs.items()}
            )
        return df

    def _window(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self.columns, *within).orderBy(*self.order)

    def _peers(self, within: Sequence[str]) -> WindowSpec:
        subgroup_window = Window.partitionBy(*self.keys).orderBy(*within)
        return subgroup_window.rangeBetween(Window.currentRow, Window.currentRow)

    def _running(self, within: Sequence[str] = ()) -> WindowSpec:
        return self._window(within).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )


class SlicedGroups(Groups):
    """Groups split into bounded-size slices, with slice IDs increasing in sort order."""

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, _SLICE)

    def look_ahead(
        self,
        df: DataFrame,
        max_offset: int,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        # A slice may have only one row, so copy its first rows to ``max_offset`` preceding slices.
        target_slices = F.collect_list(_SLICE).over(
            self._slices().rowsBetween(-max_offset, -1)
        )
        slices_df = (
            df.select(*self.columns).distinct().withColumn("_borrowers", target_slices)
        )
        overlap_df = (
            df.withColumn("_place", F.row_number().over(self._window()))
            .filter(F.col("_place") <= max_offset)
            .join(slices_df, list(self.columns))
            .withColumn(_SLICE, F.explode("_borrowers"))
            .select(*df.columns, F.lit(True).alias("_lent"))
        )
        padded_df = df.withColumn("_lent", F.lit(False)).unionByName(overlap_df)
        return func(padded_df, self._window()).filter(~F.col("_lent")).drop("_lent")

    def forward_fill(
        self, df: DataFrame, *cols: str, within: Sequence[str] = ()
    ) -> DataFrame:
        df = stage(df)
        group_cols = [*self.columns, *within]
        sort_key = F.struct(*self.order)
        last_values = (
            F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name in cols
        )
        prior_values = (
            F.last(c, True).over(self._earlier_slices(within)).alias(c) for c in cols
        )
        carry_df = (
            df.groupBy(*group_cols)
            .agg(*last_values)
            .select(*group_cols, F.struct(*prior_values).alias("_carried"))
        )
        filled_df = super().forward_fill(
            df.join(carry_df, group_cols), *cols, within=within
        )
        filled_cols = {name: F.coalesce(name, F.col("_carried")[name]) for name in cols}
        return filled_df.withColumns(filled_cols).drop("_carried")

    def running_sums(self, df: DataFrame, **terms: Column) -> DataFrame:
        totals_df = df.groupBy(*self.columns).agg(
            *(F.sum(t).alias(n) for n, t in terms.items())
        )
        prior_sums = (
            F.sum(name).over(self._earlier_slices()).alias(name) for name in terms
        )
        carry_df = totals_df.select(
            *self.columns, F.struct(*prior_sums).alias("_carried")
        )
        summed_df = super().running_sums(df.join(carry_df, list(self.columns)), **terms)
        sum_cols = {
            name: F.col(name) + F.zeroifnull(F.col("_carried")[name]) for name in terms
        }
        return summed_df.withColumns(sum_cols).drop("_carried")

    def with_aggregates(self, df: DataFrame, aggregates: Aggregates) -> DataFrame:
        df = result_df = stage(df)
        for within, exprs in aggregates.items():
            group_cols = [*self.keys, *within]
            agg_df = df.groupBy(*group_cols).agg(
                *(expr.alias(name) for name, expr in exprs.items())
            )
            result_df = result_df.join(stage(agg_df), group_cols)
        return result_df

    def _slices(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self.keys, *within).orderBy(_SLICE)

    def _earlier_slices(self, within: Sequence[str] = ()) -> WindowSpec:
        return self._slices(within).rowsBetween(Window.unboundedPreceding, -1)


GroupOperator = Callable[[DataFrame, Groups], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def find_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows (default: :func:`max_group_rows`)."""
    is_large = F.col("count") > (max_rows or max_group_rows(df.sparkSession))
    return df.groupBy(*keys).count().filter(is_large).drop("count")


def apply_over_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], func: GroupOperator
) -> DataFrame:
    """Apply ``func(df, groups)`` to small groups directly and to large groups in slices.

    ``df`` is scanned more than once, so stage it first if it is expensive to compute.
    """
    keys, order = tuple(keys), tuple(order)
    sizes_df = df.groupBy(*keys).count()
    n_rows, max_size = sizes_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    if max_size <= max_group_rows(df.sparkSession):
        return func(_repartition_by_keys(df, keys, n_rows), Groups(keys, order))

    large_keys_df = stage(find_large_groups(df, keys))
    unsliced_df = _repartition_by_keys(
        df.join(large_keys_df, list(keys), "left_anti"), keys, n_rows
    )
    sliced_df = _assign_slices(
        df.join(large_keys_df, list(keys), "left_semi"), keys + order
    )
    return func(unsliced_df, Groups(keys, order)).unionByName(
        func(sliced_df, SlicedGroups(keys, order)).drop(_SLICE)
    )


def running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **terms: Column
) -> DataFrame:
    """Apply :meth:`Groups.running_sums` to groups of any size."""
    return apply_over_groups(
        df,
        keys,
        order,
        lambda subset_df, groups: groups.running_sums(subset_df, **terms),
    )


def _repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    # Size partitions by row count. Spark would use compressed bytes, a poor proxy for window cost.
    n_partitions = math.ceil(n_rows / TASK_ROWS)
    if n_partitions > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(n_partitions, *keys)
    return df.repartition(*keys)


def _assign_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    max_rows = F.lit(max_group_rows(df.sparkSession))
    slice_id = F.call_function("div", F.monotonically_increasing_id(), max_rows)
    # Range boundaries are sampled, so stage the result to give every later step the same slices.
    return stage(sorted_df.withColumn(_SLICE, slice_id))
