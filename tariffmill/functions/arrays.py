"""Window-style operations over the elements of an array column. Each runs in linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def aggregate_over_runs(
    items: Column,
    is_run_start: Callable[[Column], Column],
    agg_func: Callable[[Column], Column],
) -> Column:
    """Replace each element with ``agg_func`` applied to the contiguous run that contains it.

    A run starts at the first element and at each index where ``is_run_start`` is true. ``items``
    is evaluated many times, so it must be a plain column or be bound by :func:`let`.
    """

    def expand_runs(start_indices: Column) -> Column:
        def repeat_aggregate(start: Column, run_index: Column) -> Column:
            run_length = (
                F.coalesce(F.get(start_indices, run_index + 1), F.size(items)) - start
            )
            return F.array_repeat(
                agg_func(F.slice(items, start + 1, run_length)), run_length
            )

        return F.flatten(F.transform(start_indices, repeat_aggregate))

    indices = F.transform(items, lambda _, index: index)
    return let(
        F.filter(indices, lambda index: (index == 0) | is_run_start(index)), expand_runs
    )


def forward_fill(values: Column) -> Column:
    """Replace each null in the array with the last preceding non-null value, if there is one."""

    def fill_nulls(items: Column) -> Column:
        return aggregate_over_runs(
            items, lambda index: items[index].isNotNull(), lambda run: run[0]
        )

    return let(values, fill_nulls)
