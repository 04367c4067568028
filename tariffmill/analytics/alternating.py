"""Fit row and column parameters of two-way tables by alternating updates."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffmill.operators.groups import find_large_groups
from tariffmill.workspace import stage, stage_with_cleanup

# Sweeps between convergence checks. For large tables, each interval runs as one Spark query.
ITERATIONS_PER_CHECK = 4

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class FitConfig:
    """Update rule and stopping criteria for an alternating fit.

    Column values are initialised to ``start``. Each sweep updates all rows and then all columns to
    ``refit(target, total, n)``, where ``total`` is the weighted sum of the other axis's values over
    the row's or column's ``n`` cells. The rule must use only arithmetic operators, so that it works
    on both Spark columns and NumPy arrays. Fitting stops after ``sweeps`` sweeps, or when a
    convergence check finds that the last sweep changed none of the table's column values by more
    than ``tolerance``.
    """

    refit: Callable[[ColumnOrArray, ColumnOrArray, ColumnOrArray], ColumnOrArray]
    start: float
    sweeps: float = math.inf
    tolerance: float = 0.0


def fit_tables(cells: DataFrame, config: FitConfig) -> DataFrame:
    """Add the fitted ``row_value`` and ``column_value`` to each cell.

    ``cells`` must have the non-null keys ``table``, ``row`` and ``column``, and the numeric columns
    ``weight``, ``row_target`` and ``column_target``.

    Tables small enough for a single task are fitted in pandas, using one shuffle in total. Larger
    tables stay distributed, with one join and one aggregation per half sweep. Both paths run the
    same number of sweeps for a given table, independent of the other tables.
    """
    if config.sweeps < 1:
        raise ValueError(f"A fit needs at least one iteration, got {config.sweeps}")
    cells = stage(cells)
    large_tables = find_large_groups(cells, ["table"])
    if large_tables.isEmpty():
        return _fit_with_pandas(cells, config)
    large_tables = stage(large_tables)
    small_cells, large_cells = (
        cells.join(large_tables, "table", how) for how in ("anti", "semi")
    )
    fitted_large = stage_with_cleanup(
        cells.sparkSession, lambda: _fit_with_joins(stage(large_cells), config)
    )
    return _fit_with_pandas(small_cells, config).unionByName(fitted_large)


def _fit_with_pandas(cells: DataFrame, config: FitConfig) -> DataFrame:
    update_fn = config.refit
    start = config.start
    max_sweeps = config.sweeps
    tolerance = config.tolerance

    def fit_table(table: pd.DataFrame) -> pd.DataFrame:
        indices_by_axis = {
            axis: pd.factorize(table[axis])[0] for axis in ("row", "column")
        }

        def update_axis(axis: str, other_values: np.ndarray) -> np.ndarray:
            indices = indices_by_axis[axis]
            total = np.bincount(indices, table["weight"] * other_values)[indices]
            return update_fn(
                table[f"{axis}_target"].to_numpy(), total, np.bincount(indices)[indices]
            )

        column_values = np.full(len(table), start)
        max_delta = math.inf
        sweep_count = 0
        while sweep_count < max_sweeps and max_delta > tolerance:
            row_values = update_axis("row", column_values)
            prev_values = column_values
            column_values = update_axis("column", row_values)
            sweep_count += 1
            if sweep_count % ITERATIONS_PER_CHECK == 0:
                max_delta = np.abs(column_values - prev_values).max()
        return table.assign(row_value=row_values, column_value=column_values)

    schema = (
        StructType(list(cells.schema))
        .add("row_value", "double")
        .add("column_value", "double")
    )
    return cells.groupBy("table").applyInPandas(fit_table, schema)


def _fit_with_joins(cells: DataFrame, config: FitConfig) -> DataFrame:
    def update_axis(axis: str, other_axis: str, other_values: DataFrame) -> DataFrame:
        total = F.sum(F.col("weight") * F.col(f"{other_axis}_value"))
        value = config.refit(F.max(f"{axis}_target"), total, F.count("*"))
        joined = cells.join(other_values, ["table", other_axis])
        return joined.groupBy("table", axis).agg(value.alias(f"{axis}_value"))

    columns = cells.select(
        "table", "column", F.lit(config.start).alias("column_value")
    ).distinct()
    final_rows, final_columns, sweep_count = [], [], 0
    while sweep_count < config.sweeps:
        n_sweeps = int(min(ITERATIONS_PER_CHECK, config.sweeps - sweep_count))
        for _ in range(n_sweeps - 1):
            columns = update_axis(
                "column", "row", update_axis("row", "column", columns)
            )
        prev_columns = stage(columns)
        rows = stage(update_axis("row", "column", prev_columns))
        columns = stage(update_axis("column", "row", rows))
        sweep_count += n_sweeps
        compared = columns.join(
            prev_columns.withColumnRenamed("column_value", "was"), ["table", "column"]
        )
        delta = F.abs(F.col("column_value") - F.col("was"))
        should_continue = (delta > config.tolerance) & (sweep_count < config.sweeps)
        active_tables = stage(
            compared.where(should_continue).select("table").distinct()
        )
        final_rows.append(rows.join(active_tables, "table", "anti"))
        final_columns.append(columns.join(active_tables, "table", "anti"))
        if active_tables.isEmpty():
            break
        columns = columns.join(active_tables, "table", "semi")
    rows, columns = (
        reduce(DataFrame.unionByName, dfs) for dfs in (final_rows, final_columns)
    )
    return cells.join(rows, ["table", "row"]).join(columns, ["table", "column"])
