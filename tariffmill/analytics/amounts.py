"""Numeric views of the observations (export amounts and trade cells) used by all analytics.

Both views keep rows that have a nine-character code, a value of 1 to 12 ASCII digits, and a measure
for the row's own month. Rows are not deduplicated, and a null country or customs office is treated
as a distinct key value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.codes import chapter_of, has_product_length, heading_of
from tariffmill.functions.measures import (
    AMOUNT,
    SECOND_QUANTITY,
    extract_country_name,
    is_whole_number,
    is_requested_month_measure,
)
from tariffmill.functions.periods import month_index
from tariffmill.schemas import DATASET_PERIOD_KEY

# A flow is a (product, customs office, destination) combination; a cell is one flow in one month.
FLOW_KEYS = ("hs_code", "customs", "country")
CELL_KEYS = (*DATASET_PERIOD_KEY, *FLOW_KEYS)


def is_valid_observation(*measures: str) -> Column:
    """Check that an observation has a product code and an integer value for one of ``measures``."""
    return (
        is_requested_month_measure(*measures)
        & has_product_length(F.col("hs_code"))
        & is_whole_number(F.col("value"))
    )


def extract_export_amounts(observations: DataFrame) -> DataFrame:
    """Return one row per reported ``amount``, with its ``obs_id`` and cell keys.

    ``chapter``, ``heading`` and the month index ``month`` are included as grouping columns.
    """
    return observations.filter(is_valid_observation(AMOUNT)).select(
        "obs_id",
        *DATASET_PERIOD_KEY,
        "hs_code",
        "customs",
        extract_country_name(F.col("country")).alias("country"),
        chapter_of("hs_code").alias("chapter"),
        heading_of("hs_code").alias("heading"),
        month_index().alias("month"),
        F.col("value").try_cast("bigint").alias("amount"),
    )


def sum_by(amounts: DataFrame, *keys: str, name: str = "amount") -> DataFrame:
    """Sum ``amount`` grouped by ``keys``."""
    return amounts.groupBy(*keys).agg(F.sum("amount").alias(name))


def sum_nonzero_by(amounts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate with :func:`sum_by` and drop groups whose total is zero."""
    return sum_by(amounts, *keys).filter(F.col("amount") > 0)


def build_trade_cells(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per cell that has an amount, with its second ``quantity`` and ``unit_value``.

    Both measures are aggregated instead of joined row by row, so no amount is duplicated or
    dropped. ``unit_value`` is null unless both sums are positive. The ``keep`` columns must be
    constant within a cell.
    """
    valid_rows = observations.filter(is_valid_observation(AMOUNT, SECOND_QUANTITY))
    is_amount = F.col("measure_label").endswith(AMOUNT)
    value = F.col("value").try_cast("bigint")
    amount = F.col("amount")
    quantity = F.col("quantity")
    return (
        valid_rows.withColumn("country", extract_country_name(F.col("country")))
        .groupBy(*CELL_KEYS, *keep)
        .agg(
            F.sum(F.when(is_amount, value)).alias("amount"),
            F.sum(F.when(~is_amount, value)).alias("quantity"),
        )
        .filter(amount.isNotNull())
        .withColumn(
            "unit_value", F.when((amount > 0) & (quantity > 0), amount / quantity)
        )
    )


def build_priced_cells(observations: DataFrame) -> DataFrame:
    """Return the cells from :func:`build_trade_cells` that have a non-null unit value."""
    return build_trade_cells(observations).filter(F.col("unit_value").isNotNull())
