"""Quantity imputation from export amounts, evaluated on the latest year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import CELL_KEYS
from tariffmill.functions.codes import code_prefix
from tariffmill.workspace import stage

# Code prefix lengths for the median unit value lookup, in fallback order: product, subheading,
# heading, chapter and all trade.
PREFIX_LENGTHS = (9, 6, 4, 2, 0)


def estimate_quantities(cells: DataFrame) -> DataFrame:
    """Estimate the quantity for each positive amount from the median unit value of earlier years.

    The estimate uses the longest code prefix seen in training. The median is robust to quantities
    that are off by a factor of 1,000. ``baseline`` uses the global median.
    """
    cells = stage(cells.filter(F.col("amount") > 0))
    latest_year = cells.agg(F.max("period_year")).scalar()
    cells = cells.withColumn("is_test", F.col("period_year") == latest_year)
    prefix = F.explode(
        F.array(*(code_prefix("hs_code", length) for length in PREFIX_LENGTHS))
    )
    prefix_medians = (
        cells.filter(~F.col("is_test") & F.col("unit_value").isNotNull())
        .withColumn("prefix", prefix)
        .groupBy("prefix")
        .agg(F.exp(_binned_median(F.ln("unit_value"))).alias("median"))
    )
    code_medians = (
        cells.select("hs_code")
        .distinct()
        .withColumn("prefix", prefix)
        .join(prefix_medians, "prefix")
        .groupBy("hs_code")
        .agg(
            F.max_by("median", F.length("prefix")).alias("closest"),
            F.min_by("median", F.length("prefix")).alias("overall"),
        )
    )
    # Default to a unit value of 1 when there is no training data.
    priced = cells.join(stage(code_medians), "hs_code", "left").fillna(
        1.0, ["closest", "overall"]
    )
    return priced.select(
        *CELL_KEYS,
        "amount",
        "quantity",
        "is_test",
        (F.col("amount") / F.col("closest")).alias("estimate"),
        (F.col("amount") / F.col("overall")).alias("baseline"),
    )


def compute_estimation_errors(estimates: DataFrame) -> DataFrame:
    """Compute the median absolute log error of the estimate and the baseline on the test cells."""

    def median_log_error(column: str) -> Column:
        return _binned_median(F.abs(F.ln(F.col(column) / F.col("quantity"))))

    return estimates.filter(F.col("is_test") & (F.col("quantity") > 0)).agg(
        F.count("*").alias("n_test_cells"),
        median_log_error("estimate").alias("estimate_error"),
        median_log_error("baseline").alias("baseline_error"),
    )


def _binned_median(log_value: Column) -> Column:
    """Compute the median of rounded log values, keeping the aggregation buffer small at any scale."""
    return F.median(F.rint(log_value * 1000)) / 1000
