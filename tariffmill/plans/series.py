"""Time series jobs for export amounts."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.analytics import series
from tariffmill.analytics.amounts import extract_export_amounts
from tariffmill.sources.inputs import Inputs


def year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly year-on-year growth and its contribution to total growth."""
    return series.compute_yoy_growth(
        extract_export_amounts(Inputs(spark, data_dir).observations())
    )


def trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, year-to-date and trailing 12-month totals per product and destination."""
    return series.compute_rolling_totals(
        extract_export_amounts(Inputs(spark, data_dir).observations())
    )


def export_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trade flow's spells of consecutive active months and flag the ongoing ones."""
    return series.find_trade_spells(
        extract_export_amounts(Inputs(spark, data_dir).observations())
    )


def growth_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each destination's yearly change into continuing, new and lost products."""
    return series.decompose_trade_margins(
        extract_export_amounts(Inputs(spark, data_dir).observations())
    )


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each heading's monthly exports into trend and seasonal components."""
    return series.adjust_for_seasonality(
        extract_export_amounts(Inputs(spark, data_dir).observations())
    )
