"""Jobs that analyse unit values (amount divided by secondary quantity)."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.analytics import prices
from tariffmill.analytics.amounts import build_priced_cells, build_trade_cells
from tariffmill.sources.inputs import Inputs


def unit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amount and quantity per monthly cell and compute the unit value."""
    return build_trade_cells(Inputs(spark, data_dir).observations())


def unit_value_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 10.0, min_cells: int = 5
) -> DataFrame:
    """Flag likely typos: unit values over ``factor`` times above or below the product median."""
    return prices.find_price_outliers(
        build_priced_cells(Inputs(spark, data_dir).observations()), factor, min_cells
    )


def approx_unit_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of unit value per product and year."""
    return prices.compute_price_quantiles(
        build_priced_cells(Inputs(spark, data_dir).observations())
    )


def unit_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly chained Fisher index per chapter to separate price from volume changes."""
    return prices.compute_chained_index(
        build_priced_cells(Inputs(spark, data_dir).observations())
    )


def unit_value_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's yearly price trend, controlling for changes in the route mix."""
    return prices.fit_price_trends(
        build_priced_cells(Inputs(spark, data_dir).observations())
    )
