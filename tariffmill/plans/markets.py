"""Jobs that analyse the distribution of exports across destinations, offices and products."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.analytics import fitting, markets
from tariffmill.analytics.amounts import extract_export_amounts
from tariffmill.sources.inputs import Inputs


def destination_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the destination concentration (HHI) of each product's yearly exports."""
    return markets.compute_market_concentration(
        extract_export_amounts(Inputs(spark, data_dir).observations())
    )


def office_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customs office's revealed comparative advantage in every heading it exports."""
    return markets.compute_comparative_advantage(
        extract_export_amounts(Inputs(spark, data_dir).observations())
    )


def market_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly product mix similarity (0 to 1) between pairs of listed destinations."""
    inputs = Inputs(spark, data_dir)
    amounts_df = markets.filter_listed_countries(
        extract_export_amounts(inputs.observations()), inputs.countries()
    )
    return markets.compute_destination_similarity(amounts_df)


def product_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often two headings co-occur in the same year, office and destination."""
    return markets.compute_heading_proximity(
        extract_export_amounts(Inputs(spark, data_dir).observations())
    )


def complexity_scores(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Compute office fitness and heading complexity scores from each office's specialisations."""
    amounts_df = extract_export_amounts(Inputs(spark, data_dir).observations())
    return fitting.compute_fitness_complexity(amounts_df, iterations)


def flow_balancing(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Compare exports by heading and destination with prior-year flows scaled to current totals."""
    amounts_df = extract_export_amounts(Inputs(spark, data_dir).observations())
    return fitting.balance_to_totals(amounts_df, iterations)


def export_potential(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.005
) -> DataFrame:
    """Compare actual exports with the values predicted by product and destination effects."""
    amounts_df = extract_export_amounts(Inputs(spark, data_dir).observations())
    return fitting.fit_product_country_effects(amounts_df, tolerance)
