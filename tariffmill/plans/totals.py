"""Jobs that aggregate and rank yearly exports."""

from pyspark.sql import DataFrame, SparkSession

from tariffmill.analytics import totals
from tariffmill.analytics.amounts import extract_export_amounts
from tariffmill.operators.labels import search
from tariffmill.sinks.published import CsvTable
from tariffmill.sources.inputs import Inputs
from tariffmill.workspace import resolve_output_dir, stage


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly exports by section, chapter and each of the six hierarchy levels."""
    inputs = Inputs(spark, data_dir)
    return totals.rollup_by_hierarchy(
        extract_export_amounts(inputs.observations()), inputs.masters()
    )


def region_customs_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of yearly export totals over region, customs office and chapter."""
    inputs = Inputs(spark, data_dir)
    amounts = extract_export_amounts(inputs.observations())
    return totals.build_region_office_chapter_cube(amounts, inputs.countries())


def top_products(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by export amount for each destination and year."""
    return totals.get_top_products(
        extract_export_amounts(Inputs(spark, data_dir).observations()), count
    )


def monthly_crosstab(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Pivot exports by month for each product and customs office; write to ``yearly_sheets/``."""
    pivoted = stage(
        totals.pivot_by_month(
            extract_export_amounts(Inputs(spark, data_dir).observations())
        )
    )
    folder = f"{resolve_output_dir(spark, output_dir)}/yearly_sheets"
    CsvTable(spark, folder, pivoted.schema, ("period_year",)).replace(pivoted)
    return pivoted


def product_search(
    spark: SparkSession, data_dir: str, *, term: str = "lx形"
) -> DataFrame:
    """Sum exports for products with ``term`` in any label, ignoring case and character width."""
    inputs = Inputs(spark, data_dir)
    products = search(inputs.masters(), term)
    return totals.with_export_totals(
        products, extract_export_amounts(inputs.observations())
    )


def flow_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's trade flows by amount and compute their cumulative share of exports."""
    return totals.rank_flows(
        extract_export_amounts(Inputs(spark, data_dir).observations())
    )


def heavy_flows(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Return the product-destination pairs with at least ``min_share`` of a year's exports."""
    return totals.find_heavy_hitters(
        extract_export_amounts(Inputs(spark, data_dir).observations()), min_share
    )
