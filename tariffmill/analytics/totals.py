"""Yearly totals and rankings. Amounts are aggregated before any join to avoid product key skew."""

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import FLOW_KEYS, sum_by, sum_nonzero_by
from tariffmill.functions.text import blank_to_null
from tariffmill.joins import join_null_safe
from tariffmill.operators.catalog import MONTHS
from tariffmill.operators.groups import running_sums
from tariffmill.schemas import LEVELS
from tariffmill.workspace import stage

HIERARCHY = ("section_no", "chapter_no", *LEVELS)

MONTH_COLUMNS = {month: f"m{month:02d}" for month in MONTHS}


def rollup_by_hierarchy(amounts: DataFrame, masters: DataFrame) -> DataFrame:
    """Roll up yearly totals at each ``depth`` of :data:`HIERARCHY`; depth 0 is the year's total.

    A code that is missing from or duplicated in its year's master is counted under null labels,
    so every depth adds up to the same total.
    """
    product_keys = ["period_year", "hs_code"]
    masters = masters.withColumnRenamed("edition_year", "period_year")
    duplicate_keys = masters.groupBy(*product_keys).count().filter(F.col("count") > 1)
    labels = masters.join(duplicate_keys, product_keys, "left_anti").select(
        *product_keys,
        *(blank_to_null(F.col(label)).alias(label) for label in HIERARCHY),
    )
    grouping_sets = [
        ["period_year", *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)
    ]
    return (
        sum_by(amounts, *product_keys)
        .join(labels, product_keys, "left")
        .groupingSets(grouping_sets, "period_year", *HIERARCHY)
        .agg(
            (len(HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("amount").alias("amount"),
            F.count("*").alias("n_codes"),
        )
        .select("period_year", "depth", *HIERARCHY, "amount", "n_codes")
    )


def build_region_office_chapter_cube(
    amounts: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build a cube of yearly totals over region, customs office and chapter.

    ``rolled`` is the grouping ID, a bitmask of the rolled-up dimensions (region 4, office 2,
    chapter 1) that distinguishes subtotals from real nulls. A country listed in several regions
    is assigned to the first in code point order.
    """
    regions = countries.groupBy("country").agg(F.min("region").alias("region"))
    country_totals = amounts.groupBy(
        "period_year", "country", "customs", "chapter"
    ).agg(F.sum("amount").alias("amount"), F.count("*").alias("n_rows"))
    dimensions = ("region", "customs", "chapter")
    grouping_sets = [
        ["period_year", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        join_null_safe(country_totals, regions, ["country"], "left")
        .groupingSets(grouping_sets, "period_year", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled"),
            F.sum("amount").alias("amount"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select("period_year", "rolled", *dimensions, "amount", "n_rows")
    )


def get_top_products(amounts: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` products by amount per year and destination, with their shares."""
    market_keys = ["period_year", "country"]
    products = sum_by(amounts, *market_keys, "hs_code")
    # Spark also applies the rank limit before the shuffle, so window partitions stay small.
    rank = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy(F.desc("amount"), "hs_code")
    )
    top_products = products.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    return join_null_safe(
        top_products, sum_by(products, *market_keys, name="total"), market_keys
    ).select(
        *market_keys,
        "rank",
        "hs_code",
        "amount",
        F.try_divide("amount", "total").alias("share"),
    )


def pivot_by_month(amounts: DataFrame) -> DataFrame:
    """Pivot months into columns per year, product and office. Months without trade are null."""
    monthly_sums = (
        F.sum(F.when(F.col("period_month") == month, F.col("amount"))).alias(column)
        for month, column in MONTH_COLUMNS.items()
    )
    pivoted = amounts.groupBy("period_year", "hs_code", "customs").agg(
        *monthly_sums, F.sum("amount").alias("total")
    )
    n_months = sum(
        F.col(column).isNotNull().cast("int") for column in MONTH_COLUMNS.values()
    )
    return pivoted.withColumn("n_months", n_months)


def rank_flows(amounts: DataFrame) -> DataFrame:
    """Rank each year's flows by descending amount, with their cumulative share of the total."""
    flows = stage(
        sum_nonzero_by(amounts, "period_year", *FLOW_KEYS).withColumn(
            "negated", -F.col("amount")
        )
    )
    totals = stage(sum_by(flows, "period_year", name="total"))
    sort_keys = ["negated", *FLOW_KEYS]
    ranked = running_sums(
        flows, ["period_year"], sort_keys, rank=F.lit(1), reached=F.col("amount")
    )
    share = F.col("reached") / F.col("total")
    return ranked.join(totals, "period_year").select(
        "period_year", *FLOW_KEYS, "amount", "rank", share.alias("cumulative_share")
    )


def find_heavy_hitters(amounts: DataFrame, min_share: float) -> DataFrame:
    """Return product and destination pairs with at least ``min_share`` of their year's total.

    The result is exact, not an approximation.
    """
    pair_totals = stage(sum_nonzero_by(amounts, "period_year", "hs_code", "country"))
    year_totals = stage(sum_by(pair_totals, "period_year", name="year_total"))
    threshold = F.col("year_total") * F.lit(Decimal(str(min_share)))
    return pair_totals.join(year_totals, "period_year").filter(
        F.col("amount") >= threshold
    )


def with_export_totals(products: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add the total ``amount`` and ``n_rows`` for each ``edition_year`` and ``hs_code``."""
    export_totals = amounts.groupBy(
        F.col("period_year").alias("edition_year"), "hs_code"
    ).agg(F.sum("amount").alias("amount"), F.count("*").alias("n_rows"))
    joined = products.join(export_totals, ["edition_year", "hs_code"], "left")
    return joined.fillna(0, ["amount", "n_rows"])


def aggregate_by_family(amounts: DataFrame, families: DataFrame) -> DataFrame:
    """Compute yearly totals per code family and destination. An unmapped code is its own family."""
    return (
        sum_by(amounts, "hs_code", "country", "period_year")
        .join(stage(families), "hs_code", "left")
        .groupBy(
            F.coalesce("family", "hs_code").alias("family"), "country", "period_year"
        )
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("n_codes"))
    )
