"""Market structure metrics for exports across destinations, customs offices and products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import sum_by, sum_nonzero_by
from tariffmill.analytics.overlap import compute_pairwise_overlaps
from tariffmill.workspace import stage


def filter_listed_countries(amounts: DataFrame, countries: DataFrame) -> DataFrame:
    """Keep the amounts whose destination exactly matches a name in ``countries``."""
    return amounts.join(countries, "country", "left_semi")


def compute_market_concentration(amounts: DataFrame) -> DataFrame:
    """Compute the Herfindahl index of destinations and the top destination per year and product."""
    markets = sum_nonzero_by(
        amounts.dropna(subset="country"), "period_year", "hs_code", "country"
    )
    total = F.sum("amount")
    return markets.groupBy("period_year", "hs_code").agg(
        total.alias("amount"),
        F.count("*").alias("n_countries"),
        (F.sum(F.pow("amount", 2)) / F.pow(total, 2)).alias("hhi"),
        F.min(F.struct(-F.col("amount"), "country"))["country"].alias("top_country"),
        (F.max("amount") / total).alias("top_share"),
    )


def compute_comparative_advantage(amounts: DataFrame) -> DataFrame:
    """Compute revealed comparative advantage (RCA) per year, customs office and heading.

    RCA is a heading's share of an office's exports, divided by its share across all offices.
    """
    cells = stage(
        sum_nonzero_by(
            amounts.dropna(subset="customs"), "period_year", "customs", "heading"
        )
    )
    office_totals = sum_by(cells, "period_year", "customs", name="office_total")
    heading_totals = sum_by(cells, "period_year", "heading", name="heading_total").join(
        sum_by(cells, "period_year", name="year_total"), "period_year"
    )

    def multiply_exact(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(19,0)") * F.col(right).cast("decimal(19,0)")

    numerator = multiply_exact("amount", "year_total")
    denominator = multiply_exact("office_total", "heading_total")
    return (
        cells.join(stage(heading_totals), ["period_year", "heading"])
        .join(stage(office_totals), ["period_year", "customs"])
        .select(
            *cells.columns,
            (numerator.cast("double") / denominator.cast("double")).alias("advantage"),
            (numerator >= denominator).alias("is_specialised"),
        )
    )


def compute_destination_similarity(amounts: DataFrame) -> DataFrame:
    """Compute the Finger-Kreinin index (overlap of product shares) for each destination pair."""
    exports = stage(sum_nonzero_by(amounts, "period_year", "country", "hs_code"))
    totals = sum_by(exports, "period_year", "country", name="total")
    shares = exports.join(stage(totals), ["period_year", "country"]).select(
        F.col("period_year").alias("scope"),
        F.col("hs_code").alias("item"),
        F.col("country").alias("member"),
        (F.col("amount") / F.col("total")).alias("weight"),
    )
    return compute_pairwise_overlaps(shares).select(
        F.col("scope").alias("period_year"),
        F.col("member_a").alias("country_a"),
        F.col("member_b").alias("country_b"),
        "n_common",
        F.least("overlap", F.lit(1.0)).alias("similarity"),
    )


def compute_heading_proximity(amounts: DataFrame) -> DataFrame:
    """Measure how often two headings co-occur in a (year, customs office, destination) basket."""
    basket_keys = ["period_year", "customs", "country"]
    basket_headings = stage(
        sum_nonzero_by(amounts.dropna(subset=basket_keys), *basket_keys, "heading")
    )
    entries = basket_headings.select(
        F.lit(0).alias("scope"),
        F.to_json(F.struct(*basket_keys)).alias("item"),
        F.col("heading").alias("member"),
        F.lit(1).alias("weight"),
    )
    pairs = compute_pairwise_overlaps(entries).select(
        F.col("member_a").alias("heading_a"),
        F.col("member_b").alias("heading_b"),
        F.col("n_common").alias("n_both"),
    )
    basket_counts = stage(basket_headings.groupBy("heading").count())
    return (
        pairs.join(basket_counts.toDF("heading_a", "n_a"), "heading_a")
        .join(basket_counts.toDF("heading_b", "n_b"), "heading_b")
        .select("heading_a", "heading_b", "n_a", "n_b", "n_both")
        .withColumn("proximity", F.col("n_both") / F.greatest("n_a", "n_b"))
    )
