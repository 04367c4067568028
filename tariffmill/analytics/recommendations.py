"""Destination recommendations per product, evaluated on a holdout of the latest years."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.functions.text import is_true
from tariffmill.workspace import stage

TEST_YEARS = 3

# Prior weight, in products, for smoothing a destination's chapter popularity with its overall one.
PRIOR_PRODUCTS = 20


def build_market_entries(amounts: DataFrame) -> DataFrame:
    """Return each traded product and destination pair, flagged by training and test period."""
    year_ranges = stage(
        amounts.filter(F.col("amount") > 0)
        .groupBy("hs_code", "chapter", "country")
        .agg(
            F.min("period_year").alias("first_year"),
            F.max("period_year").alias("last_year"),
        )
    )
    last_training_year = year_ranges.agg(F.max("last_year") - TEST_YEARS).scalar()
    return stage(
        year_ranges.select(
            "hs_code",
            "chapter",
            "country",
            (F.col("first_year") <= last_training_year).alias("in_training"),
            (F.col("last_year") > last_training_year).alias("in_test"),
        )
    )


def recommend_destinations(
    entries: DataFrame, top_k: int, by_chapter: bool = True
) -> DataFrame:
    """Recommend the ``top_k`` destinations that each product was not exported to in training.

    Destinations are scored by their popularity among products of the same chapter, smoothed with
    overall popularity for chapters with few products. With ``by_chapter=False`` only overall
    popularity is used, which is the baseline. ``is_hit`` indicates whether the product was
    exported to the destination in the test period.

    A product with ``n`` existing destinations only needs the top ``n + top_k`` candidates from its
    chapter's ranking, which avoids a cross join of products and destinations.
    """
    training = entries.filter("in_training")
    products = training.groupBy("chapter", "hs_code").agg(
        (F.count("*") + top_k).alias("reach")
    )
    n_products = training.agg(F.count_distinct("hs_code")).scalar()

    # The size of the collected array is bounded by the number of countries.
    popularity = training.groupBy("country").agg(F.count("*").alias("n_overall"))
    destinations = popularity.agg(
        F.collect_list(F.struct("country", "n_overall"))
    ).scalar()
    score = F.col("n_overall") * PRIOR_PRODUCTS / n_products
    if by_chapter:
        score += F.zeroifnull("count")
    chapter_window = Window.partitionBy("chapter").orderBy(F.desc("score"), "country")
    chapter_rankings = (
        training.select("chapter")
        .distinct()
        .withColumn("destinations", destinations)
        .select("chapter", F.inline("destinations"))
        .join(
            training.groupBy("chapter", "country").count(),
            ["chapter", "country"],
            "left",
        )
        .withColumn("score", score)
        .select(
            "chapter", "country", F.row_number().over(chapter_window).alias("place")
        )
    )
    return (
        products.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.col("reach").cast("int")))
        )
        .join(stage(chapter_rankings), ["chapter", "place"])
        .join(entries.drop("chapter"), ["hs_code", "country"], "left")
        .filter(~is_true(F.col("in_training")))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("hs_code").orderBy("place"))
        )
        .filter(F.col("rank") <= top_k)
        .select("hs_code", "rank", "country", is_true(F.col("in_test")).alias("is_hit"))
    )


def hits(**recommendations: DataFrame) -> DataFrame:
    """Count the recommendations and hits of each named method."""
    counts = (
        df.agg(
            F.lit(method).alias("method"),
            F.count("*").alias("n_suggestions"),
            F.count_if("is_hit").alias("n_hits"),
        )
        for method, df in recommendations.items()
    )
    return reduce(DataFrame.unionByName, counts)
