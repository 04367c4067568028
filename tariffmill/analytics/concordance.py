"""Concordance weights for reallocating trade from retired codes to their successors."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import sum_by
from tariffmill.analytics.series import get_comparable_years
from tariffmill.workspace import stage


def aggregate_yearly_trade(amounts: DataFrame) -> DataFrame:
    """Sum ``amount`` by year and code, producing the ``yearly`` input of the functions below."""
    return stage(sum_by(amounts, "period_year", "hs_code"))


def compute_successor_weights(
    successors: DataFrame, yearly: DataFrame, min_similarity: float
) -> DataFrame:
    """Compute the ``weight`` that allocates a retired code's historical trade to each successor.

    A retired code is linked to its top-ranked candidate and to any others with a similarity of at
    least ``min_similarity``. Each new code's first-year trade is apportioned among the codes that
    merged into it, in proportion to their final-year trade. A retired code's weights are its
    apportioned amounts, normalised to sum to 1. If those amounts are all zero, the weights fall
    back to label similarity, as recorded in ``basis``.

    ``carried_amount`` is the part of ``old_amount``, the retired code's final-year trade, that is
    allocated to the successor.
    """
    new_trade = yearly.toDF("edition_year", "new_code", "new_amount")
    old_trade = yearly.toDF("edition_year", "old_code", "old_amount").withColumn(
        "edition_year", F.col("edition_year") + 1
    )
    links = (
        successors.filter(
            (F.col("rank") == 1) | (F.col("similarity") >= min_similarity)
        )
        .join(old_trade, ["edition_year", "old_code"], "left")
        .join(new_trade, ["edition_year", "new_code"], "left")
        .fillna(0, ["old_amount", "new_amount"])
    )

    def share(column: str, window: WindowSpec) -> Column:
        return F.try_divide(column, F.sum(column).over(window))

    # Links never cross headings, which bounds the partition size of both windows.
    new_code_window = Window.partitionBy("edition_year", "new_code")
    old_code_window = Window.partitionBy("edition_year", "old_code")
    merge_share = F.coalesce(
        share("old_amount", new_code_window), share("similarity", new_code_window)
    )
    weight = F.coalesce("by_trade", share("similarity", old_code_window))
    return (
        links.withColumn("part", F.col("new_amount") * merge_share)
        .withColumn("by_trade", share("part", old_code_window))
        .select(
            "edition_year",
            "old_code",
            "new_code",
            "similarity",
            weight.alias("weight"),
            F.when(F.col("by_trade").isNull(), "labels")
            .otherwise("trade")
            .alias("basis"),
            "old_amount",
            (weight * F.col("old_amount")).alias("carried_amount"),
        )
    )


def compute_restated_growth(weights: DataFrame, yearly: DataFrame) -> DataFrame:
    """Compute year-over-year growth per code, restating ``previous`` in the later year's codes.

    A retired code's final-year trade is allocated to its successors by weight. A code with no
    successor keeps its trade, so each year's ``previous`` sums to the prior year's total.
    """
    join_keys = ["period_year", "hs_code"]
    code_mapping = weights.select("edition_year", "old_code", "new_code", "weight")
    prior_year = (
        yearly.withColumn("period_year", F.col("period_year") + 1)
        .join(code_mapping.toDF(*join_keys, "new_code", "weight"), join_keys, "left")
        .groupBy("period_year", F.coalesce("new_code", "hs_code").alias("hs_code"))
        .agg(F.sum(F.col("amount") * F.coalesce("weight", F.lit(1))).alias("previous"))
    )
    compared = yearly.join(prior_year, join_keys, "full").fillna(
        0, ["amount", "previous"]
    )
    compared = compared.join(get_comparable_years(yearly), "period_year", "left_semi")
    return compared.withColumn("growth_factor", F.try_divide("amount", "previous"))
