"""A revision triangle: each month's totals as of the end of every later month.

A row is valid from the month it landed until a pull of its dataset with a higher ``pull_no`` first
appears. Each row therefore yields a positive and a negative delta, and a running sum of the deltas
gives every vintage. The input is scanned and aggregated once regardless of the number of vintages,
and window partition sizes are bounded by the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.functions.codes import chapter_of, has_product_length
from tariffmill.functions.measures import (
    AMOUNT,
    is_requested_month_measure,
    whole_number,
)
from tariffmill.functions.periods import to_utc_date
from tariffmill.schemas import DATASET_PERIOD_KEY, PERIOD_KEY, PULL_KEY
from tariffmill.workspace import stage


def compute_vintage_totals(observations: DataFrame) -> DataFrame:
    """Compute ``amount`` and ``n_rows`` per period and ``chapter`` as of each ``vintage``.

    ``observations`` holds the rows of all pulls. A period's vintages are the UTC months in which
    any of its rows landed. ``change`` is relative to the previous vintage, and ``share_of_latest``
    to the latest one.
    """
    is_amount = is_requested_month_measure(AMOUNT) & has_product_length(
        F.col("hs_code")
    )
    amount = F.when(is_amount, whole_number(F.col("value")))
    vintage = F.trunc(to_utc_date(F.col("landed_at")), "month").alias("vintage")
    chapter = F.when(amount.isNotNull(), chapter_of("hs_code")).alias("chapter")
    agg_exprs = (F.sum(amount).alias("amount"), F.count(amount).alias("n_rows"))
    pull_totals = stage(
        observations.groupBy(*PULL_KEY, vintage, chapter).agg(*agg_exprs)
    )

    series_keys = [*PERIOD_KEY, "chapter"]
    deltas = stage(_compute_vintage_deltas(pull_totals))
    vintages = pull_totals.select(*PERIOD_KEY, "vintage").distinct()
    spine = deltas.select(series_keys).distinct().join(vintages, list(PERIOD_KEY))
    cumulative_window = Window.partitionBy(series_keys).orderBy("vintage")
    as_of_amount = F.sum("amount").over(cumulative_window)
    return (
        spine.join(deltas, [*series_keys, "vintage"], "left")
        .fillna(0, ["amount", "n_rows"])
        .select(
            *series_keys,
            "vintage",
            as_of_amount.alias("amount"),
            F.sum("n_rows").over(cumulative_window).alias("n_rows"),
            F.when(F.row_number().over(cumulative_window) > 1, F.col("amount")).alias(
                "change"
            ),
            F.try_divide(
                as_of_amount, F.sum("amount").over(Window.partitionBy(series_keys))
            ).alias("share_of_latest"),
        )
    )


def _compute_vintage_deltas(pull_totals: DataFrame) -> DataFrame:
    """Compute the net change in each chapter's ``amount`` and ``n_rows`` per period and vintage."""
    pull_window = Window.partitionBy(*DATASET_PERIOD_KEY).orderBy(F.desc("pull_no"))
    newer_pulls_window = pull_window.rowsBetween(Window.unboundedPreceding, -1)
    pulls = pull_totals.groupBy(*PULL_KEY).agg(F.min("vintage").alias("first_seen"))
    end_vintages = stage(
        pulls.select(
            *PULL_KEY, F.min("first_seen").over(newer_pulls_window).alias("superseded")
        )
    )
    effective_totals = (
        pull_totals.dropna(subset="chapter")
        .join(end_vintages, list(PULL_KEY))
        .filter(F.col("superseded").isNull() | (F.col("vintage") < F.col("superseded")))
    )
    signed_vintages = F.stack(
        F.lit(2), "vintage", F.lit(1), "superseded", F.lit(-1)
    ).alias("vintage", "sign")
    agg_exprs = (
        F.sum(F.col("sign") * F.col(name)).alias(name) for name in ("amount", "n_rows")
    )
    return (
        effective_totals.select(
            *PERIOD_KEY, "chapter", "amount", "n_rows", signed_vintages
        )
        .dropna(subset="vintage")
        .groupBy(*PERIOD_KEY, "chapter", "vintage")
        .agg(*agg_exprs)
    )
