"""Time series analytics on exports.

Amounts are pre-aggregated per series and month, so every window partition holds at most one row
per calendar month, regardless of how many input rows the series has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import FLOW_KEYS, sum_by, sum_nonzero_by
from tariffmill.functions.periods import month_index_to_date, month_index_to_period
from tariffmill.workspace import stage

MONTHS_PER_YEAR = 12


def with_lagged_amount(totals: DataFrame, time_col: str, lag: int) -> DataFrame:
    """Add a ``previous`` column holding the ``amount`` from ``lag`` steps earlier in ``time_col``.

    A row is returned wherever either value exists, and the missing value is filled with 0.
    """
    keys = totals.drop(time_col, "amount").columns
    shift = F.col("shift")
    return (
        totals.withColumn("shift", F.explode(F.lit([0, lag])))
        .groupBy(*keys, (F.col(time_col) + shift).alias(time_col))
        .agg(
            _sum_if(shift == 0, F.col("amount")).alias("amount"),
            _sum_if(shift == lag, F.col("amount")).alias("previous"),
        )
    )


def get_comparable_years(totals: DataFrame) -> DataFrame:
    """Return the distinct ``period_year`` values whose previous year is also present."""
    years = totals.select("period_year").distinct()
    return years.intersect(years.select(F.col("period_year") + 1))


def compute_yoy_growth(amounts: DataFrame) -> DataFrame:
    """Compute year-over-year growth per product and month.

    ``contribution`` is the product's contribution to the growth of that month's overall total.
    """
    monthly = stage(sum_by(amounts, "hs_code", "month"))
    totals = sum_by(monthly, "month", name="previous_total")
    change = F.col("amount") - F.col("previous")
    return (
        with_lagged_amount(monthly, "month", MONTHS_PER_YEAR)
        .filter(F.col("month") <= monthly.agg(F.max("month")).scalar())
        .join(
            totals.withColumn("month", F.col("month") + MONTHS_PER_YEAR),
            "month",
            "left",
        )
        .select(
            "hs_code",
            *month_index_to_period(F.col("month")),
            "amount",
            "previous",
            F.try_divide(change, "previous").alias("growth"),
            F.try_divide(change, "previous_total").alias("contribution"),
        )
    )


def compute_rolling_totals(amounts: DataFrame) -> DataFrame:
    """Compute gap-filled monthly year-to-date and 12-month totals per product and destination."""
    series_window = Window.partitionBy("hs_code", "country").orderBy("month")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    month = F.col("month")
    trade_month = F.col("traded_in")
    running_total = F.col("to_date")
    # Fill gaps by exploding each month with trade into the empty months before the next one.
    filled = (
        sum_by(amounts, "hs_code", "country", "month")
        .withColumns(
            {"traded_in": month, "until": F.lead(month).over(series_window) - 1}
        )
        .withColumn(
            "month",
            F.explode(F.sequence(trade_month, F.coalesce("until", trade_month))),
        )
        .withColumn(
            "amount", F.when(month == trade_month, F.col("amount")).otherwise(0)
        )
        .withColumn("to_date", F.sum("amount").over(cumulative_window))
    )
    year_start_total = F.when(
        F.pmod(month, MONTHS_PER_YEAR) == 0, running_total - F.col("amount")
    )
    return filled.select(
        "hs_code",
        "country",
        *month_index_to_period(month),
        "amount",
        (
            running_total
            - F.zeroifnull(F.last(year_start_total, True).over(cumulative_window))
        ).alias("year_to_date"),
        (
            running_total - F.lag(running_total, MONTHS_PER_YEAR, 0).over(series_window)
        ).alias("trailing_12"),
    )


def find_trade_spells(amounts: DataFrame) -> DataFrame:
    """Find each flow's trade spells, the runs of consecutive months with trade."""
    active_months = stage(sum_nonzero_by(amounts, *FLOW_KEYS, "month"))
    # Gaps and islands: month minus row number is constant within a run of consecutive months.
    rank = F.row_number().over(Window.partitionBy(*FLOW_KEYS).orderBy("month"))
    spells = (
        active_months.withColumn("run", F.col("month") - rank)
        .groupBy(*FLOW_KEYS, "run")
        .agg(
            month_index_to_date(F.min("month")).alias("first_month"),
            month_index_to_date(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            F.sum("amount").alias("amount"),
        )
    )
    latest_month = active_months.agg(month_index_to_date(F.max("month"))).scalar()
    return spells.drop("run").withColumn("is_open", F.col("last_month") == latest_month)


def decompose_trade_margins(amounts: DataFrame) -> DataFrame:
    """Split each destination's yearly change into continuing, new and lost products."""
    yearly = stage(sum_by(amounts, "period_year", "country", "hs_code"))
    amount = F.col("amount")
    previous = F.col("previous")
    is_continuing = (amount > 0) & (previous > 0)
    return (
        with_lagged_amount(yearly.filter(amount > 0), "period_year", 1)
        .groupBy("period_year", "country")
        .agg(
            F.count_if(is_continuing).alias("n_continuing"),
            _sum_if(is_continuing, amount - previous).alias("continuing_change"),
            F.count_if(previous == 0).alias("n_new"),
            _sum_if(previous == 0, amount).alias("new_amount"),
            F.count_if(amount == 0).alias("n_lost"),
            _sum_if(amount == 0, previous).alias("lost_amount"),
        )
        .join(get_comparable_years(yearly), "period_year", "left_semi")
    )


def adjust_for_seasonality(amounts: DataFrame) -> DataFrame:
    """Seasonally adjust each heading's monthly exports by classical multiplicative decomposition.

    ``trend`` is the centred 2x12 moving average. ``factor`` is a calendar month's mean ratio to
    the trend, normalized so that the twelve factors average 1; it is null unless all are known.
    """
    monthly = stage(sum_by(amounts, "heading", "month"))
    series = (
        monthly.groupBy("heading")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias(
                "amounts"
            )
        )
        .withColumn(
            "months", monthly.agg(F.sequence(F.min("month"), F.max("month"))).scalar()
        )
        .select("*", F.posexplode("months").alias("place", "month"))
        .select(
            "heading",
            "place",
            *month_index_to_period(F.col("month")),
            F.zeroifnull(F.try_element_at("amounts", "month")).alias("amount"),
        )
    )
    heading_window = Window.partitionBy("heading")
    time_window = heading_window.orderBy("place")
    month_window = Window.partitionBy("heading", "period_month")
    amount = F.col("amount")
    raw_factor = F.col("raw_factor")
    half_year = MONTHS_PER_YEAR // 2
    endpoint_sum = F.lag(amount, half_year).over(time_window) + F.lead(
        amount, half_year
    ).over(time_window)
    interior_sum = F.sum(amount).over(
        time_window.rowsBetween(1 - half_year, half_year - 1)
    )
    # The first twelve months of a series contain each calendar month exactly once.
    first_year_factor = F.when(F.col("place") < MONTHS_PER_YEAR, raw_factor)
    mean_factor = F.when(
        F.count(first_year_factor).over(heading_window) == MONTHS_PER_YEAR,
        F.avg(first_year_factor).over(heading_window),
    )
    return (
        series.withColumn("trend", (interior_sum + endpoint_sum / 2) / MONTHS_PER_YEAR)
        .withColumn(
            "raw_factor", F.avg(F.try_divide(amount, "trend")).over(month_window)
        )
        .withColumn("factor", F.try_divide(raw_factor, mean_factor))
        .withColumn("adjusted", F.try_divide(amount, "factor"))
        .drop("place", "raw_factor")
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
