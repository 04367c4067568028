"""Twelve-month forecasts per heading, backtested on the latest year."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import sum_by
from tariffmill.operators.catalog import MONTHS
from tariffmill.schemas import PERIOD_KEY
from tariffmill.workspace import stage

# Weight of each year relative to the following year when estimating the level.
YEARLY_DECAY = 0.6

# Prior standard deviation of yearly log growth. Noisier estimates are shrunk strongly towards 0.
GROWTH_PRIOR_STD = 0.08


def forecast_latest_year(amounts: DataFrame) -> DataFrame:
    """Forecast each heading's monthly amounts in the latest year from all earlier years.

    The forecast is a level times a seasonal factor. The level is the recency-weighted median of all
    past months, deseasonalised and adjusted for growth up to the forecast year. The median
    minimises absolute error, including for the many headings with intermittent trade. Seasonality
    and growth are each shrunk according to their year-to-year variance, so both are retained for
    stable headings and suppressed for volatile ones.

    ``actual`` and ``naive`` (the same month of the prior year) are returned for comparison.
    """
    age, amount = F.col("age"), F.col("amount")
    year_mean = F.when(
        age > 0, F.nullifzero(F.avg(amount).over(_heading_window("age")))
    )
    months = _with_growth(
        _with_seasonal_factor(
            _build_month_grid(amounts).withColumn("year_mean", year_mean)
        )
    )
    naive = F.max(F.when(age == 1, amount)).over(_heading_window("period_month"))
    return (
        _with_level(months)
        .withColumns({"forecast": F.col("level") * F.col("season"), "naive": naive})
        .filter(age == 0)
        .select("heading", *PERIOD_KEY, "forecast", amount.alias("actual"), "naive")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the naive baseline."""
    return forecasts.agg(
        F.count("*").alias("n_rows"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive_error"),
    )


def _build_month_grid(amounts: DataFrame) -> DataFrame:
    """Build a zero-filled monthly grid from each heading's first year through the test year.

    The test year has ``age`` 0. Years missing from the entire dataset are skipped, except for the
    year immediately before the test year.
    """
    monthly = stage(sum_by(amounts, "heading", *PERIOD_KEY))
    year = F.col("period_year")
    test_year = F.array_max("years")
    return (
        monthly.groupBy("heading")
        .agg(F.min(year).alias("first_year"))
        .withColumn("years", monthly.agg(F.collect_set(year)).scalar())
        .filter(F.col("first_year") < test_year)
        .withColumn(
            "period_year", F.explode(F.array_union("years", F.array(test_year - 1)))
        )
        .filter(year >= F.col("first_year"))
        .select("heading", year, (test_year - year).alias("age"))
        .withColumn("period_month", F.explode(F.lit(list(MONTHS))))
        .join(monthly, ["heading", *PERIOD_KEY], "left")
        .fillna(0, "amount")
        .repartition("heading")
    )


def _with_seasonal_factor(months: DataFrame) -> DataFrame:
    """Add ``season``: the month's mean ratio to its yearly mean, shrunk towards 1 by its noise."""
    ratio = F.col("amount") / F.col("year_mean")
    month_window = _heading_window("period_month")
    seasonal_stats = months.withColumns(
        {
            "swing": F.avg(ratio).over(month_window) - 1,
            "noise": _variance_of_mean(ratio, month_window),
        }
    )
    noise_var, total_var = (
        F.avg(value).over(_heading_window()) for value in ("noise", F.pow("swing", 2))
    )
    shrinkage_factor = F.greatest(1 - F.try_divide(noise_var, total_var), F.lit(0))
    return seasonal_stats.withColumn(
        "season", 1 + shrinkage_factor * F.zeroifnull("swing")
    )


def _with_growth(months: DataFrame) -> DataFrame:
    """Add ``growth``: the mean yearly log growth, shrunk towards 0 by its uncertainty."""
    age_window = Window.partitionBy("heading", "period_month").orderBy("age")
    prior_year_mean = F.lead("year_mean").over(age_window)
    yearly_log_growth = F.when(
        F.col("period_month") == 1, F.ln(F.col("year_mean") / prior_year_mean)
    )
    step = F.col("step")
    shrinkage_factor = GROWTH_PRIOR_STD**2 / (
        GROWTH_PRIOR_STD**2 + _variance_of_mean(step, _heading_window())
    )
    growth = F.zeroifnull(shrinkage_factor * F.avg(step).over(_heading_window()))
    return months.withColumn("step", yearly_log_growth).withColumn("growth", growth)


def _with_level(months: DataFrame) -> DataFrame:
    """Add ``level``: the weighted median of past amounts, adjusted for seasonality and growth."""
    age, as_of_now = F.col("age"), F.col("as_of_now")
    adjusted = F.when(
        age > 0, F.try_divide("amount", "season") * F.exp(F.col("growth") * age)
    )
    weight = F.when(as_of_now.isNotNull(), F.pow(F.lit(YEARLY_DECAY), age))
    cumulative_window = Window.partitionBy("heading").orderBy(
        as_of_now, age, "period_month"
    )
    is_upper_half = 2 * F.sum(weight).over(cumulative_window) >= F.sum(weight).over(
        _heading_window()
    )
    flagged = months.withColumn("as_of_now", adjusted).withColumn(
        "is_upper_half", is_upper_half
    )
    median = F.min(F.when(F.col("is_upper_half"), as_of_now)).over(_heading_window())
    return flagged.withColumn("level", F.zeroifnull(median))


def _variance_of_mean(value: Column, window: WindowSpec) -> Column:
    return F.try_divide(F.var_samp(value).over(window), F.count(value).over(window))


def _heading_window(*keys: str) -> WindowSpec:
    """Return an unbounded window by heading and ``keys``, ordered to make sums deterministic."""
    window = Window.partitionBy("heading", *keys).orderBy("period_month", "age")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
