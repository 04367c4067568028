"""Price analytics that use unit values (amount per unit of quantity) as a proxy for prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import CELL_KEYS
from tariffmill.functions.codes import chapter_of
from tariffmill.functions.periods import month_index
from tariffmill.operators.groups import running_sums
from tariffmill.workspace import stage

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_PRODUCT_YEAR_KEYS = ["period_year", "hs_code"]


def compute_exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` and row count ``n`` of each group, for groups of any size.

    Spark's built-in median holds a whole group in one task's memory. This instead ranks the
    distinct values by cumulative count and keeps only the one or two middle values.
    """
    value_counts = stage(df.groupBy(*keys, column).count())
    group_sizes = stage(value_counts.groupBy(*keys).agg(F.sum("count").alias("n")))
    ranked = running_sums(value_counts, keys, [column], up_to=F.col("count")).join(
        group_sizes, list(keys)
    )
    cum_count, n = F.col("up_to"), F.col("n")
    middle_values = ranked.filter(
        (2 * cum_count >= n) & (2 * (cum_count - F.col("count")) <= n)
    )
    return middle_values.groupBy(*keys, "n").agg(F.avg(column).alias("median"))


def find_price_outliers(cells: DataFrame, factor: float, min_cells: int) -> DataFrame:
    """Return cells priced more than ``factor`` times above or below the product's yearly median."""
    cells = stage(cells.select(*CELL_KEYS, "unit_value"))
    medians = compute_exact_medians(cells, _PRODUCT_YEAR_KEYS, "unit_value").filter(
        F.col("n") >= min_cells
    )
    ratio = F.col("unit_value") / F.col("median")
    return (
        cells.join(stage(medians), _PRODUCT_YEAR_KEYS)
        .filter(~ratio.between(1 / factor, factor))
        .select(
            *CELL_KEYS,
            "unit_value",
            "median",
            ratio.alias("ratio"),
            F.col("n").alias("n_cells"),
        )
    )


def compute_price_quantiles(cells: DataFrame) -> DataFrame:
    """Estimate unit value :data:`QUANTILES` per year and product using mergeable sketches."""
    estimates = F.percentile_approx(
        "unit_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return cells.groupBy(*_PRODUCT_YEAR_KEYS).agg(
        F.count("*").alias("n_cells"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def compute_chained_index(cells: DataFrame) -> DataFrame:
    """Compute yearly Laspeyres, Paasche and Fisher links and a chained index per chapter.

    The index chains the Fisher links from a base of 100. Each link uses only the products that
    were traded in both years.
    """
    yearly = cells.groupBy(*_PRODUCT_YEAR_KEYS).agg(
        (F.sum("amount") / F.sum("quantity")).alias("p"), F.sum("quantity").alias("q")
    )
    product_window = Window.partitionBy("hs_code").orderBy("period_year")
    p0 = F.col("before.p")
    q0 = F.col("before.q")
    p1 = F.col("p")
    q1 = F.col("q")
    links = (
        yearly.withColumn(
            "before", F.lag(F.struct("period_year", "p", "q")).over(product_window)
        )
        .filter(F.col("before.period_year") == F.col("period_year") - 1)
        .groupBy(chapter_of("hs_code").alias("chapter"), "period_year")
        .agg(
            F.count("*").alias("n_codes"),
            (F.sum(p1 * q0) / F.sum(p0 * q0)).alias("laspeyres"),
            (F.sum(p1 * q1) / F.sum(p0 * q1)).alias("paasche"),
        )
        .withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche")))
    )
    cumulative_window = Window.partitionBy("chapter").orderBy("period_year")
    return links.withColumn(
        "chained", 100 * F.product("fisher").over(cumulative_window)
    )


def fit_price_trends(cells: DataFrame) -> DataFrame:
    """Estimate the yearly growth factor of each product's unit value, with route fixed effects.

    Log unit value is regressed on time with one slope per product and one intercept per route
    (customs office and destination). The slope is the ratio of the routes' pooled moments, so the
    fit needs only two aggregations.
    """
    log_value = F.ln("unit_value")
    month = month_index()
    route_moments = cells.groupBy("hs_code", "customs", "country").agg(
        F.count("*").alias("n_cells"),
        F.regr_sxy(log_value, month).alias("sxy"),
        F.regr_sxx(log_value, month).alias("sxx"),
    )
    return route_moments.groupBy("hs_code").agg(
        F.sum("n_cells").alias("n_cells"),
        F.count("*").alias("n_routes"),
        F.exp(12 * F.try_divide(F.sum("sxy"), F.sum("sxx"))).alias("yearly_factor"),
    )
