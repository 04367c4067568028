"""Two-way models of yearly exports, with one term per product and one per office or destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmill.analytics.alternating import FitConfig, fit_tables
from tariffmill.analytics.amounts import sum_by, sum_nonzero_by
from tariffmill.analytics.markets import compute_comparative_advantage
from tariffmill.workspace import stage

_CELL_KEYS = ["table", "row", "column"]


def compute_fitness_complexity(amounts: DataFrame, iterations: int) -> DataFrame:
    """Compute office fitness and heading complexity scores (Tacchella et al., 2012).

    An office is linked to the headings it specialises in. In each iteration, an office's score is
    the sum of its headings' previous scores. A heading's score is the reciprocal of the sum of its
    offices' reciprocal scores, so it is dominated by the lowest-scoring offices. Scores of each
    ``kind`` are normalised to a mean of 1 per year.

    Expressed in reciprocal office scores, this is iterative proportional fitting of the link matrix
    to marginal totals of 1, with two iterations per sweep. Each kind's final scores derive from its
    own initial scores, so each year is fitted twice: once with offices as columns and once with
    headings. Rescaling one kind only rescales the other, so normalising at the end is sufficient.
    """
    if iterations % 2:
        raise ValueError(f"The number of iterations must be even, got {iterations}")
    kind = F.col("kind")
    is_office = kind == "office"
    links = (
        compute_comparative_advantage(amounts)
        .filter("is_specialised")
        .withColumn("kind", F.explode(F.lit(["office", "heading"])))
        .select(
            "period_year",
            kind,
            F.concat_ws(" ", "period_year", kind).alias("table"),
            F.when(is_office, F.col("heading"))
            .otherwise(F.col("customs"))
            .alias("row"),
            F.when(is_office, F.col("customs"))
            .otherwise(F.col("heading"))
            .alias("column"),
            *(
                F.lit(1.0).alias(name)
                for name in ("weight", "row_target", "column_target")
            ),
        )
    )
    value = F.max("column_value")
    scores = stage(
        fit_tables(links, _proportional_fit_config(iterations // 2))
        .groupBy("period_year", kind, F.col("column").alias("member"))
        .agg(
            F.when(is_office, 1 / value).otherwise(value).alias("score"),
            F.count("*").alias("n_links"),
        )
    )
    means = scores.groupBy("period_year", kind).agg(F.avg("score").alias("mean"))
    scores_with_mean = scores.join(stage(means), ["period_year", "kind"])
    return scores_with_mean.withColumn("score", F.col("score") / F.col("mean")).drop(
        "mean"
    )


def balance_to_totals(amounts: DataFrame, iterations: int) -> DataFrame:
    """Scale the prior year's heading-by-destination table to each year's totals (RAS method).

    ``expected`` is the value a cell would have if only the marginal totals had changed. Each
    iteration fits headings and then countries, so the country totals match exactly.
    """
    actual = _build_destination_tables(amounts, "heading")
    prior_year = actual.select(
        (F.col("table") + 1).alias("table"),
        "row",
        "column",
        F.col("amount").alias("weight"),
    )
    cells = (
        _join_marginal_totals(prior_year, actual)
        .join(actual, _CELL_KEYS, "left")
        .fillna(0, "amount")
    )
    expected = F.col("weight") * (F.col("row_value") * F.col("column_value"))
    return (
        fit_tables(cells, _proportional_fit_config(iterations))
        .select(*_CELL_KEYS, expected, "amount")
        .toDF("period_year", "heading", "country", "expected", "actual")
    )


def fit_product_country_effects(amounts: DataFrame, tolerance: float) -> DataFrame:
    """Fit each year's log amounts as a product effect plus a destination effect.

    Alternating updates converge to the least-squares solution. Fitting stops when the mean
    ``residual`` of every product and destination is within ``tolerance`` of zero.
    """
    if tolerance < 1e-9:
        raise ValueError(
            f"A tolerance of {tolerance} is below the precision of the fit"
        )
    sums = _build_destination_tables(amounts, "hs_code")
    log_amounts = sums.withColumn("amount", F.ln("amount"))
    cells = _join_marginal_totals(sums.withColumn("weight", F.lit(1.0)), log_amounts)
    additive_config = FitConfig(
        lambda target, total, n: (target - total) / n, start=0.0, tolerance=tolerance
    )
    residual = F.ln("amount") - F.col("row_value") - F.col("column_value")
    return fit_tables(cells, additive_config).select(
        F.col("table").alias("period_year"),
        F.col("row").alias("hs_code"),
        F.col("column").alias("country"),
        "amount",
        F.col("row_value").alias("product_effect"),
        F.col("column_value").alias("country_effect"),
        residual.alias("residual"),
    )


def _proportional_fit_config(sweeps: int) -> FitConfig:
    return FitConfig(lambda target, total, _: target / total, start=1.0, sweeps=sweeps)


def _build_destination_tables(amounts: DataFrame, product_col: str) -> DataFrame:
    """Build one product-by-destination table per year, excluding null destinations."""
    sums = sum_nonzero_by(
        amounts.dropna(subset="country"), "period_year", product_col, "country"
    )
    return stage(sums.toDF(*_CELL_KEYS, "amount"))


def _join_marginal_totals(cells: DataFrame, target_cells: DataFrame) -> DataFrame:
    """Inner-join the row and column totals of ``target_cells`` onto ``cells`` as fit targets."""
    for axis in ("row", "column"):
        totals = sum_by(target_cells, "table", axis, name=f"{axis}_target")
        cells = cells.join(stage(totals), ["table", axis])
    return cells
