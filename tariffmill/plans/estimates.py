"""Sampling, sketching and machine learning jobs. Each model reports metrics on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.analytics import (
    classifier,
    forecast,
    imputation,
    recommendations,
    sampling,
)
from tariffmill.analytics.amounts import extract_export_amounts, build_trade_cells
from tariffmill.analytics.markets import filter_listed_countries
from tariffmill.analytics.segments import segment_offices
from tariffmill.sinks.logs import write_report
from tariffmill.sinks.tables import Table
from tariffmill.sources.inputs import Inputs
from tariffmill.workspace import resolve_output_dir, stage


def audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of amounts, stratified by year and chapter, for manual review."""
    amounts_df = extract_export_amounts(Inputs(spark, data_dir).observations())
    return sampling.stratified_sample(amounts_df, size, seed)


def approx_distinct_flows(
    spark: SparkSession,
    data_dir: str,
    *,
    load_no: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct flow counts by year, by chapter, by both and overall.

    Sketches of the observations are written to the ``load_no`` partition of ``flow_sketches/``,
    and the estimates cover all stored loads. A later load therefore updates them incrementally
    without rescanning earlier data, and rerunning a load is idempotent.
    """
    amounts_df = extract_export_amounts(Inputs(spark, data_dir).observations())
    sketches_df = sampling.flow_sketches(amounts_df).withColumn(
        "load_no", F.lit(load_no)
    )
    table_path = f"{resolve_output_dir(spark, output_dir)}/flow_sketches"
    sketch_table = Table(spark, table_path, sketches_df.schema, ("load_no",))
    sketch_table.replace(sketches_df, covering=[(load_no,)])
    return sampling.estimate_distinct_flows(sketch_table.read())


def export_forecast(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Forecast each heading's monthly exports for the latest year from the preceding years.

    The ``forecast_errors`` report compares the forecast with a seasonal naive baseline that
    repeats the previous year.
    """
    amounts_df = extract_export_amounts(Inputs(spark, data_dir).observations())
    forecasts_df = stage(forecast.forecast_latest_year(amounts_df))
    output_root = resolve_output_dir(spark, output_dir)
    write_report(forecast.forecast_errors(forecasts_df), output_root, "forecast_errors")
    return forecasts_df


def quantity_imputation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate a quantity for every amount, so that cells with a missing quantity can be kept.

    The ``imputation_errors`` report gives the error on the latest year, which is held out from
    training.
    """
    estimates_df = imputation.estimate_quantities(
        build_trade_cells(Inputs(spark, data_dir).observations())
    )
    output_root = resolve_output_dir(spark, output_dir)
    write_report(
        imputation.compute_estimation_errors(estimates_df),
        output_root,
        "imputation_errors",
    )
    return estimates_df.drop("baseline")


def chapter_classifier(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict each draft row's chapter from its labels, which helps when its code is invalid.

    The ``classifier_accuracy`` report gives the accuracy on held-out headings.
    """
    inputs = Inputs(spark, data_dir)
    predictions_df = stage(
        classifier.predict_chapters(inputs.masters(), inputs.drafts())
    )
    output_root = resolve_output_dir(spark, output_dir)
    write_report(
        classifier.accuracy(predictions_df), output_root, "classifier_accuracy"
    )
    return predictions_df


def office_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster customs offices into segments that export a similar mix of chapters."""
    return segment_offices(
        extract_export_amounts(Inputs(spark, data_dir).observations()), segments, seed
    )


def market_recommendations(
    spark: SparkSession, data_dir: str, *, count: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Recommend new destinations for each product based on where related products are exported.

    The ``recommendation_hits`` report counts the recommendations that match actual market entries
    in the last three years, compared with a baseline that recommends the most popular destinations.
    """
    inputs = Inputs(spark, data_dir)
    amounts_df = filter_listed_countries(
        extract_export_amounts(inputs.observations()), inputs.countries()
    )
    entries_df = recommendations.build_market_entries(amounts_df)
    recommendations_df = stage(
        recommendations.recommend_destinations(entries_df, count)
    )
    baseline_df = recommendations.recommend_destinations(
        entries_df, count, by_chapter=False
    )
    hits_df = recommendations.hits(model=recommendations_df, baseline=baseline_df)
    write_report(hits_df, resolve_output_dir(spark, output_dir), "recommendation_hits")
    return recommendations_df
