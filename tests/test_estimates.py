"""Tests for the error bounds and held-out accuracy of samples, sketches and models."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tariffmill.operators.groups import MAX_GROUP_ROWS
from tariffmill.plans import estimates, markets, prices
from tariffmill.plans.prices_sql import PRICED_CELLS, UNIT_VALUES
from tariffmill.plans.shared_sql import AMOUNTS
from tariffmill.schemas import LEVELS
from tests import samples
from tests.support import (
    assert_same_rows,
    write_input_tables,
    records,
    read_report,
    run_sql,
    stored,
    to_sorted_tuples,
)


def alter_latest_year_values(data_dir: str, measure: str) -> list[dict]:
    """Return the stored observations with one measure's values altered in the latest year."""
    rows = stored(data_dir, "observations")
    latest_year = max(row["period_year"] for row in rows)
    for row in rows:
        is_measure = (row["measure_label"] or "").endswith(measure)
        if row["period_year"] == latest_year and is_measure and row["value"]:
            row["value"] += "0"
    return rows


def test_sample_is_stratified_uniform_and_deterministic(spark, dirty_dir, tmp_path):
    strata = defaultdict(set)
    for row in run_sql(dirty_dir, AMOUNTS).to_pylist():
        strata[row["period_year"], row["chapter"]].add((row["obs_id"], row["amount"]))
    sample = to_sorted_tuples(estimates.audit_sample(spark, dirty_dir))

    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        k: min(20, len(v)) for k, v in strata.items()
    }
    in_lower_half = []
    for obs_id, year, chapter, amount, weight in sample:
        stratum = sorted(strata[year, chapter])
        assert weight == len(stratum) / min(20, len(stratum))
        if len(stratum) > 40:
            in_lower_half.append(stratum.index((obs_id, amount)) < len(stratum) / 2)
    assert 0.45 < np.mean(in_lower_half) < 0.55

    reordered_dir = write_input_tables(
        tmp_path, observations=stored(dirty_dir, "observations")[::-1]
    )
    assert to_sorted_tuples(estimates.audit_sample(spark, reordered_dir)) == sample
    assert to_sorted_tuples(estimates.audit_sample(spark, dirty_dir, seed=1)) != sample


def test_flow_sketches_merge_across_loads(spark, dirty_dir, tmp_path):
    rows = stored(dirty_dir, "observations")
    load_dirs = {
        n: write_input_tables(tmp_path / str(n), observations=rows[n::2])
        for n in (0, 1)
    }
    for load_no in (0, 1, 1):
        counts_df = estimates.approx_distinct_flows(
            spark, load_dirs[load_no], load_no=load_no, output_dir=str(tmp_path)
        )
    query = f"""
    SELECT period_year, chapter, count(*), count(DISTINCT (hs_code, customs, country))
    FROM ({AMOUNTS}) GROUP BY CUBE (period_year, chapter)
    """
    for estimate, exact in zip(
        to_sorted_tuples(counts_df),
        to_sorted_tuples(run_sql(dirty_dir, query)),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_quantile_rank_error_is_within_one_percent(spark, large_dir):
    query = f"SELECT period_year, hs_code, list(unit_value) FROM ({PRICED_CELLS}) GROUP BY ALL"
    groups = to_sorted_tuples(run_sql(large_dir, query))
    estimated = to_sorted_tuples(prices.approx_unit_value_quantiles(spark, large_dir))
    for (*key, values), (year, code, n_cells, *quantiles) in zip(
        groups, estimated, strict=True
    ):
        assert (*key, len(values)) == (year, code, n_cells)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.01) * n_cells
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.01) * n_cells
            )


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir, tmp_path):
    forecasts_df = estimates.export_forecast(spark, large_dir, output_dir=str(tmp_path))
    query = f"""
    SELECT heading, period_year, period_month, sum(amount)::BIGINT FROM ({AMOUNTS}) GROUP BY ALL
    """
    totals = {row[:3]: row[3] for row in to_sorted_tuples(run_sql(large_dir, query))}
    latest_year = max(year for _, year, _ in totals)
    expected = [
        (
            heading,
            latest_year,
            month,
            *(totals.get((heading, latest_year - lag, month), 0) for lag in (0, 1)),
        )
        for heading in {heading for heading, year, _ in totals if year < latest_year}
        for month in range(1, 13)
    ]
    assert_same_rows(forecasts_df.drop("forecast"), expected)

    rows = records(forecasts_df)
    assert all(0 <= row["forecast"] < math.inf for row in rows)
    error = sum(abs(row["forecast"] - row["actual"]) for row in rows)
    assert error < 0.95 * sum(abs(row["naive"] - row["actual"]) for row in rows)
    assert float(
        read_report(tmp_path, "forecast_errors")[0]["forecast_error"]
    ) == pytest.approx(error)


def test_forecast_extrapolates_stable_trend_and_seasonality(spark, tmp_path):
    rows = [
        samples.make_observation(
            "金額", str(month * 2**step), month=month, year=2018 + step
        )
        for step in range(5)
        for month in range(1, 12)
    ]
    forecasts_df = estimates.export_forecast(
        spark, write_input_tables(tmp_path, observations=rows)
    )
    for row in records(forecasts_df):
        assert row["forecast"] == pytest.approx(row["actual"])


def test_oldest_year_affects_forecast(spark, tmp_path):
    def run_forecast(first_year_value: int) -> list[tuple]:
        values = {2008: first_year_value} | {
            year: 100 + year % 3 for year in range(2009, 2023)
        }
        rows = [
            samples.make_observation("金額", str(value), month=month, year=year)
            for year, value in values.items()
            for month in range(1, 13)
        ]
        data_dir = write_input_tables(
            tmp_path / str(first_year_value), observations=rows
        )
        return to_sorted_tuples(estimates.export_forecast(spark, data_dir), "forecast")

    assert run_forecast(80) > run_forecast(100)


def test_forecast_has_no_leakage_from_test_year(spark, tiny_dir, tmp_path):
    altered_dir = write_input_tables(
        tmp_path, observations=alter_latest_year_values(tiny_dir, "金額")
    )
    original_df, altered_df = (
        estimates.export_forecast(spark, data_dir)
        for data_dir in (tiny_dir, altered_dir)
    )
    assert to_sorted_tuples(original_df, "actual") != to_sorted_tuples(
        altered_df, "actual"
    )
    assert to_sorted_tuples(original_df.drop("actual")) == to_sorted_tuples(
        altered_df.drop("actual")
    )


def test_imputation_halves_error_of_global_median_price_baseline(spark, dirty_dir):
    imputed_df = estimates.quantity_imputation(spark, dirty_dir)
    cells = run_sql(dirty_dir, f"FROM ({UNIT_VALUES}) WHERE amount > 0").drop_columns(
        "unit_value"
    )
    assert_same_rows(imputed_df.select(cells.column_names), to_sorted_tuples(cells))

    pdf = imputed_df.toArrow().to_pandas()
    assert np.isfinite(pdf.estimate).all() and (pdf.estimate > 0).all()
    assert pdf.is_test.equals(pdf.period_year == pdf.period_year.max())
    labelled = pdf[pdf.quantity > 0]
    test = labelled[labelled.is_test]
    train = labelled[~labelled.is_test]
    baseline = test.amount / (train.amount / train.quantity).median()
    errors = [
        np.log(prediction / test.quantity).abs().median()
        for prediction in (test.estimate, baseline)
    ]
    assert len(test) > 1000 and errors[0] <= errors[1] / 2


def test_imputation_has_no_leakage_from_test_quantities(spark, tiny_dir, tmp_path):
    altered_dir = write_input_tables(
        tmp_path, observations=alter_latest_year_values(tiny_dir, "数量2")
    )
    original_df, altered_df = (
        estimates.quantity_imputation(spark, data_dir)
        for data_dir in (tiny_dir, altered_dir)
    )
    assert to_sorted_tuples(original_df.drop("quantity")) == to_sorted_tuples(
        altered_df.drop("quantity")
    )


def test_classifier_predicts_chapters_of_held_out_headings_from_text_only(
    spark, dirty_dir, tmp_path
):
    rows = stored(dirty_dir, "master_drafts")
    text_only_rows = [
        {
            "draft_id": -row["draft_id"],
            "row_no": row["row_no"],
            **{k: row[k] for k in LEVELS},
        }
        for row in rows
    ]
    blank_row = {"draft_id": 0, "row_no": 0}
    masters = stored(dirty_dir, "hs_masters")
    data_dir = write_input_tables(
        tmp_path, hs_masters=masters, master_drafts=[*rows, *text_only_rows, blank_row]
    )
    result = records(estimates.chapter_classifier(spark, data_dir))

    predicted = {(row["draft_id"], row["row_no"]): row["predicted"] for row in result}
    assert len(result) == len(predicted) == 2 * len(rows) + 1 and all(
        predicted.values()
    )
    assert all(
        prediction == predicted[-draft_id, row_no]
        for (draft_id, row_no), prediction in predicted.items()
    )
    is_correct = [
        row["predicted"] == row["chapter"] for row in result if row["is_test"]
    ]
    assert len(is_correct) > 500 and np.mean(is_correct) >= 0.8


def test_office_segments_are_converged_kmeans_clusters(spark, large_dir):
    amounts = run_sql(
        large_dir, f"FROM ({AMOUNTS}) WHERE customs IS NOT NULL"
    ).to_pandas()
    chapter_totals = amounts.pivot_table(
        "amount", "customs", "chapter", "sum", fill_value=0
    )
    profiles = np.sqrt(chapter_totals.div(chapter_totals.sum(axis=1), axis=0))
    offices = pd.DataFrame(records(estimates.office_segments(spark, large_dir)))
    offices = offices.set_index("customs").loc[profiles.index]

    centroids = profiles.groupby(offices.segment).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert list(offices.amount) == list(chapter_totals.sum(axis=1))
    assert np.allclose(offices.distance, distances.min(axis=1))
    assert (
        offices.distance.sum()
        <= 0.9 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_one_segment_per_profile_when_fewer_profiles_than_clusters(spark, tmp_path):
    exports = [
        ("a", 1, "5"),
        ("b", 1, "9"),
        ("c", 2, "1"),
        ("d", 3, "0"),
        (None, 4, "1"),
    ]
    rows = [
        samples.make_observation(
            "金額", amount, customs=office, hs_code=f"0{chapter}0000000"
        )
        for office, chapter, amount in exports
    ]
    offices = to_sorted_tuples(
        estimates.office_segments(
            spark, write_input_tables(tmp_path, observations=rows)
        )
    )
    assert offices == [("a", 5, 1, 0.0), ("b", 9, 1, 0.0), ("c", 1, 0, 0.0)]


def test_recommends_new_markets_with_hit_rate_near_popularity_baseline(
    spark, large_dir, tmp_path
):
    query = f"""
    SELECT DISTINCT hs_code, country, period_year > max(period_year) OVER () - 3 FROM ({AMOUNTS})
    WHERE amount > 0 AND country IN (SELECT country FROM countries)
    """
    train_markets = defaultdict(set)
    test_markets = defaultdict(set)
    for code, country, is_test in to_sorted_tuples(run_sql(large_dir, query)):
        (test_markets if is_test else train_markets)[code].add(country)
    popularity = Counter(
        country for countries in train_markets.values() for country in countries
    )
    ranked_countries = sorted(
        popularity, key=lambda country: (-popularity[country], country)
    )
    baseline_hits = sum(
        len(
            test_markets[code].intersection(
                [c for c in ranked_countries if c not in existing_markets][:5]
            )
        )
        for code, existing_markets in train_markets.items()
    )

    rows = to_sorted_tuples(
        estimates.market_recommendations(spark, large_dir, output_dir=str(tmp_path))
    )
    assert {row[:2] for row in rows} == {
        (code, rank) for code in train_markets for rank in range(1, 6)
    }
    assert len({(code, country) for code, _, country, _ in rows}) == len(rows)
    for code, _, country, is_hit in rows:
        assert country in popularity and country not in train_markets[code]
        assert is_hit == (country in test_markets[code])
    hits = {
        row["method"]: int(row["n_hits"])
        for row in read_report(tmp_path, "recommendation_hits")
    }
    assert hits == {"model": sum(row[3] for row in rows), "baseline": baseline_hits}
    assert hits["model"] >= 0.9 * baseline_hits


def test_fixed_effects_have_near_zero_mean_residuals(spark, tmp_path, either_grouping):
    data_dir = write_input_tables(
        tmp_path, observations=samples.make_edge_case_observations(400, seed=5)
    )
    fit = markets.export_potential(spark, data_dir).toArrow().to_pandas()
    query = f"""
    SELECT period_year, hs_code, country, sum(amount)::BIGINT FROM ({AMOUNTS})
    WHERE country IS NOT NULL GROUP BY ALL HAVING sum(amount) > 0
    """
    assert_same_rows(
        fit.iloc[:, :4].to_numpy().tolist(), to_sorted_tuples(run_sql(data_dir, query))
    )
    assert np.allclose(
        fit.product_effect + fit.country_effect + fit.residual, np.log(fit.amount)
    )
    for dimension in ("hs_code", "country"):
        assert (
            fit.groupby(["period_year", dimension]).residual.mean().abs().max() <= 0.005
        )


def test_fixed_effects_are_independent_of_task_size_and_other_years(spark, tmp_path):
    # Products and countries linked in a chain converge slowly, and longer chains take longer.
    rows = [
        samples.make_observation(
            "金額",
            str(1 + 7**n % 500),
            year=year,
            hs_code=f"{n // 2:09d}",
            country=f"1_{(n + 1) // 2}",
        )
        for year, n_cells in ((2021, 5), (2022, 7))
        for n in range(n_cells)
    ]
    data_dir = write_input_tables(tmp_path, observations=rows)
    fits = []
    for max_group_rows in (100, 6, 1):
        session = spark.newSession()
        session.conf.set(MAX_GROUP_ROWS, max_group_rows)
        fits.append(
            [
                row[3:]
                for row in to_sorted_tuples(markets.export_potential(session, data_dir))
            ]
        )
    assert np.abs(np.diff(fits, axis=0)).max() < 1e-9
