"""Tests for exact analytics on edge-case rows and on groups too large for one task."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tariffmill.analytics.overlap import compute_pairwise_overlaps
from tariffmill.operators.groups import MAX_GROUP_ROWS, apply_over_groups
from tariffmill.plans import markets, prices, quality, revisions, series, totals
from tariffmill.plans.shared_sql import AMOUNTS
from tariffmill.plans.steps import trade as steps
from tests import samples
from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    make_df,
    write_input_tables,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def unruly_dir(spark, tmp_path_factory) -> str:
    countries = [
        ("Aland", "North"),
        ("Aland", "East"),
        ("Borea", None),
        ("", ""),
        (None, "Sea"),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("unruly"),
        observations=samples.make_edge_case_observations(3000, seed=0),
        observation_revisions=samples.make_edge_case_observations(
            500, seed=1, pull_no=2
        ),
        **samples.LOOKUPS | {"countries": countries},
    )


@pytest.mark.parametrize(
    "job",
    [
        steps.trade_columns,
        quality.subtotal_reconciliation,
        revisions.revision_diff,
        totals.region_customs_cube,
        totals.top_products,
        series.year_on_year,
        series.trailing_totals,
        series.export_spells,
        series.growth_margins,
        series.seasonal_adjustment,
        markets.destination_concentration,
        markets.office_specialisation,
        markets.market_similarity,
        prices.unit_value_index,
        prices.unit_value_trends,
    ],
)
def test_job_matches_sql_on_edge_cases(spark, unruly_dir, job):
    assert_job_matches_sql(spark, job, unruly_dir)


@pytest.mark.parametrize(
    "job",
    [
        totals.flow_pareto,
        prices.unit_value_outliers,
        markets.flow_balancing,
        markets.complexity_scores,
    ],
)
def test_job_matches_sql_for_any_group_size(spark, unruly_dir, either_grouping, job):
    assert_job_matches_sql(spark, job, unruly_dir)


@pytest.mark.parametrize(
    ("job", "law"),
    [
        (
            series.trailing_totals,
            "SELECT year_to_date = trailing_12 FROM result WHERE period_month = 12",
        ),
        (
            series.export_spells,
            """SELECT first_month > lag(last_month) OVER (
                PARTITION BY hs_code, customs, country ORDER BY first_month) + INTERVAL 1 MONTH
            FROM result""",
        ),
        (
            series.growth_margins,
            """SELECT continuing_change + new_amount - lost_amount = (
                SELECT sum(amount * (2 * (a.period_year - r.period_year) + 1)) FROM amounts a
                WHERE a.country = r.country AND r.period_year - a.period_year IN (0, 1))
            FROM result r""",
        ),
        (
            totals.region_customs_cube,
            "SELECT sum(amount) = (SELECT sum(amount) FROM amounts) FROM result GROUP BY rolled",
        ),
        (
            totals.flow_pareto,
            """SELECT abs(max_by(cumulative_share, rank) - 1) < 1e-9
            FROM result GROUP BY period_year""",
        ),
        (
            markets.destination_concentration,
            "SELECT hhi BETWEEN 1 / n_countries - 1e-9 AND 1 FROM result",
        ),
        (
            markets.market_similarity,
            "SELECT similarity > 0 AND similarity <= 1 FROM result",
        ),
        (
            markets.flow_balancing,
            """SELECT abs(sum(expected) / (
                SELECT sum(amount) FROM amounts a
                WHERE a.country = r.country AND a.period_year = r.period_year) - 1) < 1e-9
            FROM result r GROUP BY period_year, country""",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "law"),
)
def test_results_satisfy_invariants(spark, unruly_dir, job, law):
    tables = {
        "result": job(spark, unruly_dir).toArrow(),
        "amounts": run_sql(unruly_dir, AMOUNTS),
    }
    assert set(to_sorted_tuples(run_sql(unruly_dir, law, **tables))) - {(None,)} == {
        (True,)
    }


def test_skewed_group_is_split_into_bounded_slices_when_sort_keys_tie(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "50")
    skewed_df = make_df(session, "key int, place int", [(0, 0)] * 1000 + [(1, 0)])
    counts_df = apply_over_groups(
        skewed_df,
        ["key"],
        ["place"],
        lambda df, grouping: df.groupBy(*grouping.columns).count(),
    )
    sizes = [size for (size,) in to_sorted_tuples(counts_df, "count")]
    assert sum(sizes) == 1001 and max(sizes) <= 50


def test_pairwise_overlaps_are_independent_of_tiling(spark):
    rng = random.Random(0)
    rows, expected = [], defaultdict(list)
    for item in range(60):
        members = sorted(rng.sample("abcdefghijｚ𠮷", k=rng.randrange(1, 13)))
        weights = {member: rng.random() for member in members}
        rows += [(item % 2, str(item), member, weights[member]) for member in members]
        for a, b in combinations(members, 2):
            expected[item % 2, a, b].append(min(weights[a], weights[b]))
    weights_df = make_df(
        spark, "scope int, item string, member string, weight double", rows
    )
    assert_same_rows(
        compute_pairwise_overlaps(weights_df, tile_members=3, tile_rows=20),
        [(*pair, len(overlaps), sum(overlaps)) for pair, overlaps in expected.items()],
    )
