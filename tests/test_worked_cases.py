"""Tests that run jobs on small inputs and compare with hand-computed results."""

import pytest

from tariffmill.plans import (
    drafts,
    editions,
    facts,
    markets,
    prices,
    quality,
    responses,
    totals,
)
from tests import samples
from tests.samples import LOOKUPS, body, make_observation, response, trade
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_csv_rows,
    write_input_tables,
    to_sorted_tuples,
)

HORSES = "010121000"
PONIES = "010122000"
MULES = "010190000"
MEAT = "020100000"


def product(
    year: int, code: str | None, level0: str, level1: str | None = None, **overrides
) -> dict:
    labels = {"level0": level0, "level1": level1, "unit2": "NO"}
    return {"edition_year": year, "hs_code": code, **labels} | overrides


def draft(*rows: dict, draft_id: int = 1) -> list[dict]:
    return [
        row | {"draft_id": draft_id, "saved_at": timestamp_at(0), "row_no": n}
        for n, row in enumerate(rows)
    ]


def amount(value: int, **overrides) -> dict:
    return make_observation("金額", str(value), **overrides)


@pytest.fixture(scope="module")
def renumbered_dir(tmp_path_factory) -> str:
    """Write inputs whose HS master changes between editions and return their directory.

    In 2022, HORSES is renumbered to PONIES and the unit of MEAT changes. MULES is
    missing from the 2021 edition only.
    """
    masters = [
        *(product(year, HORSES, "abcd") for year in (2020, 2021, 2021)),
        product(2022, PONIES, "abce"),
        *(product(year, MULES, "xyz") for year in (2020, 2022)),
        *(product(year, MEAT, "Meat", "－Beef") for year in (2020, 2021)),
        product(2022, MEAT, "Meat", "－Beef", unit2="KG"),
    ]
    observations = [
        amount(100, year=2021),
        amount(7, year=2021, hs_code=MULES),
        amount(150, hs_code=PONIES),
        amount(1, hs_code=HORSES),
        make_observation("数量2", "3", hs_code=MEAT, unit="MT"),
        make_observation("数量2", "3", hs_code=MEAT, unit="KG"),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("renumbered"),
        hs_masters=masters,
        observations=observations,
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            editions.master_edition_diff,
            [
                (2021, MULES, "removed", None, None),
                (2022, HORSES, "removed", None, None),
                (2022, PONIES, "added", None, None),
                (2022, MULES, "added", None, None),
                (2022, MEAT, "changed", False, True),
            ],
        ),
        (
            editions.code_history,
            [
                (HORSES, 2020, 2021, "abcd", "NO", False),
                (PONIES, 2022, 2022, "abce", "NO", True),
                (MULES, 2020, 2020, "xyz", "NO", False),
                (MULES, 2022, 2022, "xyz", "NO", True),
                (MEAT, 2020, 2021, "Meat > －Beef", "NO", False),
                (MEAT, 2022, 2022, "Meat > －Beef", "KG", True),
            ],
        ),
        (editions.code_successors, [(2022, HORSES, PONIES, 2 / 4, 1)]),
        (
            editions.family_series,
            [
                (HORSES, "Aland", 2021, 100, 1),
                (HORSES, "Aland", 2022, 151, 2),
                (MULES, "Aland", 2021, 7, 1),
            ],
        ),
        (
            editions.restated_exports,
            [
                (2022, PONIES, 150, 100.0, 1.5),
                (2022, HORSES, 1, 0.0, None),
                (2022, MULES, 0, 7.0, 0.0),
            ],
        ),
        (
            quality.unknown_codes,
            [(2021, MULES, 1, 7, 2020, 2022), (2022, HORSES, 1, 1, 2021, None)],
        ),
        (quality.unit_mismatches, [(2022, MEAT, "MT", "KG", 1)]),
    ],
)
def test_jobs_handle_hs_code_changes_between_editions(
    spark, renumbered_dir, job, expected
):
    assert_same_rows(job(spark, renumbered_dir), expected)


def test_draft_review_counts_and_hierarchy_nodes(spark, tmp_path):
    masters = [
        product(2022, code, "A", "－a")
        for code in (HORSES, HORSES, PONIES, MULES, MEAT)
    ]
    draft_rows = draft(
        product(2022, HORSES, "A", "－a"),
        product(2022, PONIES, "A", "－b"),
        product(2022, "010130000", "A", ""),
        product(2022, None, "A", "－b"),
    )
    data_dir = write_input_tables(
        tmp_path, hs_masters=masters, master_drafts=draft_rows
    )
    assert to_sorted_tuples(drafts.draft_review(spark, data_dir)) == [
        (1, 2022, 1, 1, 1, 1, 1)
    ]
    assert_same_rows(
        drafts.hierarchy_nodes(spark, data_dir).drop("draft_id", "chapter_no"),
        [(["A"], 4, 3, 2), (["A", "－a"], 1, 1, 0), (["A", "－b"], 2, 1, 0)],
    )


def test_period_coverage_and_refetch_plan(spark, tmp_path):
    page = body(trade("1"))
    stat_responses = [
        response(page),
        response(body(trade("1"), next_key=3), pull_no=2),
        response("no result", period_month=2),
        response(page, dataset_id="Z"),
    ]
    observations = [amount(1, month=month) for month in range(3, 12)]
    lookups = LOOKUPS | {"dataset_catalog": [("A", "HS", "2022")]}
    data_dir = write_input_tables(
        tmp_path, stat_responses=stat_responses, observations=observations, **lookups
    )
    assert_same_rows(
        responses.period_coverage(spark, data_dir).drop("period_year"),
        [
            ("A", 1, True, 0, 2, 1, "broken", True),
            ("A", 2, True, 0, 1, None, "empty", False),
            *(("A", month, True, 1, 0, None, None, False) for month in range(3, 12)),
            ("A", 12, True, 0, 0, None, None, True),
            ("Z", 1, False, 0, 1, 1, "complete", False),
        ],
    )
    assert_same_rows(
        responses.refetch_plan(spark, data_dir),
        [
            ("A", 2022, 1, 2, 3, "2022000000", "13,12"),
            ("A", 2022, 12, 1, 1, "2022000000", "123,122"),
        ],
    )


def test_lookup_audit_reports_invalid_and_duplicate_entries(spark, tmp_path):
    catalog = [("A", "HS", " 2022"), ("A", "HS", "22"), (None, "HS", "2022")]
    countries = [("Aland　", "North"), ("Borea", None)]
    data_dir = write_input_tables(
        tmp_path,
        chapters=samples.CHAPTERS,
        dataset_catalog=catalog,
        countries=countries,
    )
    assert to_sorted_tuples(quality.lookup_audit(spark, data_dir)) == [
        ("countries", "incomplete", "Borea", 1),
        ("countries", "padded", "Aland　", 1),
        ("dataset_catalog", "bad_year", "A", 1),
        ("dataset_catalog", "no_key", None, 1),
        ("dataset_catalog", "repeated", "A", 2),
    ]


def test_join_fanout_and_unmatched_amounts_affect_pairing_but_not_unit_values(
    spark, tmp_path
):
    rows = [
        *trade("10", "4"),
        *trade("6", "1", customs="twice") * 2,
        amount(5, customs="amount only"),
        make_observation("数量2", "9", customs="quantity only"),
    ]
    data_dir = write_input_tables(tmp_path, observations=rows)
    assert to_sorted_tuples(
        quality.pairing_audit(spark, data_dir), "customs", "n_pairs", "problem"
    ) == [
        ("amount only", 0, "no_quantity"),
        ("quantity only", 0, "no_amount"),
        ("twice", 4, "multiplied"),
    ]
    assert to_sorted_tuples(
        prices.unit_values(spark, data_dir), "customs", "amount", "unit_value"
    ) == [
        ("1_Port", 10, 2.5),
        ("amount only", 5, None),
        ("twice", 12, 6.0),
    ]


def test_yearly_aggregations_match_hand_computed_results(spark, tmp_path):
    rows = [
        amount(6000),
        amount(3000, month=3, country="104_Borea"),
        amount(996, hs_code=PONIES),
        amount(4, hs_code=MEAT),
    ]
    masters = [
        product(2022, HORSES, "Horses", "－a"),
        product(2022, PONIES, "Horses", "－b"),
    ]
    data_dir = write_input_tables(tmp_path, observations=rows, hs_masters=masters)

    rollup_df = totals.hierarchy_rollup(spark, data_dir)
    assert to_sorted_tuples(rollup_df.groupBy("depth").sum("amount")) == [
        (depth, 10_000) for depth in range(9)
    ]
    level0_totals = to_sorted_tuples(
        rollup_df.filter("depth = 3"), "level0", "amount", "n_codes"
    )
    assert level0_totals == [("Horses", 9996, 2), (None, 4, 1)]

    heavy_hitters = to_sorted_tuples(
        totals.heavy_flows(spark, data_dir), "hs_code", "country", "amount"
    )
    assert heavy_hitters == [
        (HORSES, "Aland", 6000),
        (HORSES, "Borea", 3000),
        (PONIES, "Aland", 996),
    ]
    assert to_sorted_tuples(markets.product_proximity(spark, data_dir)) == [
        ("0101", "0201", 2, 1, 1, 0.5)
    ]

    totals.monthly_crosstab(spark, data_dir, output_dir=data_dir)
    header, *csv_rows = read_csv_rows(tmp_path / "yearly_sheets/period_year=2022")
    assert header == [
        "hs_code",
        "customs",
        *(f"m{n:02d}" for n in range(1, 13)),
        "total",
        "n_months",
    ]
    assert len(csv_rows) == 3
    assert [HORSES, "1_Port", "6000", "", "3000", *[""] * 9, "9000", "2"] in csv_rows


def test_fact_jobs_load_resume_revise_and_relabel(spark, tmp_path):
    rows = [*trade("5"), *trade("-", dataset_id="B"), *trade("7", month=2)]
    revision_rows = [*trade("8", pull_no=2), *trade("9", pull_no=3)]
    draft_rows = draft(product(2022, HORSES, "Edited"), draft_id=4)
    data_dir = write_input_tables(
        tmp_path,
        observations=rows,
        observation_revisions=revision_rows,
        master_drafts=draft_rows,
        **LOOKUPS,
    )
    monthly_summaries = [(2022, 1, 2, 2, 5), (2022, 2, 1, 1, 7)]
    assert to_sorted_tuples(facts.resumable_load(spark, data_dir)) == [
        (*summary, 1) for summary in monthly_summaries
    ]
    assert to_sorted_tuples(facts.backfill_resume(spark, data_dir)) == [
        (*monthly_summaries[0], 1),
        (*monthly_summaries[1], 2),
    ]
    replaced_df = facts.trade_month_replace(spark, data_dir)
    assert to_sorted_tuples(replaced_df, "amount", "pull_no") == [
        ("-", 1),
        ("7", 1),
        ("9", 3),
    ]
    assert (
        to_sorted_tuples(facts.trade_relabel(spark, data_dir), "level0", "draft_id")
        == [("Edited", 4)] * 3
    )


def test_trade_mart_uses_highest_priority_source_per_month(spark, tmp_path):
    stat_responses = [
        response(body(trade("3", month=n) * 2), period_month=n) for n in (1, 2, 3)
    ]
    observations = [
        *trade("1"),
        *trade("2", "4", month=2) * 2,
        amount(6, month=2, hs_code=MEAT, country=None),
    ]
    revision_rows = [*trade("8", pull_no=2), amount(9, pull_no=3, customs=None)]
    lookups = {
        "hs_masters": [
            product(2022, HORSES, "Horses"),
            *[product(2022, MEAT, "Meat")] * 2,
        ],
        "countries": [("Aland", "North"), ("Aland", "East"), (None, "Sea")],
    }
    data_dir = write_input_tables(
        tmp_path,
        observations=observations,
        observation_revisions=revision_rows,
        stat_responses=stat_responses,
        **lookups,
    )
    mart_df = facts.trade_mart(spark, data_dir)
    assert to_sorted_tuples(
        mart_df, "period_month", "source", "region", "level0", "amount", "quantity"
    ) == [
        (1, "observation_revisions", "East", "Horses", 9, None),
        (2, "observations", "East", "Horses", 2, 4),
        (2, "observations", "Sea", None, 6, None),
        (3, "stat_responses", "East", "Horses", 6, 2),
    ]
    for surrogate_key_col, natural_key_col in (
        ("product_key", "hs_code"),
        ("country_key", "country"),
        ("office_key", "customs"),
    ):
        surrogate_keys, natural_keys = zip(
            *set(to_sorted_tuples(mart_df, surrogate_key_col, natural_key_col))
        )
        assert (
            len(set(surrogate_keys) - {None})
            == len(set(natural_keys))
            == len(surrogate_keys)
            == 2
        )


def test_quarantine_replay_accepts_repaired_rows_and_is_idempotent(spark, tmp_path):
    raw_records = [
        ("０１０１２１０００", " 1,234　"),
        ("10121000", "１２"),
        ("10122000", "12,34"),
        (None, "-5"),
        (HORSES, "7"),
    ]
    rows = [
        make_observation("金額", value, hs_code=code, obs_id=n)
        for n, (code, value) in enumerate(raw_records)
    ]
    data_dir = write_input_tables(
        tmp_path, observations=rows * 2, hs_masters=[product(2022, HORSES, "A")] * 2
    )
    for _ in range(2):
        assert to_sorted_tuples(
            quality.quarantine_replay(spark, data_dir, output_dir=data_dir)
        ) == [
            (0, raw_records[0][0], HORSES, raw_records[0][1], "1234", [], True),
            (1, "10121000", HORSES, "１２", "12", [], True),
            (2, "10122000", "10122000", "12,34", "12,34", ["code", "value"], False),
            (3, None, None, "-5", "-5", ["code", "value"], False),
        ]
        accepted_rows, quarantined_rows = (
            to_sorted_tuples(
                spark.read.parquet(f"{data_dir}/{status}_observations"),
                "obs_id",
                "value",
            )
            for status in ("accepted", "quarantined")
        )
        assert accepted_rows == [(0, "1234"), (1, "12"), (4, "7")]
        assert quarantined_rows == [(2, "12,34"), (3, "-5")]
