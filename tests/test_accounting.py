"""Tests for fact reconciliation and the revision triangle, using hand-checked and random data."""

from datetime import UTC, date, datetime

import pytest

from tariffmill.plans import facts, revisions
from tests import samples
from tests.samples import LOOKUPS, make_observation, trade
from tests.support import (
    assert_job_matches_sql,
    timestamp_at,
    write_input_tables,
    read_report,
    to_sorted_tuples,
)


def test_reconciliation_reports_each_rule_as_separate_stage(spark, tmp_path):
    duplicate_master_row = {"edition_year": 2022, "hs_code": "020100000"}
    rows = [
        *trade("1", time_code="2021000000"),
        *trade("20", hs_code="0101"),
        make_observation("金額", "300", customs="no partner"),
        *trade("4000"),
        make_observation("数量2", "7"),
        *trade("50000", hs_code="020100000", country="5_Borea"),
        *trade("-", customs="2_Dock"),
        *trade("9", dataset_id="unlisted"),
    ]
    lookups = LOOKUPS | {
        "dataset_catalog": LOOKUPS["dataset_catalog"] * 2,
        "hs_masters": [
            *LOOKUPS["hs_masters"],
            duplicate_master_row,
            duplicate_master_row,
        ],
        "countries": [("Borea", "North"), ("Borea", "East")],
    }
    data_dir = write_input_tables(tmp_path, observations=rows, **lookups)
    reconciliation_df = facts.trade_reconciliation(spark, data_dir, output_dir=data_dir)
    assert [
        row[3:]
        for row in to_sorted_tuples(reconciliation_df.filter("dataset_id = 'A'"))
    ] == [
        (1, "landed", 6, 54321, None, None),
        (2, "listed", 6, 54321, 0, 0),
        (3, "in_period", 5, 54320, -1, -1),
        (4, "product", 4, 54300, -1, -20),
        (5, "matched", 3, 54000, -1, -300),
        (6, "paired", 4, 58000, 1, 4000),
        (7, "labelled", 5, 108000, 1, 50000),
        (8, "published", 7, 208000, 2, 100000),
    ]
    unlisted = to_sorted_tuples(
        reconciliation_df.filter("dataset_id = 'unlisted'"), "stage_no", "n_rows"
    )
    assert unlisted == [(stage_no, int(stage_no == 1)) for stage_no in range(1, 9)]
    assert len(read_report(tmp_path, "reconciliation")) == 16


def test_reconciliation_fails_on_stored_fact_mismatch(spark, tmp_path, monkeypatch):
    data_dir = write_input_tables(
        tmp_path, observations=[*trade("1"), *trade("2", customs="2_Dock")], **LOOKUPS
    )
    original_pairs = facts.product_pairs
    monkeypatch.setattr(
        facts,
        "product_pairs",
        lambda *args: original_pairs(*args).filter("amount = '1'"),
    )
    with pytest.raises(
        ValueError, match="n_rows=2, amount=3, stored_rows=1, stored_amount=1"
    ):
        facts.trade_reconciliation(spark, data_dir)


def test_revision_triangle_handles_late_rows_and_out_of_order_pulls(spark, tmp_path):
    def make_amount_row(
        value: str, month: int, code: str = "010121000", **overrides
    ) -> dict:
        landed_at = datetime(2022, month, 28, 23, 59, tzinfo=UTC)
        return make_observation(
            "金額", value, hs_code=code, landed_at=landed_at, **overrides
        )

    initial = [
        make_amount_row("10", 2),
        make_amount_row("5", 3),
        make_amount_row("7", 3, "020100000"),
        make_amount_row("99", 6),
    ]
    revised = [
        *[make_amount_row("15", 4, pull_no=3)] * 2,
        make_amount_row("1", 6, "030100000", pull_no=2),
        make_amount_row("-", 7, pull_no=2, dataset_id="B"),
    ]
    data_dir = write_input_tables(
        tmp_path, observations=initial, observation_revisions=revised
    )
    triangle = to_sorted_tuples(revisions.revision_triangle(spark, data_dir))
    assert [row[3] for row in triangle] == [
        date(2022, month, 1) for month in (2, 3, 4, 6, 7)
    ] * 2
    assert [(row[2], *row[4:]) for row in triangle] == [
        ("01", 10, 1, None, 1 / 3),
        ("01", 15, 2, 5, 0.5),
        ("01", 30, 2, 15, 1.0),
        *[("01", 30, 2, 0, 1.0)] * 2,
        ("02", 0, 0, None, None),
        ("02", 7, 1, 7, None),
        ("02", 0, 0, -7, None),
        *[("02", 0, 0, 0, None)] * 2,
    ]


@pytest.mark.parametrize(
    "job", [facts.trade_reconciliation, revisions.revision_triangle]
)
def test_job_matches_sql_on_edge_cases(spark, tmp_path, job):
    def stagger_landing_times(rows: list[dict]) -> list[dict]:
        return [
            row | {"landed_at": timestamp_at(row["obs_id"] * 7 % 11 * 30_000)}
            for row in rows
        ]

    revised = [
        row
        for n in (2, 3, 4)
        for row in samples.make_edge_case_observations(15, n, pull_no=n)
    ]
    data_dir = write_input_tables(
        tmp_path,
        observations=stagger_landing_times(
            samples.make_edge_case_observations(1500, seed=0)
        ),
        observation_revisions=stagger_landing_times(revised),
        **LOOKUPS | {"countries": [("Aland", "North"), (None, "Sea"), (None, None)]},
    )
    assert_job_matches_sql(spark, job, data_dir)
