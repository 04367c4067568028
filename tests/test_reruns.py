"""Rerunning a job with new input matches a fresh run and does not rewrite unaffected partitions."""

import pytest

from tariffmill.plans import drafts, facts, revisions, trade
from tests import samples
from tests.samples import LOOKUPS, body, response
from tests.support import (
    timestamp_at,
    list_data_files,
    write_input_tables,
    to_sorted_tuples,
)

NEW_EDITION_ROW = {
    "edition_year": 2020,
    "hs_code": "010121000",
    "level0": "Oldest horses",
    "unit2": "NO",
}
DRAFT_ROW = {
    "draft_id": 1,
    "edition_year": 2022,
    "saved_at": timestamp_at(0),
    "row_no": 1,
    "hs_code": "010129000",
}


def edition(crawl_id: int, year: int, name: str) -> dict:
    content = samples.html([("0101.21", "000", name, "", "NO")])
    return {
        "crawls": [(crawl_id, year, 1, 1, 1, timestamp_at(crawl_id))],
        "tariff_pages": [samples.page(crawl_id, "01", content, year)],
    }


def make_monthly_response(amount: str, year: int, month: int, **overrides) -> dict:
    rows = samples.trade(amount, year=year, month=month)
    return response(body(rows), period_year=year, period_month=month, **overrides)


@pytest.mark.parametrize(
    ("job", "untouched"),
    [
        (facts.trade_month_replace, "fact_store/facts/period_year=2021"),
        (facts.trade_relabel, "fact_store/facts/period_year=2021"),
        (facts.resumable_load, "facts/period_year=2021"),
        (facts.trade_mart, "mart/facts/period_year=2021"),
        (drafts.master_upsert, "master_store/masters/edition_year=2021"),
        (revisions.observation_history, "history_store/history/period_year=2021"),
        (trade.full_rebuild, "monthly_facts/period_year=2021"),
    ],
)
def test_rerun_handles_new_month_late_rows_and_new_edition(
    spark, tmp_path, job, untouched
):
    data_dir = write_input_tables(
        tmp_path,
        observations=[
            row for year in (2020, 2021, 2022) for row in samples.trade("1", year=year)
        ],
        observation_revisions=[
            *samples.trade("2", year=2021, pull_no=2),
            *samples.trade("3", month=3, pull_no=2),
        ],
        stat_responses=[
            make_monthly_response("4", year, 6) for year in (2020, 2021, 2022)
        ],
        master_drafts=[DRAFT_ROW | {"level0": "Edited"}],
        chapters=samples.CHAPTERS,
        **edition(1, 2022, "Horses"),
        **LOOKUPS
        | {"dataset_catalog": [*LOOKUPS["dataset_catalog"], ("A", "HS", "2020")]},
    )
    output = tmp_path / "out"
    initial_rows = to_sorted_tuples(
        job(spark, data_dir, output_dir=str(output)).drop("run_no")
    )
    files_before = list_data_files(output / untouched)

    write_input_tables(
        tmp_path,
        observations=[
            *samples.trade("5", month=2),
            *samples.trade("6", hs_code="010129000"),
        ],
        observation_revisions=samples.trade("7", month=3, pull_no=2, customs="2_Dock"),
        stat_responses=[
            make_monthly_response("8", 2022, 7),
            make_monthly_response("9", 2022, 6, pull_no=2),
        ],
        hs_masters=[
            NEW_EDITION_ROW,
            NEW_EDITION_ROW | {"edition_year": 2022, "hs_code": "010129000"},
        ],
        **edition(2, 2020, "Oldest horses"),
    )
    rerun_rows = to_sorted_tuples(
        job(spark, data_dir, output_dir=str(output)).drop("run_no")
    )
    assert (
        initial_rows
        != rerun_rows
        == to_sorted_tuples(job(spark, data_dir).drop("run_no"))
    )
    assert files_before and list_data_files(output / untouched) == files_before
