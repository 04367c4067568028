"""Tests for releasing a tariff edition and building monthly trade facts against it."""

import pytest

from tariffmill.plans import masters, trade
from tests import samples
from tests.samples import LOOKUPS, body, response
from tests.support import (
    timestamp_at,
    read_csv_rows,
    list_data_files,
    write_input_tables,
    read_report,
    to_sorted_tuples,
)


def make_crawl(
    crawl_id: int, year: int, month: int, folder: str, **product_names: str | None
) -> dict:
    """Build a crawl of chapters 1 to 3 with at most one product per ``c<chapter>`` argument."""
    pages = []
    for key, name in product_names.items():
        url = f"https://tariff.example/export/{folder}/data/print_j_{key[1:]}.htm"
        rows = [(f"{key[1:]}01.21", "000", name, "", "NO")] if name else []
        pages.append(samples.page(crawl_id, key[1:], samples.html(rows), url=url))
    return {
        "crawls": [(crawl_id, year, month, 1, 3, timestamp_at(crawl_id))],
        "tariff_pages": pages,
    }


@pytest.fixture
def data_dir(tmp_path) -> str:
    write_input_tables(
        tmp_path,
        **make_crawl(1, 2022, 1, "2022_01_01", c01="Stale", c02="January meat"),
    )
    write_input_tables(
        tmp_path, **make_crawl(2, 2022, 1, "2022_01_01", c01="January horses", c02=None)
    )
    write_input_tables(
        tmp_path,
        **make_crawl(3, 2022, 4, "2022_04_01", c01="April horses", c03="April fish"),
    )
    write_input_tables(tmp_path, **make_crawl(4, 2021, 9, "2021_1", c01="Old horses"))
    responses = [
        response(body(samples.trade("5") + samples.trade("6", hs_code="030121000")))
    ]
    return write_input_tables(
        tmp_path, chapters=samples.CHAPTERS, stat_responses=responses, **LOOKUPS
    )


def test_edition_trade_uses_january_edition_when_april_is_newer(
    spark, tmp_path, data_dir
):
    output_dir = tmp_path / "out"
    masters.edition_release(spark, data_dir, month=4, output_dir=str(output_dir))
    facts_df = trade.edition_trade(
        spark, data_dir, last_chapter=3, output_dir=str(output_dir)
    )

    assert to_sorted_tuples(facts_df, "amount", "level0") == [
        ("5", "January horses"),
        ("6", None),
    ]
    saved_master = read_csv_rows(output_dir / "hs_masters/edition_year=2022")
    assert [row[5] for row in saved_master] == [
        "大項目",
        "January horses",
        "January meat",
    ]
    assert len(read_csv_rows(output_dir / "audit_logs")) == 2 * 24
    *empty_in_april, empty_in_january = (
        int(row["chapter"]) for row in read_report(output_dir, "empty_chapters")
    )
    assert (
        set(empty_in_april) == set(range(1, 98)) - {1, 3, 77} and empty_in_january == 3
    )


def test_months_with_same_urls_produce_same_master(spark, data_dir):
    master_df = masters.edition_release(spark, data_dir, year=2021, month=2)
    assert to_sorted_tuples(master_df, "edition_year", "level0") == [
        (2021, "Old horses")
    ]
    findings_df = masters.master_release(spark, data_dir, month=1, last_chapter=1)
    assert set(to_sorted_tuples(findings_df, "edition_year", "n_rows")) == {
        (2021, 1),
        (2022, 1),
    }


def test_empty_edition_clears_only_its_year_partition(spark, tmp_path, data_dir):
    output_dir = tmp_path / "out"
    masters.master_release(spark, data_dir, output_dir=str(output_dir))
    other_year_files = list_data_files(output_dir / "hs_masters/edition_year=2021")
    facts_df = trade.edition_trade(
        spark, data_dir, edition_month=7, output_dir=str(output_dir)
    )
    assert to_sorted_tuples(facts_df, "amount", "level0") == [("5", None), ("6", None)]
    assert (
        list_data_files(output_dir / "hs_masters/edition_year=2021") == other_year_files
    )
    assert to_sorted_tuples(
        trade.edition_trade(spark, data_dir, edition_month=7)
    ) == to_sorted_tuples(facts_df)


def test_rerun_with_empty_crawl_clears_saved_master(spark, tmp_path, data_dir):
    masters.hs_master(spark, data_dir, crawl_id=4, output_dir=data_dir)
    url = "https://tariff.example/export/2021_1/data/print_j_01.htm"
    write_input_tables(
        tmp_path,
        tariff_pages=[samples.page(4, "01", b"", url=url, fetched_at=timestamp_at(9))],
    )
    assert masters.hs_master(spark, data_dir, crawl_id=4, output_dir=data_dir).isEmpty()
    assert len(read_csv_rows(tmp_path / "crawl_masters")) == 1


@pytest.mark.parametrize("edition", [{"year": 2009}, {"month": 0}, {"month": 13}])
def test_rejects_invalid_editions(spark, data_dir, edition):
    with pytest.raises(ValueError):
        masters.edition_release(spark, data_dir, **edition)


def test_missing_masters_dir_raises(spark, tmp_path, data_dir):
    with pytest.raises(FileNotFoundError):
        trade.monthly_trade(spark, data_dir, masters_dir=str(tmp_path / "mistyped"))
