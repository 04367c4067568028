"""Tests for building, auditing, publishing and editing product masters."""

import random
import re
from collections import defaultdict

import pytest

from tariffmill.operators.audit import run_audit
from tariffmill.operators.master import INITIAL_CANDIDATES
from tariffmill.plans import drafts, masters
from tariffmill.plans.drafts_sql import MASTER_UPSERT
from tariffmill.plans.steps import masters as steps
from tariffmill.plans.steps.masters_sql import STACK_CHECKS
from tariffmill.schemas import MASTER_COLUMNS, string_columns_ddl
from tariffmill.sinks.logs import write_audit_logs
from tariffmill.sources.inputs import Inputs
from tests import brute_force, samples
from tests.support import (
    assert_job_matches_sql,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    read_csv_rows,
    list_data_files,
    make_df,
    write_input_tables,
    select_fields,
    read_report,
    stored,
    to_sorted_tuples,
)

MASTER_HEADER = "部数,部名,類数,類名,HSコード,大項目,中項目,小項目,細項目,微細項目,項目,単位2".split(
    ","
)


def make_single_product_page(name: str, chapter: str = "01") -> bytes:
    return samples.html([(f"{chapter}01.00", "000", name, "", "KG")])


@pytest.fixture(scope="module")
def released(dirty_dir) -> list[dict]:
    return brute_force.build_yearly_masters(dirty_dir)


def test_hs_master_matches_brute_force(spark, dirty_dir):
    master_df = masters.hs_master(spark, dirty_dir)
    assert_same_rows(
        master_df,
        select_fields(brute_force.crawl_masters(dirty_dir), master_df.columns),
    )


def test_release_publishes_and_audits_latest_chapters(
    spark, dirty_dir, released, tmp_path
):
    findings = masters.master_release(
        spark, dirty_dir, output_dir=str(tmp_path / "out")
    )
    assert_matches_sql(
        findings,
        write_input_tables(tmp_path / "built", master_drafts=released),
        STACK_CHECKS,
    )
    for year in {row["edition_year"] for row in released}:
        rows = [row for row in released if row["edition_year"] == year]
        rows.sort(key=lambda row: (row["chapter"], row["row_no"]))
        expected_rows = [
            [row[column] or "" for column in MASTER_COLUMNS] for row in rows
        ]
        published_rows = read_csv_rows(tmp_path / f"out/hs_masters/edition_year={year}")
        assert published_rows == [MASTER_HEADER, *expected_rows]
        assert (
            len(list(tmp_path.glob(f"out/audit_logs/log=*_hs_check_log_{year}/*.csv")))
            == 1
        )


def test_yearly_master_steps_match_brute_force(spark, dirty_dir, released):
    union_df = steps.union_chapters(spark, dirty_dir)
    assert_same_rows(union_df, select_fields(released, union_df.columns))

    saved_df = steps.master_sink(spark, dirty_dir)
    expected_saved = [
        [value or None for value in row]
        for row in select_fields(released, saved_df.columns)
    ]
    assert_same_rows(saved_df, expected_saved)

    rows_by_year = defaultdict(list)
    for row in sorted(
        select_fields(released, ["edition_year", "chapter", "row_no", "hs_code"])
    ):
        rows_by_year[row[0]].append((*row, len(rows_by_year[row[0]]) + 1))
    numbered_rows = [row for year_rows in rows_by_year.values() for row in year_rows]
    assert_same_rows(steps.source_order(spark, dirty_dir), numbered_rows)


def test_detects_drift_between_built_and_stored_masters(spark, dirty_dir, released):
    built_chapters = {(row["edition_year"], row["chapter"]) for row in released}
    units_by_key = defaultdict(lambda: ([], []))
    for side, rows in enumerate([released, stored(dirty_dir, "hs_masters")]):
        for row in rows:
            code = row["hs_code"] or ""
            chapter_key = (row["edition_year"], row.get("chapter", code[:2]))
            if re.fullmatch("[0-9]{9}", code) and chapter_key in built_chapters:
                units_by_key[*chapter_key, code][side].append(row["unit2"] or None)
    expected = []
    for key, (built_units, stored_units) in units_by_key.items():
        findings = {
            "only_built": not stored_units,
            "only_stored": not built_units,
            "repeated": len(built_units + stored_units) > 2,
            "unit_differs": built_units != stored_units,
        }
        expected += [
            (*key, len(built_units), len(stored_units), name)
            for name in findings
            if findings[name]
        ][:1]
    assert_same_rows(masters.master_drift(spark, dirty_dir), expected)


def test_builds_single_edition_from_mirrored_pages_and_chapters_csv(spark, tmp_path):
    crawls = [
        (7, 2022, 1, 1, 4, timestamp_at(0)),
        (8, 2023, 1, 1, 1, timestamp_at(0)),
        (9, 2022, 0, 1, 1, timestamp_at(0)),
    ]
    data_dir = write_input_tables(tmp_path, crawls=crawls)
    mirror_dir = tmp_path / "tariff_pages/7/tariff.example/export/2022_01_01/data"
    mirror_dir.mkdir(parents=True)
    for chapter in ("04", "02", "01"):
        (mirror_dir / f"print_j_{chapter}.htm").write_bytes(
            make_single_product_page("馬", chapter)
        )
    chapters_csv = (
        "\ufeff類数,類名,部数,部名\n第1類,First,第1部,A\n第1類,Second,第1部,A\n"
    )
    (tmp_path / "chapters.csv").write_text(chapters_csv, encoding="utf-8")

    masters.hs_master(spark, data_dir, year=2022, last_chapter=3, output_dir=data_dir)

    assert read_csv_rows(tmp_path / "crawl_masters") == [
        MASTER_HEADER,
        ["第1部", "A", "第1類", "First", "010100000", "馬", "", "", "", "", "", "KG"],
        ["", "", "", "", "020100000", "馬", "", "", "", "", "", "KG"],
    ]
    assert select_fields(
        read_report(tmp_path, "missing_pages"), ["crawl_id", "chapter"]
    ) == [("7", "03")]
    assert select_fields(read_report(tmp_path, "rejected_crawls"), ["crawl_id"]) == [
        ("9",)
    ]


def test_builds_master_from_page_with_reordered_columns(spark, tmp_path):
    rows = [("馬", "01.01", "", "", ""), ("-繁殖用", "0101.21", "０００", "", "NO")]
    fetches = [samples.page(1, "01", samples.html(rows, preamble=1))]
    crawls = [(1, 2022, 1, 1, 1, timestamp_at(0))]
    data_dir = write_input_tables(
        tmp_path, crawls=crawls, tariff_pages=fetches, chapters=samples.CHAPTERS
    )
    master_df = masters.hs_master(spark, data_dir, recover=True)
    assert to_sorted_tuples(master_df, "hs_code", "level0", "level1") == [
        ("010121000", "馬", "－繁殖用")
    ]


def test_single_edition_does_not_require_crawls_table(spark, tmp_path):
    fetches = [
        samples.page(1, "01", make_single_product_page(str(year)), year)
        for year in (2022, 2023)
    ]
    data_dir = write_input_tables(
        tmp_path, tariff_pages=fetches, chapters=samples.CHAPTERS
    )
    master_df = masters.hs_master(spark, data_dir, year=2023, month=1)
    assert to_sorted_tuples(master_df, "edition_year", "level0") == [(2023, "2023")]


def test_identical_content_is_parsed_with_chapter_specific_rules(spark, tmp_path):
    content = samples.html(
        [("0101.00", "", "Top", "", ""), ("", "100", "－－Deep", "", "KG")]
    )
    crawls = [(crawl_id, 2022, 1, 1, 97, timestamp_at(0)) for crawl_id in (1, 2)]
    fetches = [
        samples.page(*page_key, content)
        for page_key in [(1, "01"), (2, "01"), (2, "80")]
    ]
    data_dir = write_input_tables(
        tmp_path, crawls=crawls, tariff_pages=fetches, chapters=samples.CHAPTERS
    )
    actual = to_sorted_tuples(
        masters.hs_master(spark, data_dir), "crawl_id", "chapter", "hs_code"
    )
    assert actual == [(1, "01", "010100100"), (2, "01", "010100100"), (2, "80", "100")]


@pytest.mark.parametrize("edition", [{"year": 2009}, {"month": 13}])
def test_rejects_invalid_edition(spark, tiny_dir, edition):
    with pytest.raises(ValueError):
        masters.hs_master(spark, tiny_dir, **edition)


def test_release_falls_back_to_older_crawls_and_preserves_other_years(spark, tmp_path):
    def run_release(name: str, year: int, contents: list[bytes]) -> None:
        crawls = [
            (crawl_id, year, 1, 1, 1, timestamp_at(crawl_id))
            for crawl_id in range(len(contents))
        ]
        fetches = [
            samples.page(n, "01", content, year) for n, content in enumerate(contents)
        ]
        tables = {
            "crawls": crawls,
            "tariff_pages": fetches,
            "chapters": samples.CHAPTERS,
        }
        masters.master_release(
            spark,
            write_input_tables(tmp_path / name, **tables),
            output_dir=str(tmp_path),
        )

    error_pages = [b"busy"] * 3 * INITIAL_CANDIDATES
    run_release(
        "first",
        2022,
        [
            make_single_product_page("oldest"),
            make_single_product_page("old"),
            *error_pages,
        ],
    )
    run_release("second", 2023, [make_single_product_page("other year")])
    published_df = Inputs(spark, str(tmp_path)).masters()
    assert to_sorted_tuples(published_df, "edition_year", "level0") == [
        (2022, "old"),
        (2023, "other year"),
    ]


def test_master_files_round_trip_arbitrary_text(spark, tmp_path):
    choices = random.Random(0).choices
    fragments = [
        *'",\\\n\r \t#0𠮷',
        "\r\n",
        "NA",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{BYTE ORDER MARK}",
    ]
    rows = [
        (2020 + n % 3, *("".join(choices(fragments, k=(n + k) % 5)) for k in range(12)))
        for n in range(600)
    ]
    data_dir = write_input_tables(tmp_path, hs_masters=[*rows, (2022,), (2022,)])
    assert_job_matches_sql(spark, masters.master_store, data_dir)


def test_audit_logs_are_ordered_bom_prefixed_and_retained_across_runs(spark, tmp_path):
    master_df = make_df(
        spark, "hs_masters", [{"edition_year": 2022, "hs_code": "1", "level2": "－a"}]
    )
    findings = run_audit(master_df, by=["edition_year"])
    for minute in (1, 2):
        write_audit_logs(
            findings, str(tmp_path), "check", run_time=timestamp_at(minute)
        )

    log_dirs = sorted(path.name for path in tmp_path.glob("log=*"))
    assert log_dirs == [
        f"log=2026-01-01_00-0{minute}-00_check_2022" for minute in (1, 2)
    ]
    header, *rows = read_csv_rows(tmp_path / log_dirs[0])
    assert header == ["\ufeff列", "チェック項目", "数"]
    assert "".join(n for _, _, n in rows) == "111101101111" + "01000" + "1" + "11000"
    assert rows[13] == ["level2", "-が2つではない", "1"]


def test_audit_logs_and_violations_are_partitioned_by_draft(spark, tmp_path):
    rows = [
        {"draft_id": n, "edition_year": 2022, "row_no": 1, "hs_code": f"{n}"}
        for n in (1, 2)
    ]
    data_dir = write_input_tables(tmp_path, master_drafts=rows)
    drafts.quality_report(
        spark, data_dir, log_dir=f"{data_dir}/logs", log_prefix="check"
    )
    assert len(list(tmp_path.glob("logs/log=*_check_2022/draft_id=[12]/*.csv"))) == 2

    drafts.master_violations(spark, data_dir, output_dir=data_dir)
    (second_draft_dir,) = tmp_path.glob("reports/violations/*/draft_id=2")
    assert read_csv_rows(second_draft_dir)[1:] == [["1", "hs_code", "bad_code", "2"]]


def test_audit_skips_checks_for_missing_column(spark):
    findings = run_audit(
        make_df(spark, "hs_masters", [(2022,)]).drop("hs_code"), by=["edition_year"]
    )
    assert len(to_sorted_tuples(findings)) == 21


def test_audit_counts_nulls_in_every_column(spark):
    master_df = make_df(
        spark, f"{string_columns_ddl(*MASTER_COLUMNS)}, remark string", [{}]
    )
    assert ("remark", "欠損値", 1) in to_sorted_tuples(
        run_audit(master_df), "column_name", "check_name", "n"
    )


def test_master_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    def make_draft(
        draft_id: int, minute: int, code: str | None, year: int = 2022
    ) -> dict:
        row = {
            "draft_id": draft_id,
            "edition_year": year,
            "saved_at": timestamp_at(minute),
            "row_no": 1,
        }
        return row | {"hs_code": code, "level0": f"draft {draft_id}", "level1": ""}

    stored_rows = samples.LOOKUPS["hs_masters"] * 2
    newer = [
        make_draft(1, 9, "010121000"),
        make_draft(2, 9, "010121000"),
        make_draft(3, 9, "01012100x"),
    ]
    older = [
        make_draft(4, 1, "010121000"),
        make_draft(5, 1, "020100000", 2030),
        make_draft(6, 1, None),
    ]
    output_dir = tmp_path / "out"

    def run_upsert(name: str, rows: list[dict]):
        data_dir = write_input_tables(
            tmp_path / name, hs_masters=stored_rows, master_drafts=rows
        )
        return drafts.master_upsert(spark, data_dir, output_dir=str(output_dir))

    run_upsert("newer", newer)
    run_upsert("older", older)
    files_before = list_data_files(output_dir / "master_store")
    assert_matches_sql(
        run_upsert("all", newer + older), str(tmp_path / "all"), MASTER_UPSERT
    )
    assert list_data_files(output_dir / "master_store") == files_before
    assert {
        row["draft_id"] for row in read_report(output_dir, "quarantined_draft_rows")
    } == {"3", "6"}
