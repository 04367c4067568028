"""Tests for parsing tariff pages. The malformed markup is synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tariffmill.plans import pages
from tariffmill.plans.steps import pages as steps
from tariffmill.schemas import OUTLINE_CELLS
from tariffmill.sources import markup
from tests import brute_force, samples
from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    timestamp_at,
    write_input_tables,
    select_fields,
    stored,
    to_sorted_tuples,
)

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        " ",
        "\u3000",
        "&nbsp;",
        "&lt;td&gt;",
        "&#65293;",
        "1 < 2",
        "<br>",
        "<!-- <tr><td>x -->",
    ]
)


def _element_strategy(
    start_tag: str, end_tag: str, children: st.SearchStrategy
) -> st.SearchStrategy:
    return st.lists(children, max_size=3).map(
        lambda inner: f"<{start_tag}>{''.join(inner)}</{end_tag}>"
    )


def _table_strategy(content: st.SearchStrategy) -> st.SearchStrategy:
    cells = st.one_of(
        _element_strategy("td", "td", content),
        _element_strategy("TD title='<td>' nowrap", "TD ", content),
        _element_strategy("th", "th", content),
    )
    return _element_strategy(
        'table summary="a>b"', "table", _element_strategy("tr", "TR", cells)
    )


@given(
    _table_strategy(
        st.recursive(
            TEXT_FRAGMENTS,
            lambda inner: _table_strategy(inner) | _element_strategy("b", "b", inner),
        )
    )
)
def test_parse_table_rows_matches_dom_parser(page):
    assert markup.parse_table_rows(page) == brute_force.html_rows(page.encode("cp932"))


@pytest.mark.parametrize(
    ("page", "rows"),
    [
        ("<tr><td>a</td><td>cut", [["a", "cut"]]),
        ("<tr><td>a<span cla", [["a"]]),
        ("<tr><td>a<td>b<tr><td>c", [["a", "b"], ["c"]]),
        ("<td>lost</td></table></tr><tr></tr>", [[]]),
        ("<script>'<tr>'</script><track><tr><td>&am<b></b>p;</td></tr>", [["&amp;"]]),
    ],
)
def test_parse_table_rows_handles_malformed_markup(page, rows):
    assert markup.parse_table_rows(page) == rows


def test_decode_preserves_indent_marker_and_replaces_invalid_bytes():
    assert markup.decode(b"\x81\x7c\x81 a") == "－\ufffd a"


def test_page_decode_matches_local_decoding(spark, dirty_dir):
    expected = [
        (
            page["page_id"],
            None if page["content"] is None else markup.decode(page["content"]),
        )
        for page in stored(dirty_dir, "tariff_pages")
    ]
    assert_same_rows(steps.page_decode(spark, dirty_dir), expected)


def test_table_rows_match_brute_force(spark, dirty_dir):
    expected = [
        (page["page_id"], row_no, cells)
        for page in stored(dirty_dir, "tariff_pages")
        for row_no, cells in enumerate(brute_force.html_rows(page["content"]))
    ]
    assert_same_rows(pages.html_table_rows(spark, dirty_dir), expected)
    assert_same_rows(
        steps.skip_preamble(spark, dirty_dir), [row for row in expected if row[1] > 4]
    )


def test_outlines_match_brute_force(spark, dirty_dir):
    labelled_pages = brute_force.load_labelled_pages(dirty_dir)
    rows = [
        page | row
        for page in labelled_pages
        for row in brute_force.parse_body_rows(page)
    ]
    cells_df = steps.outline_columns(spark, dirty_dir)
    assert_same_rows(
        cells_df, select_fields(rows, ["page_id", "row_no", *OUTLINE_CELLS])
    )
    outline_df = pages.page_outline(spark, dirty_dir)
    non_caption_rows = [row for row in rows if not brute_force.is_caption(row)]
    assert_same_rows(outline_df, select_fields(non_caption_rows, outline_df.columns))


def test_layout_check_matches_brute_force(spark, dirty_dir):
    valid_code_pattern = re.compile(r"(\d\d\.\d\d|\d{4}\.\d\d|)/(\d{3}|)", re.ASCII)
    expected = []
    for page in stored(dirty_dir, "tariff_pages"):
        rows = brute_force.html_rows(page["content"])
        body = [cells for cells in rows[5:] if len(cells) >= 3]
        fault_counts = (
            sum(len(cells) < 5 for cells in body),
            sum("\ufffd" in "".join(cells) for cells in body),
            sum(
                not valid_code_pattern.fullmatch("/".join(cells[:2])) for cells in body
            ),
        )
        is_healthy = bool(body) and not any(fault_counts)
        expected.append(
            (page["page_id"], len(rows), len(body), *fault_counts, is_healthy)
        )
    assert_same_rows(pages.page_layout_check(spark, dirty_dir), expected)


def test_recovery_restores_outline_from_malformed_pages(spark, tmp_path):
    valid_rows = [
        ("01.01", "", "馬", "", ""),
        ("", "", "－生きているもの", "", ""),
        ("0101.21", "000", "－－繁殖用", "", "NO"),
        ("0101.29", "100", "－－その他", "NO", "KG"),
    ]
    footnote = "<table><tr><td>*</td></tr></table>".encode()
    page_variants = {
        1: samples.html(valid_rows),
        2: samples.html(valid_rows, preamble=2),
        3: samples.html([("上位", "下位", "Ⅰ", "Ⅱ"), *valid_rows]),
        4: samples.html(
            [
                ("", name, major, minor, *units)
                for major, minor, name, *units in valid_rows
            ]
        ),
        5: samples.html(valid_rows).replace(b"000", "０００".encode("cp932")),
        6: samples.html(valid_rows).replace("－".encode("cp932"), b"-"),
        7: samples.html(valid_rows).replace(b"KG", b"KG\x81 "),
        8: samples.html(valid_rows).replace(b"NO", b"NO" + footnote),
        9: samples.html(valid_rows, preamble=0)
        .replace(b"</td>", b"")
        .replace(b"</tr>", b""),
        10: samples.html(
            [
                (u1, major, u2, name, minor, u2 and "ET")
                for major, minor, name, u1, u2 in valid_rows
            ]
        ),
        11: samples.html(
            [("Ⅱ", "Ⅰ", "名称", "下位", "上位"), *(row[::-1] for row in valid_rows)]
        ),
        12: samples.html(valid_rows, preamble=1).decode("cp932").encode("utf-8-sig"),
    }
    fetches = [
        samples.page(1, "01", page, page_id=page_id)
        for page_id, page in page_variants.items()
    ]
    fetches.append(
        samples.page(1, "01", samples.html([("", "", "no codes")]), page_id=20)
    )
    recovered_df = pages.mended_outlines(
        spark, write_input_tables(tmp_path, tariff_pages=fetches)
    )

    rows = to_sorted_tuples(recovered_df, "page_id", *OUTLINE_CELLS, "faults")
    expected = [(page_id, *row) for page_id in range(2, 13) for row in valid_rows]
    expected.append((20, "", "", "no codes", None, None))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert {(row[0], fault) for row in rows for fault in row[-1]} == {
        (2, "short_preamble"),
        (4, "moved_columns"),
        (5, "full_width_digits"),
        (6, "foreign_dashes"),
        (7, "undecodable_bytes"),
        (9, "short_preamble"),
        (10, "moved_columns"),
        (11, "moved_columns"),
        (12, "short_preamble"),
        (20, "missing_cells"),
    }


@pytest.mark.parametrize("n_extra", [0, 7, 40])
def test_recovery_preserves_raw_values_regardless_of_extra_columns(
    spark, tmp_path, n_extra
):
    raw_rows = [
        ("01.01", "", "馬", "", ""),
        ("0101.21", "０００", "-繁殖用", "", "NO"),
        *[("0101.29", "100", "－－その他", "NO", "KG")] * 2,
    ]
    captioned_rows = [("", "", "第1節 馬", "", ""), *raw_rows]
    drifted_rows = [
        (*["*"] * n_extra, name, *codes, u1, u2)
        for *codes, name, u1, u2 in captioned_rows
    ]
    content = samples.html(drifted_rows, preamble=3)
    data_dir = write_input_tables(
        tmp_path,
        tariff_pages=[
            samples.page(1, "01", samples.html(raw_rows)),
            samples.page(1, "01", None),
        ],
        drifted_pages=[
            samples.page(1, "01", page)
            for page in (content, content.decode("cp932").encode())
        ],
    )
    sources = ("tariff_pages", "drifted_pages", "drifted_pages")
    assert_same_rows(
        pages.drifted_page_recovery(spark, data_dir).drop("page_id", "row_no"),
        [(source, *row) for source in sources for row in raw_rows],
    )


def test_recovery_has_high_recall_and_precision_on_crawled_pages(spark, dirty_dir):
    columns = ("page_id", "row_no", *OUTLINE_CELLS)
    recovered_df = pages.drifted_page_recovery(spark, dirty_dir).where(
        "source = 'tariff_pages'"
    )
    recovered_rows = set(to_sorted_tuples(recovered_df, *columns))
    baseline_df = pages.page_outline(spark, dirty_dir)
    expected_rows = set(
        to_sorted_tuples(
            baseline_df.where("major rlike '^[0-9.]{5,7}$' or name like '－%'"),
            *columns,
        )
    )
    assert len(expected_rows - recovered_rows) < 0.001 * len(expected_rows)
    assert len(
        recovered_rows - set(to_sorted_tuples(baseline_df, *columns))
    ) < 0.001 * len(recovered_rows)


def test_recovery_retains_all_rows_found_by_standard_parser(spark, tmp_path):
    remark_rows = [
        ("01.01", "", "馬", "", "", ""),
        ("0101.21", "000", "－繁殖用", "", "NO", "ET"),
        ("0101.29", "000", "－競走用", "NO", "KG", "ET"),
        ("0101.90", "000", "－その他", "", "NO", ""),
    ]
    malformed_code_rows = [
        ("02.01", "", "肉", "", ""),
        ("0201.1O", "000", "－枝肉", "", "KG"),
    ]
    heading_only_rows = [("03.01", "", "魚", "", "")]
    contents = enumerate([remark_rows, malformed_code_rows, heading_only_rows])
    fetches = [
        samples.page(1, "01", samples.html(rows), page_id=n) for n, rows in contents
    ]
    data_dir = write_input_tables(
        tmp_path, tariff_pages=fetches, chapters=samples.CHAPTERS
    )
    recovered_df = pages.mended_outlines(spark, data_dir, include_sound_pages=True)
    columns = ("page_id", "row_no", *OUTLINE_CELLS)
    assert to_sorted_tuples(recovered_df, *columns) == to_sorted_tuples(
        pages.page_outline(spark, data_dir), *columns
    )
    faulty_df = recovered_df.where("size(faults) > 0")
    assert to_sorted_tuples(faulty_df, "major", "faults") == [
        ("0201.1O", ["malformed_code"])
    ]


def test_nearly_all_rows_recovered_from_drifted_pages_are_well_formed(spark, large_dir):
    recovered_df = pages.mended_outlines(spark, large_dir, include_sound_pages=True)
    drifted_pdf = recovered_df.where("source = 'drifted_pages'").toArrow().to_pandas()
    products_pdf = drifted_pdf[drifted_pdf.minor != ""]
    assert drifted_pdf.page_id.nunique() > 0.9 * len(stored(large_dir, "drifted_pages"))
    assert drifted_pdf.major.str.fullmatch(r"|\d\d(\d\d)?\.\d\d").mean() > 0.98
    assert products_pdf.unit2.str.fullmatch("[A-Z0-9]{1,3}", na=False).mean() > 0.98
    assert (products_pdf.unit2 == "ET").sum() == 0


def test_recovery_matches_standard_parser_on_healthy_pages(spark, dirty_dir):
    columns = ("page_id", "row_no", *OUTLINE_CELLS)
    faulty_df, all_pages_df = (
        pages.mended_outlines(
            spark, dirty_dir, include_sound_pages=include_healthy
        ).where("source = 'tariff_pages'")
        for include_healthy in (False, True)
    )
    faulty_page_ids = {row[0] for row in to_sorted_tuples(faulty_df, "page_id")}
    healthy_rows = [
        row
        for row in to_sorted_tuples(all_pages_df, *columns)
        if row[0] not in faulty_page_ids
    ]
    baseline_rows = to_sorted_tuples(pages.page_outline(spark, dirty_dir), *columns)
    assert faulty_page_ids and healthy_rows
    assert healthy_rows == [
        row for row in baseline_rows if row[0] not in faulty_page_ids
    ]


def test_page_changes_matches_sql_for_frequently_fetched_page(
    spark, tmp_path, either_grouping
):
    contents = [b"a", b"a", None, b"a", b"a", b"a", b"", b"b", b"b", b"a", b"a", None]
    fetches = [
        samples.page(1, "01", content, fetched_at=timestamp_at(index // 2))
        for index, content in enumerate(contents)
    ]
    data_dir = write_input_tables(
        tmp_path, tariff_pages=[*fetches, samples.page(1, "02", b"a")]
    )
    assert_job_matches_sql(spark, pages.page_changes, data_dir)


def test_handles_crawls_with_edge_case_ranges_and_retries(spark, tmp_path):
    crawls = [
        (1, 2022, 1, 76, 78, timestamp_at(0)),
        (2, 2022, 1, 3, 1, timestamp_at(0)),
        (3, 2009, 1, 1, 2, timestamp_at(0)),
        (4, 2022, 13, 1, 2, timestamp_at(0)),
        (5, 2022, 1, 97, 2**31 - 1, timestamp_at(0)),
    ]
    fetches = [
        samples.page(1, "76", b"", page_id=1, fetched_at=timestamp_at(1)),
        samples.page(1, "76", b"older", page_id=2),
        samples.page(1, "76", None, page_id=3, fetched_at=timestamp_at(2)),
        samples.page(1, "77", None, page_id=4),
        samples.page(3, "01", b"", page_id=5),
        samples.page(9, "78", b"", page_id=6),
    ]
    data_dir = write_input_tables(tmp_path, crawls=crawls, tariff_pages=fetches)
    selected_pages = to_sorted_tuples(
        pages.edition_pages(spark, data_dir), "crawl_id", "chapter", "page_id"
    )
    assert selected_pages == [(1, "76", 1), (1, "78", None), (5, "97", None)]
    assert_job_matches_sql(spark, pages.crawl_coverage, data_dir)
