"""Test each single-rule job on a small synthetic dataset against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tariffmill.jobs import Job
from tariffmill.plans.steps import inheritance, masters, repairs, trade
from tests.samples import CHAPTERS, LOOKUPS, body, make_observation, response
from tests.support import timestamp_at, write_input_tables, to_sorted_tuples

# Each line is row_no, major, minor, name and unit; "-" stands for the indent marker.
SCHEDULE = {
    "01": """
        0,,,第1節,
        1,01.01,,Horses,
        2,,,-Live,
        3,0101.21,,--Male,
        4,,,---Racing,
        5,,,----Young,
        6,,111,-----Colts,NO
        7,,,--Female,
        8,,200,---Mares,NO
        9,0101.30,000,,NO
        10,,,-Mules,
    """,
    "72": """
        20,7214.99,,----Rods,
        21,,110,-----Thin,KG
        22,,115,------Deeper,KG
        23,,120,-----Thick,KG
    """,
    "80": """
        30,8001.00,,Tin,
        31,,100,-Ingots,KG
    """,
}
DRAFT_ROWS = [
    {"hs_code": "010121000", "level0": "Horses", "level1": "Live"},
    {"hs_code": "０１０１２１０００", "level0": "Horses", "level2": "－－Male"},
    {"hs_code": "0101", "level0": "Horses"},
]
OBSERVATIONS = [
    make_observation("金額", "50", obs_id=1),
    make_observation("数量2", "7", obs_id=2),
    make_observation("数量1", "3", obs_id=3, country="Aland"),
    make_observation(
        "金額", "9", obs_id=4, hs_code="0101", dataset_id="unlisted", country="1_Far_x"
    ),
]


class Case(NamedTuple):
    """A job, the columns to check, and expected rows in :data:`SCHEDULE` format (``?`` is null)."""

    job: Job
    columns: str
    rows: str
    where: str = "true"


def level(job: Job, expected_rows: str) -> Case:
    return Case(job, "row_no label is_inherited", expected_rows, "label is not null")


def make_quality_check_case(
    job: Job, expected_rows: str, condition: str = "true"
) -> Case:
    return Case(
        job, "column_name check_name n", expected_rows, f"n > 0 and {condition}"
    )


CASES = [
    Case(repairs.chapter_profile, "chapter profile", "01,standard 72,deep 80,flat"),
    Case(repairs.first_chapter_match, "chapter chapter_name", "01,Live 72,? 80,?"),
    Case(
        repairs.attach_chapter,
        "row_no section_name",
        "0,Animals 20,?",
        "row_no in (0, 20)",
    ),
    Case(repairs.drop_captions, "row_no", "1 2 3 4 5 6 7 8 9 10 20 21 22 23 30 31"),
    Case(repairs.depth_cap, "row_no", "0 1 2 3 4 5 6 7 8 9 10 20 21 23 30 31"),
    Case(repairs.name_from_next, "row_no name", "9,-Mules"),
    Case(repairs.major_lookahead, "row_no major", "2,0101.21"),
    Case(
        repairs.major_forward_fill,
        "row_no major",
        "4,0101.21 5,0101.21 6,0101.21 7,0101.21 8,0101.21 10,0101.30 21,7214.99 23,7214.99",
    ),
    Case(repairs.major_fill_flat, "row_no major", "31,8001.00"),
    Case(repairs.minor_backfill, "row_no minor", "3,111 4,111 5,111 7,200 20,110"),
    Case(
        repairs.assemble_code,
        "row_no code",
        "1,0101 2,010121 3,010121111",
        "row_no < 4",
    ),
    Case(repairs.leaf_header_split, "row_no", "6 8 9 21 23 31", "is_leaf"),
    Case(
        repairs.level_spread, "level0 level1", "Horses,? ?,-Mules", "row_no in (1, 9)"
    ),
    Case(
        inheritance.code_prefix, "key0 key2 key4", "0101,010121,01012111", "row_no = 6"
    ),
    Case(
        inheritance.header_lookups,
        "row_no lookup_key",
        "1,0101 2,01012 3,010121 4,0101211 5,01012111 7,010121 10,01013 20,72149911",
    ),
    Case(
        inheritance.duplicate_keys, "name lookup_key", "--Male,010121 --Female,010121"
    ),
    Case(inheritance.unique_keys_only, "row_no", "1 2 4 5 10 20"),
    Case(
        inheritance.refine_ambiguous_keys,
        "name retry_key",
        "--Male,0101211 --Female,0101212",
    ),
    level(
        inheritance.inherit_level0,
        "6,Horses,True 8,Horses,True 9,Horses,True 31,Tin,True",
    ),
    level(inheritance.inherit_level0_flat, "31,Tin,True"),
    level(
        inheritance.inherit_level1,
        "6,-Live,True 8,-Live,True 9,-Mules,False 31,-Ingots,False",
    ),
    level(inheritance.inherit_level2, "6,--Male,True 8,--Female,True"),
    level(inheritance.inherit_level3, "6,---Racing,True 8,---Mares,False"),
    level(
        inheritance.inherit_level4, "6,----Young,True 21,----Rods,True 23,----Rods,True"
    ),
    level(inheritance.asof_level4, "21,----Rods,True 23,----Rods,True"),
    Case(
        masters.master_columns,
        "chapter_no hs_code level2 level5 unit2",
        "第1類,010121111,--Male,-----Colts,NO ?,800100100,?,?,KG",
        "row_no in (6, 31)",
    ),
    Case(masters.is_valid_code, "row_no is_valid", "0,True 1,True 2,False"),
    make_quality_check_case(
        masters.null_counts, "level1,欠損値,2", "column_name in ('level0', 'level1')"
    ),
    Case(masters.depth_violations, "column_name n", "level1,1", "n > 0"),
    make_quality_check_case(
        masters.code_format_violations, "hs_code,桁数が9桁ではない,1"
    ),
    make_quality_check_case(masters.hierarchy_gaps, "level1,データ間抜け,1"),
    Case(
        masters.stack_checks, "check_no n", "13,1 18,1 20,1", "n > 0 and check_no > 12"
    ),
    make_quality_check_case(
        masters.quality_log_sink,
        "hs_code,桁数が9桁ではない,1",
        "column_name = 'hs_code'",
    ),
    Case(
        masters.run_stamp,
        "draft_id",
        "1",
        "log = '2026-01-01_01-30-00_hs_check_log_2022'",
    ),
    Case(trade.catalog_filter, "dataset_id period_year", "A,2021 A,2022 B,2022"),
    Case(
        trade.period_grid,
        "period_month",
        "1 2 3 4 5 6 7 8 9 10 11 12",
        "dataset_id = 'B'",
    ),
    Case(
        trade.period_codes, "time_code cat02_code", "2022000000,12 2022000000,13 " * 2
    ),
    Case(trade.response_cursor, "start_position next_position", "1,5 5,1"),
    Case(trade.skip_empty_results, "start_position", "1"),
    Case(trade.period_filter, "obs_id", "1 2"),
    Case(trade.code_length_filter, "obs_id", "1 2 3"),
    Case(trade.country_name, "obs_id name", "1,Aland 2,Aland 3,? 4,Far"),
    Case(
        trade.measure_label_parts,
        "month measure",
        "1月,金額 1月,数量2 1月,数量1 1月,金額",
    ),
    Case(
        trade.measure_split, "amount amount_unit quantity", "50,千円,? ?,?,7 9,千円,?"
    ),
    Case(
        trade.pair_measures, "hs_code country amount quantity", "010121000,Aland,50,7"
    ),
    Case(trade.enrich_hierarchy, "level0 quantity_unit", "Horses,NO " * 3 + "?,?"),
    Case(trade.enrich_region, "obs_id region", "1,North 2,North 3,? 4,?"),
    Case(
        trade.trade_sink,
        "region level0 amount quantity quantity_unit",
        "North,Horses,50,7,NO",
    ),
]


def parse_rows(lines: str) -> list[list[str]]:
    return [line.replace("-", "－").split(",") for line in lines.split()]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently, since a single small job leaves cores idle."""
    draft = {"draft_id": 1, "edition_year": 2022, "saved_at": timestamp_at(90)}
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("steps"),
        outline_rows=[
            (int(chapter), 2022, chapter, int(row_no), *cells, "", unit)
            for chapter, lines in SCHEDULE.items()
            for row_no, *cells, unit in parse_rows(lines)
        ],
        chapters=[*CHAPTERS, (3, "第1部", "Animals", "第１類", "Listed again")],
        master_drafts=[draft | row | {"row_no": n} for n, row in enumerate(DRAFT_ROWS)],
        observations=OBSERVATIONS,
        stat_responses=[
            response(body(OBSERVATIONS, next_key=5)),
            response(body([]), 5),
        ],
        **LOOKUPS,
    )

    def run(case: Case) -> list[tuple]:
        return to_sorted_tuples(
            case.job(spark, data_dir).filter(case.where), *case.columns.split()
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run, case) for case in CASES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_step_returns_expected_rows(results, case):
    rows = results[case].result()
    actual = [["?" if value is None else str(value) for value in row] for row in rows]
    assert sorted(actual) == sorted(parse_rows(case.rows))
