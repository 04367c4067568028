"""Tests for outline repair and hierarchy inheritance on hand-verified and random outlines."""

import random
from itertools import groupby

import pytest

from tariffmill.operators.master import build_page_masters
from tariffmill.plans import outlines
from tariffmill.plans.steps import inheritance as steps
from tariffmill.schemas import LEVELS
from tests import brute_force, samples
from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    make_df,
    write_input_tables,
    select_fields,
)

# Each line is major, minor, name and unit; "-" stands for the indent marker.
SCHEDULE = {
    "01": """
        ,,第1節 Caption,
        01.01,,Horses,
        ,,-Live,
        0101.21,000,--Breeding,NO
        0101.29,,--Other,
        ,,---Racing,
        ,,----Young,
        ,111,-----Colts,NO
        ,119,---Ponies,NO
        0101.30,000,,NO
        ,,-Mules,
        01.02,,Cattle,
        0102.10,,-Pure,
        ,,--Male,
        ,110,---Calves,NO
        ,,--Female,
        ,210,---Calves,NO
        0102.19,,-Mixed,
        ,,Note,
        ,500,--Orphan,KG
    """,
    "72": """
        72.14,,Bars,
        ,,-Other,
        7214.99,,--Plain,
        ,,---Carbon,
        ,,----Rods,
        ,110,-----Thin,KG
        ,115,------Too deep,KG
        ,120,-----Thick,KG
        72.16,,Angles,
        7216.10,,-Small,
        ,100,--U,KG
        7216.19,,-Large,
    """,
    "80": """
        80.01,,,
        8001.00,,Tin,
        ,100,-Ingots,KG
        ,200,--Dust,KG
    """,
}

EXPECTED_PATHS = {
    "010121000": "Horses/Live/Breeding///",
    "010129111": "Horses/Live/Other/Racing/Young/Colts",
    "010129119": "Horses/Live/Other/Ponies/Young/",
    "010130000": "Horses/Mules////",
    "010210110": "Cattle//Male/Calves//",
    "010210210": "Cattle//Female/Calves//",
    "500": "//Orphan///",
    "721499110": "Bars/Other/Plain/Carbon/Rods/Thin",
    "721499120": "Bars/Other/Plain/Carbon/Rods/Thick",
    "721610100": "Angles/Small/U///",
    "800100100": "Tin/Ingots////",
    "200": "//Dust///",
}


def generate_random_outlines(seed: int) -> list[dict]:
    """Generate short outlines from few codes so that blanks and ambiguous prefixes are common."""
    choice = random.Random(seed).choice
    return [
        {
            "outline_id": outline_id,
            "edition_year": 2022,
            "chapter": ("01", "72", "72", "80")[outline_id % 4],
            "row_no": 3 * index - 10,
            "major": choice(
                ["", "", "", "72.14", "7214.99", "7214.91", "7215.00", "72", "7２14.99"]
            ),
            "minor": choice(["", "", "", "000", "100", "110", "111", "120", "1"]),
            "name": "－" * choice([0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 9])
            + choice(["", "第", "a", f"b{index}", f"c{index}"]),
            "unit2": choice(["", "", "", "KG", "KG", None]),
        }
        for outline_id in range(240)
        for index in range(choice([1, 2, 5, 20, 40]))
    ]


@pytest.fixture(scope="module")
def random_dir(spark, tmp_path_factory) -> str:
    rows = generate_random_outlines(seed=1)
    random.Random(2).shuffle(rows)
    return write_input_tables(tmp_path_factory.mktemp("outlines"), outline_rows=rows)


def test_hierarchy_inherit_matches_hand_computed_paths(spark, tmp_path):
    rows = []
    for chapter, lines in SCHEDULE.items():
        for row_no, line in enumerate(lines.strip().splitlines()):
            major, minor, name, unit = line.strip().replace("-", "－").split(",")
            rows.append(
                (int(chapter), 2022, chapter, row_no, major, minor, name, "", unit)
            )
    master_df = outlines.hierarchy_inherit(
        spark, write_input_tables(tmp_path, outline_rows=rows)
    )
    expected = [
        (
            code,
            *(
                "－" * depth + label if label else None
                for depth, label in enumerate(path.split("/"))
            ),
        )
        for code, path in EXPECTED_PATHS.items()
    ]
    assert_same_rows(master_df.select("hs_code", *LEVELS), expected)


def test_random_outlines_match_brute_force(spark, random_dir, either_grouping):
    expected_repaired, expected_products = [], []
    for _, rows in groupby(
        generate_random_outlines(seed=1), lambda row: row["outline_id"]
    ):
        outline = list(rows)
        expected_repaired += brute_force.repaired(outline, outline[0]["chapter"])
        expected_products += brute_force.build_products(outline, outline[0]["chapter"])
    columns = ["outline_id", "row_no", "major", "minor", "name"]
    repaired_df = outlines.outline_repair(spark, random_dir).select(columns)
    assert_same_rows(repaired_df, select_fields(expected_repaired, columns))
    inherited_df = outlines.hierarchy_inherit(spark, random_dir)
    assert_same_rows(
        inherited_df, select_fields(expected_products, inherited_df.columns)
    )


def test_build_page_masters_matches_brute_force_on_random_pages(spark):
    fetches = []
    for _, group in groupby(
        [*generate_random_outlines(1), *generate_random_outlines(3)],
        lambda r: r["outline_id"],
    ):
        outline = list(group)
        rows = [
            (
                row["major"],
                row["minor"],
                row["name"],
                *(() if unit is None else ("", unit)),
            )
            for row, unit in ((row, row["unit2"]) for row in outline)
        ]
        chapter = outline[0]["chapter"]
        fetches.append(
            samples.page(1, chapter, samples.html(rows)) | {"chapter": chapter}
        )
    master_df = build_page_masters(
        make_df(spark, "tariff_pages", fetches), make_df(spark, "chapters", [])
    )
    columns = ["page_id", "row_no", "hs_code", *LEVELS, "unit2"]
    expected = [
        row for fetch in fetches for row in brute_force.build_page_master(fetch)
    ]
    assert_same_rows(master_df.select(columns), select_fields(expected, columns))


def test_build_page_masters_handles_60k_row_page(spark):
    rows = []
    for heading in range(1000, 4000):
        rows += [(f"{heading // 100}.{heading % 100:02d}", "", f"h{heading}", "", "")]
        rows += [(f"{heading}.10", "", "－group", "", "")]
        rows += [("", f"{minor:03d}", "－－item", "", "KG") for minor in range(18)]
    pages_df = make_df(
        spark, "tariff_pages", [samples.page(1, "01", samples.html(rows))]
    )
    master_df = build_page_masters(pages_df, make_df(spark, "chapters", []))
    assert (
        master_df.filter(
            "level0 = 'h' || left(hs_code, 4) and level1 = '－group'"
        ).count()
        == 54_000
    )


@pytest.mark.parametrize(
    "job",
    [
        outlines.ambiguous_header_keys,
        outlines.outline_tree,
        outlines.inheritance_disagreements,
    ],
)
def test_random_outlines_match_sql(spark, random_dir, either_grouping, job):
    assert_job_matches_sql(spark, job, random_dir)


def test_range_forward_fill_emits_all_prefixes_when_range_has_no_header(
    spark, tmp_path
):
    rows = [
        (n, 2022, chapter, 1, "", "", "Heading", "", "")
        for n, chapter in enumerate(["72", "73"])
    ]
    filled_df = steps.range_forward_fill(
        spark, write_input_tables(tmp_path, outline_rows=rows)
    )
    assert_same_rows(
        filled_df, [(0, prefix, None, None) for prefix in range(72149000, 72150001)]
    )
