"""Sample data and builders for tests. All pages, responses and names are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import count

from tariffmill.schemas import RESPONSE_HEADERS
from tests.support import timestamp_at

_ids = count(1)

CHAPTERS = [
    (1, "第1部", "Animals", "第1類", "Live"),
    (2, "第1部", "Animals", "第２類", "Meat"),
]
MONTH_CODES = [(f"{month:02d}", f"{month}3,{month}2") for month in range(1, 13)]

LOOKUPS = {
    "dataset_catalog": [("A", "HS", "2022"), ("B", "HS", " 2022"), ("A", "HS", "2021")],
    "month_codes": MONTH_CODES,
    "countries": [("Aland", "North")],
    "hs_masters": [
        {
            "edition_year": 2022,
            "hs_code": "010121000",
            "level0": "Horses",
            "unit2": "NO",
        },
        {
            "edition_year": 2021,
            "hs_code": "010121000",
            "level0": "Old horses",
            "unit2": "",
        },
    ],
}


def html(rows: Iterable[Sequence[str]], preamble: int = 5) -> bytes:
    """Build a CP932-encoded tariff page with the given body rows."""
    all_rows = [*[["title"]] * preamble, *rows]
    rendered_rows = ("".join(f"<td>{cell}</td>" for cell in row) for row in all_rows)
    return (
        f"<table>{''.join(f'<tr>{row}</tr>' for row in rendered_rows)}</table>".encode(
            "cp932"
        )
    )


def page(
    crawl_id: int, chapter: str, content: bytes | None, year: int = 2022, **overrides
) -> dict:
    """Build a crawl record for a chapter of the January edition of ``year`` (2022 or later)."""
    url = f"https://tariff.example/export/{year}_01_01/data/print_j_{chapter}.htm"
    fetch_metadata = {
        "page_id": next(_ids),
        "crawl_id": crawl_id,
        "url": url,
        "fetched_at": timestamp_at(0),
    }
    return fetch_metadata | {"content": content} | overrides


def make_observation(
    measure: str, value: str | None, month: int = 1, year: int = 2022, **overrides
) -> dict:
    """Build a valid trade statistics row, then apply ``overrides``."""
    measure_no = {"金額": 3, "数量2": 2}.get(measure, 1)
    return {
        "obs_id": next(_ids),
        "dataset_id": "A",
        "period_year": year,
        "period_month": month,
        "hs_code": "010121000",
        "cat02_code": f"{month}{measure_no}",
        "measure_label": f"{month}月_{measure}",
        "customs": "1_Port",
        "country": "103_Aland",
        "time_code": f"{year}000000",
        "year": f"{year}年",
        "unit": "千円" if measure == "金額" else "XX",
        "value": value,
        "landed_at": timestamp_at(0),
    } | overrides


def trade(amount: str, quantity: str = "1", **cell) -> list[dict]:
    """Build an amount observation and its matching secondary quantity observation."""
    return [
        make_observation("金額", amount, **cell),
        make_observation("数量2", quantity, **cell),
    ]


def body(
    rows: Iterable[dict],
    next_key: int | None = None,
    columns: Sequence[str] = tuple(RESPONSE_HEADERS),
    line_end: str = "\n",
) -> str:
    """Serialize observations as the CSV body of one statistics API response page."""
    cursor = [] if next_key is None else [["NEXT_KEY", str(next_key)]]
    lines = [
        ["RESULT"],
        *cursor,
        ["VALUE"],
        [RESPONSE_HEADERS[column] for column in columns],
    ]
    lines += [
        [(row[column] or "").replace('"', '""') for column in columns] for row in rows
    ]
    return "".join(
        ",".join(f'"{field}"' for field in line) + line_end for line in lines
    )


def response(text: str | None, position: int = 1, **overrides) -> dict:
    """Build a response record for dataset A's first January 2022 pull, then apply ``overrides``."""
    pull_key = {"dataset_id": "A", "period_year": 2022, "period_month": 1, "pull_no": 1}
    fetch_metadata = {
        "response_id": next(_ids),
        "start_position": position,
        "fetched_at": timestamp_at(0),
    }
    return pull_key | fetch_metadata | {"body": text} | overrides


def make_edge_case_observations(n_rows: int, seed: int, **overrides) -> list[dict]:
    """Generate random low-cardinality rows mixing nulls, ties, zeros, and duplicate rows and keys."""
    choice = random.Random(seed).choice
    rows = []
    while len(rows) < n_rows:
        row = make_observation(
            choice(["金額", "金額", "金額", "数量2", "数量2", "数量1", "金額_x"]),
            choice(
                [
                    "0",
                    "1",
                    "1",
                    "007",
                    "20",
                    "300",
                    "999999999999",
                    "5\n",
                    "-5",
                    "１２",
                    "",
                    None,
                ]
            ),
            month=choice([1, 2, 12]),
            year=choice([2019, 2021, 2022]),
            dataset_id=choice("AAB"),
            hs_code=choice(
                ["010121000"] * 3
                + ["010129000", "020100000", "𠮷１0121000", "0101", None]
            ),
            customs=choice(["1_Port", "1_Port", "2_Dock", "", None]),
            country=choice(
                ["103_Aland", "9_Aland_x", "104_Borea", "5_", "Aland", None]
            ),
            **overrides,
        )
        rows += [row] * choice([1, 1, 1, 2])
    return rows
