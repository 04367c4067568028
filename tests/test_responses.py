"""Tests for response parsing and cursor pagination. The malformed bodies are synthetic."""

import json
import random
from collections import defaultdict

from tariffmill.plans import responses
from tariffmill.plans.steps import trade as steps
from tariffmill.schemas import RESPONSE_HEADERS
from tests import samples
from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    timestamp_at,
    write_input_tables,
    select_fields,
    read_report,
    to_sorted_tuples,
)


def test_fields_round_trip_for_any_column_order_and_line_ending(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['"', ",", '","', "\\", " ", "\r", "NA", "𠮷", "VALUE"]
    stat_responses, expected = [], []
    for response_id in range(40):
        columns = rng.sample(list(RESPONSE_HEADERS), k=rng.choice([8, 9]))
        rows = [
            {
                column: "".join(rng.choices(tokens, k=rng.randrange(4)))
                for column in columns
            }
            for _ in range(10)
        ]
        text = samples.body(
            rows, columns=columns, line_end=rng.choice(["\n", "\r\n", "\n\r\n"])
        )
        stat_responses.append(samples.response(text, response_id=response_id))
        expected += [
            (
                response_id,
                line_no,
                *(row.get(column) or None for column in RESPONSE_HEADERS),
            )
            for line_no, row in enumerate(rows, start=1)
        ]
    parsed_df = responses.response_rows(
        spark, write_input_tables(tmp_path, stat_responses=stat_responses)
    )
    assert_same_rows(
        parsed_df.select("response_id", "line_no", *RESPONSE_HEADERS), expected
    )


def test_handles_ragged_rows_unquoted_fields_and_unbalanced_quotes(spark, tmp_path):
    text = '"TOTAL_NUMBER","3"\n"VALUE"\n\nunit,"value",value,"a""b"\n,1,2,3,4\n"cut,5\nKG\n"",7\r'
    bodies = enumerate([text, None, "VALUE\na\nb"], start=1)
    stat_responses = [samples.response(body, position) for position, body in bodies]
    data_dir = write_input_tables(tmp_path, stat_responses=stat_responses)
    parsed_df = responses.response_rows(spark, data_dir, output_dir=data_dir)
    rows = to_sorted_tuples(parsed_df, "line_no", "unit", "value", "hs_code")
    assert rows == [(1, None, "1", None), (3, "KG", None, None), (4, None, "7\r", None)]
    assert select_fields(
        read_report(tmp_path, "quarantined_lines"), ["line_no", "line"]
    ) == [("2", '"cut,5')]
    assert_job_matches_sql(spark, responses.response_header_drift, data_dir)
    reconciled_df = responses.pull_reconciliation(spark, data_dir)
    assert to_sorted_tuples(reconciled_df, "n_rows", "balanced") == [(3, True)]


def follow_pagination(pages: list[dict]) -> tuple[list[int], str]:
    """Follow one pull's cursors page by page and return the visited response IDs and its status."""
    sorted_pages = sorted(
        pages, key=lambda page: (page["fetched_at"], page["response_id"])
    )
    unvisited = {page["start_position"]: page for page in sorted_pages}
    visited, position = [], 1
    while page := unvisited.pop(position, None):
        visited.append(page["response_id"])
        if not page["has_data"]:
            return visited, "empty" if position == 1 else "broken"
        position = page["next"]
        if position <= 1:
            return visited, "complete"
    return visited, "broken"


def test_random_response_chains_match_sequential_pagination(
    spark, tmp_path, either_grouping
):
    rng = random.Random(0)
    pulls = defaultdict(list)
    for i in range(240):
        key = {"dataset_id": str(i // 3), "pull_no": i % 3 + 1}
        positions = [1, *rng.sample(range(2, 40), k=rng.choice([0, 1, 2, 4, 10]))]
        for position, next_position in zip(
            positions, [*positions[1:], rng.choice([0, 1])]
        ):
            for _ in range(rng.choices([0, 1, 2], [1, 20, 4])[0]):
                cursor = rng.choice(positions) if rng.random() < 0.08 else next_position
                rows = samples.trade("1") if rng.random() < 0.95 else []
                metadata = key | {"fetched_at": timestamp_at(rng.randrange(2))}
                page = samples.response(
                    samples.body(rows, cursor), position, **metadata
                )
                pulls[tuple(key.values())].append(
                    page | {"next": cursor, "has_data": bool(rows)}
                )

    chains = {key: follow_pagination(pull) for key, pull in pulls.items()}
    current_pulls = dict(
        key for key, (_, status) in chains.items() if status == "complete"
    )
    expected = []
    for (dataset, pull_no), (visited, status) in chains.items():
        page_nos = {response_id: i for i, response_id in enumerate(visited, start=1)}
        for page in pulls[dataset, pull_no]:
            page_no = page_nos.get(page["response_id"])
            is_current = page_no is not None and current_pulls.get(dataset) == pull_no
            expected.append(
                (page["response_id"], page["next"], page_no, status, is_current)
            )

    data_dir = write_input_tables(
        tmp_path, stat_responses=[page for pull in pulls.values() for page in pull]
    )
    assert_same_rows(
        responses.response_chain(spark, data_dir, output_dir=data_dir), expected
    )
    broken_pulls = [
        (key[0], str(key[1]))
        for key, (_, status) in chains.items()
        if status == "broken"
    ]
    assert_same_rows(
        select_fields(read_report(tmp_path, "broken_pulls"), ["dataset_id", "pull_no"]),
        broken_pulls,
    )


def test_builds_request_grid_from_csv_catalog_and_json_month_codes(spark, tmp_path):
    lines = [
        "分類,note,year,statdataID",
        "HS,, 2022 ,001",
        "HS,,2022,001",
        "hs,,2022,002",
    ]
    lines += ["HS,,2022年,003", "HS,,2022,"]
    (tmp_path / "dataset_catalog.csv").write_text("\r\n".join(lines), encoding="utf-8")
    (tmp_path / "month_codes.json").write_text(
        json.dumps(dict(samples.MONTH_CODES), indent=2)
    )

    grid_df = responses.request_grid(spark, str(tmp_path), output_dir=str(tmp_path))

    codes = [
        (month, f"{month}{measure}") for month in range(1, 13) for measure in (2, 3)
    ]
    assert_same_rows(
        grid_df, [("001", 2022, month, code, "2022000000") for month, code in codes]
    )
    unusable_rows = select_fields(
        read_report(tmp_path, "unusable_catalog_rows"), ["dataset_id", "reason"]
    )
    assert_same_rows(unusable_rows, [("003", "unreadable year"), ("", "no id")])


def test_doubled_quotes_are_unescaped_only_in_quoted_fields(spark, tmp_path):
    stat_responses = [samples.response('"VALUE"\nunit,value\na""b,"a""b"\n')]
    parsed_df = responses.response_rows(
        spark, write_input_tables(tmp_path, stat_responses=stat_responses)
    )
    assert to_sorted_tuples(parsed_df, "unit", "value") == [('a""b', 'a"b')]


def test_unions_pages_and_reports_broken_pulls(spark, tmp_path):
    complete = samples.response(samples.body(samples.trade("5")))
    truncated = samples.response(
        samples.body(samples.trade("6"), next_key=3), dataset_id="B"
    )
    data_dir = write_input_tables(tmp_path, stat_responses=[complete, truncated])
    result = steps.union_response_pages(spark, data_dir, output_dir=data_dir)
    assert to_sorted_tuples(result, "dataset_id", "value") == [("A", "1"), ("A", "5")]
    assert select_fields(
        read_report(tmp_path, "broken_pulls"), ["dataset_id", "stopped_at"]
    ) == [("B", "3")]
