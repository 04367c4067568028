"""Tests for draft repair against a row-by-row reference. The invalid rows are synthetic."""

import unicodedata
from collections import Counter, defaultdict

import regex

from tariffmill.operators.mending import REPAIRABLE_COLUMNS, repair_drafts
from tariffmill.plans.drafts import master_repair
from tariffmill.schemas import LEVELS, MASTER_COLUMNS
from tariffmill.sinks.logs import read_audit_logs
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    write_input_tables,
    select_fields,
    read_report,
    stored,
    to_sorted_tuples,
)


def reference_repair_drafts(drafts: list[dict]) -> list[dict]:
    rows = [dict(row) for row in drafts]
    votes = defaultdict(Counter)
    for row in rows:
        code = unicodedata.normalize("NFKC", row["hs_code"] or "")
        code = regex.sub(r"[.\p{White_Space}]", "", code)
        code = "0" * (len(code) == 8 and row["chapter_no"] == f"第{code[0]}類") + code
        for depth, level in enumerate(LEVELS):
            if depth and row[level]:
                row[level] = "－" * depth + regex.sub(
                    r"^[－−\-\p{White_Space}]+", "", row[level]
                )
        if regex.fullmatch("[0-9]{9}", code):
            row["hs_code"] = code
            row["branches"] = [
                (row["draft_id"], code[: depth + 4]) for depth in range(5)
            ]
            for branch, level in zip(row["branches"], LEVELS):
                votes[branch].update(filter(None, [row[level]]))
    for row, original in zip(rows, drafts):
        for depth, branch in enumerate(row.get("branches", ())):
            if row[LEVELS[depth]] is None and any(
                row[level] is not None for level in LEVELS[depth + 1 :]
            ):
                majority = (
                    label
                    for label, n in votes[branch].items()
                    if 2 * n > votes[branch].total()
                )
                row[LEVELS[depth]] = next(majority, None)
        row["repaired"] = [
            column for column in REPAIRABLE_COLUMNS if row[column] != original[column]
        ]
    return rows


def test_repairs_match_hand_computed_results(spark, tmp_path):
    cases = [
        (
            ("０１０１．２１　０００", "Horses", "- Pure"),
            ("010121000", "Horses", "－Pure"),
        ),
        (("10129000", "Horses", "−－\xa0Other"), ("010129000", "Horses", "－Other")),
        (
            ("010129100", "-Ponies", "", "Small"),
            ("010129100", "-Ponies", "", "－－Small"),
        ),
        (
            ("010129200", None, None, "－－Tie"),
            ("010129200", "Horses", None, "－－Tie"),
        ),
        (("010130000", None), ("010130000", None)),
        (("20129000", None, "－Wrong chapter"), ("20129000", None, "－Wrong chapter")),
        (("0101.2", None, "－Short"), ("0101.2", None, "－Short")),
        ((None, None, " "), (None, None, "－")),
    ]
    base_row = {
        "draft_id": 1,
        "edition_year": 2022,
        "saved_at": timestamp_at(0),
        "chapter_no": "第1類",
    }
    rows = [
        base_row | dict(zip(REPAIRABLE_COLUMNS, values), row_no=n)
        for n, (values, _) in enumerate(cases)
    ]
    data_dir = write_input_tables(
        tmp_path, master_drafts=[*rows, rows[3] | {"draft_id": 2}]
    )
    repaired_rows = to_sorted_tuples(
        master_repair(spark, data_dir, output_dir=data_dir)
    )
    expected = [*(expected_values for _, expected_values in cases), cases[3][0]]
    assert [row[2:9] for row in repaired_rows] == [
        (*row, *[None] * 7)[:7] for row in expected
    ]
    assert [row[9] for row in repaired_rows[1:5]] == [
        ["hs_code", "level1"],
        ["level2"],
        ["level0"],
        [],
    ]
    repairs = select_fields(
        read_report(tmp_path, "repairs"),
        ["row_no", "column_name", "original", "mended"],
    )
    assert len(repairs) == 7 and ("1", "hs_code", "10129000", "010129000") in repairs


def test_imputation_joins_on_row_key_and_skips_null_keys(spark):
    # Each case is (draft_id, row_no, hs_code, level0, level1, expected level0).
    cases = [
        (1, 1, "010121000", "Horses", None, "Horses"),
        (1, 1, "010121000", "Horses", None, "Horses"),
        (1, 2, "010122000", "Asses", None, "Asses"),
        (1, 3, "010129000", None, "－Other", "Horses"),
        (1, 3, None, None, None, "Horses"),
        (1, 4, "010130000", "", "－Blank", ""),
        (1, 5, "020110000", None, "－No donor", None),
        (1, None, "010129000", None, "－Other", None),
        (None, 1, "010121000", "Horses", None, "Horses"),
        (None, 3, "010129000", None, "－Other", None),
    ]
    columns = ("draft_id", "row_no", "hs_code", "level0", "level1")
    for subset in (cases, cases[:3], []):
        drafts_df = make_df(
            spark, "master_drafts", [dict(zip(columns, case)) for case in subset]
        )
        repaired_df = repair_drafts(drafts_df).select(*columns[:4])
        assert_same_rows(repaired_df, [(*case[:3], case[-1]) for case in subset])


def test_write_preserves_null_keys_and_duplicates_and_overwrites_only_input_drafts(
    spark, tmp_path
):
    columns = ("draft_id", "edition_year", "row_no", "level0")

    def repair_and_read_back(name: str, *rows: tuple) -> list[tuple]:
        data_dir = write_input_tables(
            tmp_path / name, master_drafts=[dict(zip(columns, row)) for row in rows]
        )
        master_repair(spark, data_dir, output_dir=str(tmp_path))
        return to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "repaired_drafts")), *columns
        )

    unchanged = [(2, 2022, 1, "Asses"), (2, 2022, 1, "Asses"), (3, None, None, None)]
    initial = [
        (1, 2022, 1, "Horses"),
        (1, 2022, 2, "Mules"),
        (None, 2021, 1, "Cattle"),
        *unchanged,
    ]
    updated = [(1, 2022, 1, "Ponies"), (None, 2021, 1, "Oxen")]
    assert_same_rows(repair_and_read_back("first", *initial), initial)
    assert_same_rows(repair_and_read_back("edited", *updated), updated + unchanged)
    assert_same_rows(repair_and_read_back("empty"), updated + unchanged)


def test_repair_is_idempotent_and_audited_before_and_after(spark, dirty_dir, tmp_path):
    repaired_df = master_repair(spark, dirty_dir, output_dir=str(tmp_path))
    expected = reference_repair_drafts(stored(dirty_dir, "master_drafts"))
    assert_same_rows(repaired_df, select_fields(expected, repaired_df.columns))
    saved_df = spark.read.parquet(str(tmp_path / "repaired_drafts"))
    assert_same_rows(
        saved_df.select(*MASTER_COLUMNS), select_fields(expected, MASTER_COLUMNS)
    )
    assert repair_drafts(saved_df).filter("size(repairs) > 0").isEmpty()

    logs_df = read_audit_logs(spark, str(tmp_path / "audit_logs"), by="draft_id bigint")
    findings_before, findings_after = (
        sum(
            n
            for (n,) in to_sorted_tuples(logs_df.filter(f"log like '%_{phase}_%'"), "n")
        )
        for phase in ("before", "after")
    )
    assert findings_before > findings_after > 0
