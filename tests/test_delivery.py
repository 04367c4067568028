"""Tests that read delivery files as a downstream consumer would. Edge-case values are synthetic."""

import csv
import hashlib
import io
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tariffmill.plans.trade import trade_delivery
from tariffmill.plans.trade_sql import TRADE_BACKFILL
from tariffmill.schemas import CSV_HEADERS, FACT_COLUMNS, FACT_SCHEMA, PERIOD_KEY
from tariffmill.sinks import delivery
from tariffmill.sinks.delivery import FILE_NAME, Delivery
from tests.samples import LOOKUPS, body, response, trade
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    write_input_tables,
    records,
    run_sql,
)

EXPECTED_HEADER = [CSV_HEADERS[column] for column in FACT_COLUMNS]
INTEGER_PATTERN = re.compile("[0-9]{1,12}")


def read_delivery_files(output_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in (output_dir / "delivery").iterdir()
    }


def parse_csv(content: bytes) -> list[list[str]]:
    return list(csv.reader(io.StringIO(content.decode(), newline="")))


def test_delivery_files_match_backfill_and_manifest(spark, dirty_dir, tmp_path):
    manifest = records(trade_delivery(spark, dirty_dir, output_dir=str(tmp_path)))
    files = read_delivery_files(tmp_path)
    saved_manifest = parse_csv(files.pop("manifest.csv"))
    assert saved_manifest[0] == list(manifest[0])
    assert_same_rows(
        saved_manifest[1:], [list(map(str, entry.values())) for entry in manifest]
    )
    assert sorted(files) == sorted(entry["file_name"] for entry in manifest)

    rows = []
    for entry in manifest:
        content = files[entry["file_name"]]
        header, *facts = parse_csv(content)
        amounts = (fact[FACT_COLUMNS.index("amount")] for fact in facts)
        assert (
            header == EXPECTED_HEADER
            and entry["n_rows"] == len(facts)
            and entry["n_bytes"] == len(content)
        )
        assert entry["amount_total"] == sum(
            map(int, filter(INTEGER_PATTERN.fullmatch, amounts))
        )
        assert entry["sha256"] == hashlib.sha256(content).hexdigest()
        rows += [(entry["period_year"], entry["period_month"], *fact) for fact in facts]
    expected = (
        run_sql(dirty_dir, TRADE_BACKFILL)
        .select([*PERIOD_KEY, *FACT_COLUMNS])
        .to_pylist()
    )
    assert_same_rows(
        rows, [[value or "" for value in fact.values()] for fact in expected]
    )


def test_csv_uses_minimal_quoting(spark, tmp_path):
    values = ["#1", " a ", "", None, 'say "x"', "1,234", "a\rb", "a\nb", "back\\slash"]
    facts_df = make_df(spark, FACT_SCHEMA, [("A", 2022, 3, *values)] * 2)
    Delivery(spark, str(tmp_path)).deliver(facts_df, [(2022, 3)])
    expected_line = (
        '#1, a ,,,"say ""x""","1,234","a\rb","a\nb",back\\slash' + "," * 11 + "\n"
    )
    content = read_delivery_files(tmp_path)["2022_03_国別_税関別_HS品目別.csv"]
    assert content.decode() == ",".join(EXPECTED_HEADER) + "\n" + expected_line * 2


def test_failed_read_back_validation_aborts_delivery(spark, tmp_path, monkeypatch):
    facts_df = make_df(spark, FACT_SCHEMA, [("A", 2022, 3, "North")])
    Delivery(spark, str(tmp_path)).deliver(facts_df, [(2022, 3)])
    before = read_delivery_files(tmp_path)
    extra_line = "," * 19 + "x\n"
    monkeypatch.setattr(
        delivery, "_field", lambda name: F.lit(extra_line * (name == "region"))
    )
    with pytest.raises(ValueError, match="2 rows for 1 facts"):
        Delivery(spark, str(tmp_path)).deliver(facts_df, [(2022, 3)])
    assert read_delivery_files(tmp_path) == before
    assert [path.name for path in tmp_path.iterdir()] == ["delivery"]


def test_redelivery_replaces_and_withdraws_files_only_in_requested_years(
    spark, tmp_path
):
    def make_monthly_response(amount: str, year: int, month: int, **overrides) -> dict:
        rows = trade(amount, year=year, month=month)
        return response(body(rows), period_year=year, period_month=month, **overrides)

    responses = [
        make_monthly_response("1", 2021, 5),
        make_monthly_response("2", 2022, 1),
        make_monthly_response("3", 2022, 2),
    ]
    data_dir = write_input_tables(tmp_path, stat_responses=responses, **LOOKUPS)
    trade_delivery(spark, data_dir, output_dir=str(tmp_path / "kept"))
    prior_year_file = tmp_path / "kept" / "delivery" / FILE_NAME.format(2021, 5)
    original_mtime = prior_year_file.stat().st_mtime_ns

    failed_response = response(None, period_month=2, fetched_at=timestamp_at(1))
    write_input_tables(
        tmp_path,
        stat_responses=[
            make_monthly_response("20", 2022, 1, pull_no=2),
            failed_response,
        ],
    )
    trade_delivery(spark, data_dir, first_year=2022, output_dir=str(tmp_path / "kept"))
    trade_delivery(spark, data_dir, output_dir=str(tmp_path / "fresh"))
    assert read_delivery_files(tmp_path / "kept") == read_delivery_files(
        tmp_path / "fresh"
    )
    assert prior_year_file.stat().st_mtime_ns == original_mtime
    withdrawn = (tmp_path / "kept" / "withdrawn").rglob("*.csv")
    assert [path.name for path in withdrawn] == [FILE_NAME.format(2022, 2)]


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    manifest_df = Delivery(spark, str(tmp_path)).deliver(
        make_df(spark, FACT_SCHEMA, []), [(2022, 1)]
    )
    assert manifest_df.isEmpty() and list(read_delivery_files(tmp_path)) == [
        "manifest.csv"
    ]
