"""Tests that an incremental mart load matches a full rebuild, regardless of prior state."""

from pathlib import Path

import pytest

from tariffmill.plans.facts import trade_mart
from tariffmill.schemas import INPUT_SCHEMAS
from tariffmill.sinks.tables import Table
from tariffmill.stores.mart import TradeMart
from tests.samples import LOOKUPS, body, response, trade
from tests.support import (
    timestamp_at,
    list_data_files,
    make_df,
    write_input_tables,
    to_sorted_tuples,
)

JANUARY = trade("1")
FEBRUARY = trade("2", month=2, hs_code="020100000", customs="2_Dock")


def load(spark, folder: Path, rows: list[dict]) -> list[tuple]:
    observations_df = make_df(
        spark, f"{INPUT_SCHEMAS['observations']}, source string", rows
    )
    mart = TradeMart(spark, str(folder))
    mart.load(
        observations_df,
        *(make_df(spark, name, LOOKUPS[name]) for name in ("hs_masters", "countries")),
    )
    return to_sorted_tuples(
        mart.read(), "dataset_id", "period_month", "level0", "customs", "amount"
    )


def test_month_is_removed_when_its_only_pull_fails(spark, tmp_path):
    responses = [response(body(JANUARY)), response(body(FEBRUARY), period_month=2)]
    feeds = {
        "observations": [],
        "observation_revisions": [],
        "stat_responses": responses,
    }
    data_dir = write_input_tables(tmp_path, **feeds, **LOOKUPS)
    initial_rows = to_sorted_tuples(trade_mart(spark, data_dir, output_dir=data_dir))
    write_input_tables(
        tmp_path,
        stat_responses=[response(None, period_month=2, fetched_at=timestamp_at(1))],
    )
    assert len(initial_rows) == 2
    assert (
        to_sorted_tuples(trade_mart(spark, data_dir, output_dir=data_dir))
        == initial_rows[:1]
    )


def test_dataset_is_removed_and_restored_without_extra_rewrites(spark, tmp_path):
    dataset_b = trade("5", dataset_id="B")
    initial_rows = load(spark, tmp_path, JANUARY + dataset_b + FEBRUARY)
    assert load(spark, tmp_path, JANUARY + FEBRUARY) == initial_rows[:2]
    files = list_data_files(tmp_path)
    assert load(spark, tmp_path, JANUARY + FEBRUARY) == initial_rows[:2]
    assert list_data_files(tmp_path) == files
    assert load(spark, tmp_path, JANUARY + dataset_b + FEBRUARY) == initial_rows
    assert [version.name for version in (tmp_path / "product").iterdir()] == [
        "version=1"
    ]


def test_failed_dimension_write_preserves_previous_version(
    spark, tmp_path, monkeypatch
):
    initial_rows = load(spark, tmp_path, JANUARY)
    original_append = Table.append

    def append_with_task_failure(table, df):
        failing_df = df.filter("raise_error('disk full') is null")
        original_append(table, failing_df if "office" in table.path else df)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Table, "append", append_with_task_failure)
        load(spark, tmp_path, JANUARY + FEBRUARY)
    assert TradeMart(spark, str(tmp_path)).read().count() == 1
    assert load(spark, tmp_path, JANUARY + FEBRUARY) == [
        *initial_rows,
        ("A", 2, None, "2_Dock", 2),
    ]


def test_reload_removes_stale_facts_from_failed_load(spark, tmp_path, monkeypatch):
    initial_rows = load(spark, tmp_path, JANUARY)
    original_replace = Table.replace

    def replace_then_fail(table, df, covering):
        original_replace(table, df, covering)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(Table, "replace", replace_then_fail)
        load(spark, tmp_path, trade("9") + FEBRUARY)
    assert (
        load(spark, tmp_path, JANUARY)
        == initial_rows
        == [("A", 1, "Horses", "1_Port", 1)]
    )

    (tmp_path / "office" / "version=9").mkdir()
    (tmp_path / "office" / "version=9" / "_SUCCESS").touch()
    with pytest.raises(ValueError, match="0 members have the office_key"):
        TradeMart(spark, str(tmp_path)).validate()
