"""Tests for building, publishing and maintaining trade fact tables."""

import pytest

from tariffmill.operators.facts import Lookups, product_pairs
from tariffmill.operators.pairing import SHARD_COLUMN
from tariffmill.plans import facts, quality, revisions, trade
from tariffmill.plans.drafts_sql import MASTER_UPSERT
from tariffmill.plans.responses_sql import CURRENT_ROWS
from tariffmill.plans.revisions_sql import LATEST_PULL_ROWS, OBSERVATION_HISTORY
from tariffmill.plans.shared_sql import facts as facts_sql
from tariffmill.sinks.tables import Table
from tariffmill.sources.inputs import Inputs
from tariffmill.stores.facts import FactStore
from tariffmill.stores.loads import MonthlyLoader
from tests import brute_force, samples
from tests.samples import LOOKUPS, body, make_observation, response
from tests.support import (
    make_arrow_table,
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
    run_sql,
    to_sorted_tuples,
)

FACT_HEADER = (
    "地域,国,年,月,税関,部数,部名,類数,類名,HSコード,大項目,中項目,小項目,細項目,微細項目,項目,"
    "金額,金額単位,数量,数量単位"
).split(",")


class SimulatedJobFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def stop(*args, **kwargs):
    raise SimulatedJobFailure


def test_monthly_trade_matches_hand_computed_results(spark, tmp_path):
    unmatched_keys = {"hs_code": "999999999", "country": "104_Borea_East"}
    first_page = [
        *samples.trade("500", "5"),
        make_observation("数量1", "9"),
        make_observation("金額", "unpaired", hs_code="010129900"),
        make_observation("金額", "30", **unmatched_keys),
    ]
    second_page = [
        make_observation("数量2", "3", **unmatched_keys),
        *samples.trade("subtotal", hs_code="0101"),
        *samples.trade("1,040", "-", country="Unknown"),
        *samples.trade("other month", month=2),
    ]
    stat_responses = [
        response(body(first_page, next_key=6)),
        response(body(second_page), position=6),
        response(body(samples.trade("newer but broken"), next_key=3), pull_no=2),
        response(body(samples.trade("not in the catalog")), dataset_id="C"),
    ]
    data_dir = write_input_tables(tmp_path, stat_responses=stat_responses, **LOOKUPS)
    result_df = trade.monthly_trade(spark, data_dir, output_dir=data_dir)

    columns = (
        "region",
        "country",
        "hs_code",
        "level0",
        "amount",
        "quantity",
        "quantity_unit",
    )
    assert to_sorted_tuples(result_df, *columns) == [
        ("North", "Aland", "010121000", "Horses", "500", "5", "NO"),
        (None, "Borea", "999999999", None, "30", "3", None),
        (None, None, "010121000", "Horses", "1,040", "-", "NO"),
    ]
    header, *csv_rows = read_csv_rows(
        tmp_path / "monthly_facts/period_year=2022/period_month=1"
    )
    assert header == FACT_HEADER
    assert_same_rows(
        csv_rows,
        [[value or "" for value in row[3:]] for row in to_sorted_tuples(result_df)],
    )
    unloaded_report = read_report(tmp_path, "unloaded_datasets")
    assert sorted(
        select_fields(unloaded_report, ["dataset_id", "pull_status", "stopped_at"])
    ) == [
        ("A", "broken", "3"),
        ("B", "not fetched", ""),
    ]


def test_monthly_trade_runs_from_raw_files_only(spark, tmp_path):
    amount_row, quantity_row = samples.trade("500", "5")
    master_header = ",".join([*FACT_HEADER[5:16], "単位2"])
    files = {
        "stat_responses/A/2022/01/1/1.csv": body([amount_row], next_key=2),
        "stat_responses/A/2022/01/1/2.csv": body([quantity_row], line_end="\r\n"),
        "stat_responses/notes.txt": "not a response",
        "hs_masters/品目 表_2022.csv": f"{master_header}\r\n,,,,010121000,Horses,,,,,,NO\r\n",
        "hs_masters/品目 表_2021.csv": f"{master_header}\n,,,,010121000,Old horses,,,,,,NO\n",
        "hs_masters/sections.csv": "not,a,master\n1,2,3\n",
        "dataset_catalog.csv": "dataset_id,category,year\nA,HS,2022\n",
        "countries.csv": "国,地域\nAland,North\n",
        "month_codes.json": '{"01": "13,12"}',
    }
    for relative_path, content in files.items():
        path = tmp_path / "入 力" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    result_df = trade.monthly_trade(spark, str(tmp_path / "入 力"))
    rows = to_sorted_tuples(
        result_df, "region", "level0", "amount", "quantity", "quantity_unit"
    )
    assert rows == [("North", "Horses", "500", "5", "NO")]


def test_skewed_join_keys_are_sharded_without_losing_pairs(spark, tmp_path):
    rows = [
        *[make_observation("金額", "1")] * 20_000,
        *samples.trade("2", "3") * 2,
        *[make_observation("数量2", "4", customs=None)] * 20_000,
        make_observation("金額", "5", customs=None),
        *samples.trade("6", "7", month=2),
    ]
    inputs = Inputs(spark, write_input_tables(tmp_path, observations=rows, **LOOKUPS))
    shard_counts_df = (
        product_pairs(inputs.observations(), Lookups.read(inputs))
        .groupBy(SHARD_COLUMN)
        .count()
    )
    assert max(to_sorted_tuples(shard_counts_df, "count")) < (10_000,)
    assert_job_matches_sql(spark, facts.trade_facts, inputs.data_dir)


@pytest.mark.parametrize("month", [0, 13, "01"])
def test_monthly_trade_rejects_invalid_month(spark, tiny_dir, month):
    with pytest.raises(ValueError):
        trade.monthly_trade(spark, tiny_dir, month=month)


def test_backfill_overwrites_partitions_in_range_even_without_new_rows(spark, tmp_path):
    def make_monthly_response(year: int, month: int, amount: str) -> dict:
        rows = samples.trade(amount, year=year, month=month)
        return response(body(rows), period_year=year, period_month=month)

    def read_published_facts() -> list[tuple]:
        csv_rows = read_csv_rows(tmp_path / "monthly_facts")
        return sorted((row[10], row[16]) for row in csv_rows if row != FACT_HEADER)

    initial_responses = [
        make_monthly_response(2021, 12, "kept"),
        make_monthly_response(2022, 1, "replaced"),
        make_monthly_response(2022, 2, "withdrawn"),
    ]
    initial_dir = write_input_tables(
        tmp_path / "first", stat_responses=initial_responses, **LOOKUPS
    )
    trade.trade_backfill(spark, initial_dir, output_dir=str(tmp_path))
    assert read_published_facts() == [
        ("Horses", "replaced"),
        ("Horses", "withdrawn"),
        ("Old horses", "kept"),
    ]

    rerun_dir = write_input_tables(
        tmp_path / "second",
        stat_responses=[make_monthly_response(2022, 1, "new")],
        **LOOKUPS,
    )
    trade.trade_backfill(spark, rerun_dir, first_year=2022, output_dir=str(tmp_path))
    assert read_published_facts() == [("Horses", "new"), ("Old horses", "kept")]


def test_failed_rebuild_resumes_without_rewriting_masters(
    spark, dirty_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(trade, "publish_months", stop)
        trade.full_rebuild(spark, dirty_dir, output_dir=str(tmp_path))
    files_after_failure = list_data_files(tmp_path)

    rebuilt_df = trade.full_rebuild(spark, dirty_dir, output_dir=str(tmp_path))

    expected_masters = make_arrow_table(
        "hs_masters", brute_force.build_yearly_masters(dirty_dir)
    )
    expected = run_sql(
        dirty_dir,
        facts_sql(f"({CURRENT_ROWS})", masters="built"),
        built=expected_masters,
    )
    assert_same_rows(rebuilt_df, to_sorted_tuples(expected))
    files_after_resume = list_data_files(tmp_path)
    assert files_after_failure < files_after_resume
    trade.full_rebuild(spark, dirty_dir, output_dir=str(tmp_path))
    assert list_data_files(tmp_path) == files_after_resume


def test_uncommitted_month_is_excluded_from_reads_and_reloaded(
    spark, tmp_path, monkeypatch
):
    rows = [row for month in (1, 2, 3) for row in samples.trade("7", month=month)]
    inputs = Inputs(
        spark, write_input_tables(tmp_path / "in", observations=rows, **LOOKUPS)
    )
    loader = MonthlyLoader(inputs.observations(), Lookups.read(inputs), str(tmp_path))
    loader.run(months_per_commit=1, until=(2022, 1))
    january_files = list_data_files(tmp_path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "append_values", stop)
        loader.run(months_per_commit=1)
    assert to_sorted_tuples(loader.read(), "period_month", "run_no") == [(1, 1)]

    loader.run(months_per_commit=2)
    assert to_sorted_tuples(loader.read(), "period_month", "run_no") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    files_after_resume = list_data_files(tmp_path)
    loader.run(months_per_commit=1)
    assert january_files < files_after_resume == list_data_files(tmp_path)


def test_revisions_and_corrections_apply_in_any_order(spark, tmp_path):
    initial_rows = [
        *samples.trade("1") * 2,
        *samples.trade("2", dataset_id="B"),
        *samples.trade("3", month=2),
        *samples.trade("4", year=2021),
    ]
    newer_revisions = [
        *samples.trade("5", dataset_id="B", pull_no=3),
        make_observation("数量1", "gives no facts", month=2, pull_no=3),
        *samples.trade("6", month=3, pull_no=2),
    ]
    stale_revisions = samples.trade("7", dataset_id="B", pull_no=2) + samples.trade(
        "8", month=2, pull_no=2
    )
    base_draft_row = {"edition_year": 2022, "row_no": 1, "hs_code": "010121000"}
    draft_rows = [
        base_draft_row
        | {"draft_id": n, "saved_at": timestamp_at(-n), "level0": f"Edit {n}"}
        for n in (1, 2)
    ]
    tables = LOOKUPS | {
        "hs_masters": LOOKUPS["hs_masters"] * 2,
        "master_drafts": draft_rows,
    }
    data_dir = write_input_tables(
        tmp_path,
        observations=initial_rows,
        observation_revisions=newer_revisions + stale_revisions,
        **tables,
    )
    inputs = Inputs(spark, data_dir)

    store = FactStore(spark, f"{data_dir}/store", Lookups.read(inputs))
    store.load(inputs.observations())
    unaffected_partition_files = list_data_files(
        tmp_path / "store/facts/period_year=2021"
    )
    store.relabel(make_df(spark, "master_drafts", draft_rows[:1]))
    store.apply_revisions(make_df(spark, "observation_revisions", newer_revisions))
    files_before_stale_updates = list_data_files(tmp_path / "store/facts")
    store.apply_revisions(make_df(spark, "observation_revisions", stale_revisions))
    store.relabel(make_df(spark, "master_drafts", draft_rows))

    expected_sql = facts_sql(
        f"({LATEST_PULL_ROWS})", f"({MASTER_UPSERT})", also="a.pull_no, m.draft_id"
    )
    assert_matches_sql(store.read().drop("listing_no"), data_dir, expected_sql)
    assert list_data_files(tmp_path / "store/facts") == files_before_stale_updates
    assert (
        list_data_files(tmp_path / "store/facts/period_year=2021")
        == unaffected_partition_files
    )


def test_history_handles_out_of_order_pulls_and_is_idempotent(spark, tmp_path):
    initial_rows = samples.make_edge_case_observations(1500, seed=1)
    rows_by_pull = {
        n: samples.make_edge_case_observations(1500, seed=n // 2, pull_no=n)
        for n in (5, 2, 3, 4)
    }
    output_dir = tmp_path / "out"
    write_input_tables(tmp_path, observations=initial_rows)
    for pull_batch in ([5, 2], [3, 4]):
        data_dir = write_input_tables(
            tmp_path,
            observation_revisions=[r for n in pull_batch for r in rows_by_pull[n]],
        )
        history_df = revisions.observation_history(
            spark, data_dir, output_dir=str(output_dir)
        )
        assert_matches_sql(history_df, data_dir, OBSERVATION_HISTORY)
    files_before_rerun = list_data_files(output_dir)
    revisions.observation_history(spark, data_dir, output_dir=str(output_dir))
    assert list_data_files(output_dir) == files_before_rerun


def test_history_handles_nulls_and_duplicates_without_counting_observations(
    spark, tmp_path, monkeypatch
):
    base_row = make_observation("金額", "1", customs=None)
    initial_rows = [
        base_row,
        base_row,
        make_observation("金額", "2", customs=None),
        make_observation("数量2", None),
    ]
    revision_rows = [
        initial_rows[2] | {"pull_no": 2},
        base_row | {"value": None, "pull_no": 3},
    ]
    null_key_rows = [
        base_row | {"dataset_id": None},
        base_row | {"obs_id": None, "hs_code": None},
    ]
    data_dir = write_input_tables(
        tmp_path,
        observations=initial_rows + null_key_rows,
        observation_revisions=revision_rows,
    )
    dataframe_cls = type(spark.range(0))
    counted_columns = []
    original_count = dataframe_cls.count

    def spy_on_count(df):
        counted_columns.extend(df.columns)
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", spy_on_count)
    history_df = revisions.observation_history(spark, data_dir)
    assert_same_rows(
        history_df.select("hs_code", "customs", "from_pull", "to_pull", "value"),
        [
            ("010121000", None, 1, 3, "2"),
            ("010121000", None, 3, None, None),
            ("010121000", "1_Port", 1, 2, None),
            (None, None, 1, 2, None),
        ],
    )
    assert "obs_id" not in counted_columns
    empty_dir = write_input_tables(
        tmp_path / "empty", observations=[], observation_revisions=[]
    )
    assert revisions.observation_history(spark, empty_dir).isEmpty()


def test_rows_with_unparseable_values_are_retained_and_reported(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, observations=samples.trade(" 12", "003"), **LOOKUPS
    )
    typed_df = facts.typed_trade_table(spark, data_dir, output_dir=data_dir)
    assert to_sorted_tuples(typed_df, "amount", "quantity", "is_clean") == [
        (None, 3, False)
    ]
    assert select_fields(
        read_report(tmp_path, "unreadable_values"), ["measure", "text"]
    ) == [("amount", " 12")]


def test_every_observation_is_either_accepted_or_quarantined(spark, tmp_path):
    rows = samples.make_edge_case_observations(500, seed=3)
    data_dir = write_input_tables(tmp_path, observations=rows)
    quarantined_df = quality.observation_quarantine(
        spark, data_dir, output_dir=data_dir
    )
    quarantined_ids = to_sorted_tuples(quarantined_df, "obs_id")
    accepted_ids = to_sorted_tuples(
        spark.read.parquet(f"{data_dir}/accepted_observations"), "obs_id"
    )
    assert accepted_ids and quarantined_ids
    assert_same_rows(accepted_ids + quarantined_ids, {(row["obs_id"],) for row in rows})
