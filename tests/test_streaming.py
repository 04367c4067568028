"""Streaming jobs match the batch result regardless of arrival order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tariffmill.schemas import MASTER_COLUMNS
from tariffmill.streaming import observations, pages, responses, runner
from tariffmill.streaming.journal import Journal
from tests import brute_force, samples
from tests.samples import LOOKUPS, body, response
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    list_data_files,
    write_input_tables,
    select_fields,
    get_job_sql,
    stored,
    to_sorted_tuples,
)


def run_interrupted_stream(
    spark, job, folder: Path, monkeypatch, **tables: list[dict]
) -> DataFrame:
    """Stream randomly ordered rows in three batches, restarting the job between them.

    The job stops cleanly after the first batch and fails before committing the second.
    """
    for rows in tables.values():
        random.Random(0).shuffle(rows)

    def write_input_batch(index: int) -> None:
        write_input_tables(
            folder, **{name: rows[index::3] for name, rows in tables.items()}
        )

    def run() -> DataFrame:
        return job(
            spark, str(folder), output_dir=str(folder / "out"), files_per_batch=1
        )

    def failing_each_batch(stream, process_batch, *args):
        def fail_before_commit(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return runner.each_batch(stream, fail_before_commit, *args)

    write_input_batch(0)
    run()
    write_input_batch(1)
    with monkeypatch.context() as patch:
        patch.setattr(f"{job.__module__}.each_batch", failing_each_batch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run()
    write_input_batch(2)
    return run()


@pytest.mark.parametrize(
    "job",
    [
        observations.stream_pair_measures,
        observations.stream_revised_totals,
        observations.stream_arrivals,
        observations.stream_new_markets,
    ],
)
def test_observation_stream_matches_batch_after_restarts(
    spark, tmp_path, monkeypatch, job
):
    initial_rows = [
        row | {"landed_at": timestamp_at(-(row["obs_id"] % 5) * 600_000)}
        for row in samples.make_edge_case_observations(1500, seed=0)
    ]
    revised_rows = [
        row
        for n in (2, 3)
        for row in samples.make_edge_case_observations(8, seed=n, pull_no=n)
    ]
    tables = {"observations": initial_rows, "observation_revisions": revised_rows}
    result = run_interrupted_stream(spark, job, tmp_path, monkeypatch, **tables)
    assert_matches_sql(result, str(tmp_path), get_job_sql(job))


def test_initial_pairs_are_written_once_despite_duplicate_ids_and_null_keys(
    spark, tmp_path, monkeypatch
):
    amount, quantity = samples.trade("1", customs=None, country=None)
    edge_cases = [
        amount,
        amount,
        amount | {"value": None},
        quantity,
        *[quantity | {"obs_id": None}] * 2,
    ]
    data_dir = write_input_tables(
        tmp_path, observations=edge_cases + samples.trade("2")
    )
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_plan_and_write(df: DataFrame):
        if "paired_at" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_plan_and_write))
    job = observations.stream_pair_measures
    assert_matches_sql(
        job(spark, data_dir, output_dir=data_dir), data_dir, get_job_sql(job)
    )
    (plan,) = plans
    assert "Sort " not in plan.partition("SortMergeJoin")[0]

    write_input_tables(tmp_path, observations=[])
    assert_matches_sql(
        job(spark, data_dir, output_dir=data_dir), data_dir, get_job_sql(job)
    )


@pytest.mark.parametrize(
    "job", [responses.stream_response_ingest, responses.stream_trade_publish]
)
def test_response_stream_matches_batch_after_restarts(
    spark, tmp_path, monkeypatch, job
):
    stat_responses = [response(None, pull_no=9), response(body([]) + '"cut', pull_no=8)]
    for seed in range(12):
        month_key = {"dataset_id": "AB"[seed % 2], "period_month": 1 + seed % 4 // 2}
        pull_key = month_key | {"pull_no": seed // 4}
        rows = samples.make_edge_case_observations(600, seed)
        for position, next_position in ((1, 2), (2, 3), (3, 4 if seed > 9 else None)):
            stat_responses.append(
                response(body(rows[position::3], next_position), position, **pull_key)
            )
    write_input_tables(tmp_path, **LOOKUPS)
    result = run_interrupted_stream(
        spark, job, tmp_path, monkeypatch, stat_responses=stat_responses
    )
    assert_matches_sql(result, str(tmp_path), get_job_sql(job))


def test_publishes_only_latest_complete_pull(spark, tmp_path):
    def ingest_and_publish(*new_responses: dict) -> list[str]:
        data_dir = write_input_tables(tmp_path, stat_responses=new_responses)
        result = responses.stream_trade_publish(spark, data_dir, output_dir=data_dir)
        return [amount for (amount,) in to_sorted_tuples(result, "amount")]

    write_input_tables(tmp_path, **LOOKUPS)
    amount, quantity = samples.trade("revised")
    assert ingest_and_publish(response(body([amount], next_key=2), pull_no=2)) == []
    assert ingest_and_publish(response(body([quantity]), 2, pull_no=2)) == ["revised"]
    files = list_data_files(tmp_path / "live_facts")
    assert ingest_and_publish(response(body(samples.trade("first")))) == ["revised"]
    assert list_data_files(tmp_path / "live_facts") == files
    assert ingest_and_publish(
        response(None, 2, pull_no=2, fetched_at=timestamp_at(1))
    ) == ["first"]


def test_buffered_pages_exclude_bodies_unused_measures_and_superseded_pages(
    spark, tmp_path
):
    def ingest_and_publish(*new_responses: dict) -> list[tuple]:
        data_dir = write_input_tables(tmp_path, stat_responses=new_responses)
        result = responses.stream_trade_publish(spark, data_dir, output_dir=data_dir)
        return to_sorted_tuples(result, "amount")

    write_input_tables(tmp_path, **LOOKUPS)
    retried_rows = [
        *samples.trade("retried", "2"),
        samples.make_observation("数量1", "unused"),
    ]
    assert ingest_and_publish(
        response(body(samples.trade("first")), fetched_at=timestamp_at(1))
    ) == [("first",)]
    assert ingest_and_publish(
        response(body(retried_rows), fetched_at=timestamp_at(2))
    ) == [("retried",)]
    buffered_df = responses.held_pages(spark, str(tmp_path)).read()
    assert "body" not in buffered_df.columns
    assert_same_rows(
        buffered_df.filter("line_no > 0").select("value"), [("retried",), ("2",)]
    )
    assert ingest_and_publish(response(body(samples.trade("oldest")))) == [("retried",)]


def test_revision_does_not_rewrite_other_dataset_files(spark, tmp_path):
    def publish_and_list_files(*new_responses: dict) -> set[Path]:
        data_dir = write_input_tables(tmp_path, stat_responses=new_responses)
        assert (
            responses.stream_trade_publish(spark, data_dir, output_dir=data_dir).count()
            == 2
        )
        return list_data_files(tmp_path / "live_facts")

    write_input_tables(tmp_path, **LOOKUPS)
    before = publish_and_list_files(
        *(response(body(samples.trade("1")), dataset_id=name) for name in "AB")
    )
    after = publish_and_list_files(response(body(samples.trade("2")), pull_no=2))
    assert len(before) == len(after) == 2 and len(before & after) == 1


def test_bucket_count_grows_with_month_size_and_revision_rewrites_at_most_two(
    spark, tmp_path
):
    names = [f"D{i:02d}" for i in range(48)]
    write_input_tables(
        tmp_path,
        **LOOKUPS | {"dataset_catalog": [(name, "HS", "2022") for name in names]},
    )
    expected = {}

    def publish_and_list_files(
        dataset_ids: list[str], pull_no: int, bucket_rows: int
    ) -> set[Path]:
        content = body(samples.trade(str(pull_no)))
        new_responses = [
            response(content, dataset_id=name, pull_no=pull_no) for name in dataset_ids
        ]
        data_dir = write_input_tables(tmp_path, stat_responses=new_responses)
        options = {"output_dir": data_dir, "bucket_rows": bucket_rows}
        result = responses.stream_trade_publish(spark, data_dir, **options)
        expected.update(dict.fromkeys(dataset_ids, str(pull_no)))
        assert_same_rows(result.select("dataset_id", "amount"), list(expected.items()))
        return list_data_files(tmp_path / "live_facts")

    assert (
        len(publish_and_list_files(names[:6], 1, bucket_rows=1))
        <= responses.MIN_BUCKETS
    )
    files_after_growth = publish_and_list_files(names[6:], 1, bucket_rows=1)
    assert len(files_after_growth) > 3 * responses.MIN_BUCKETS
    assert (
        1
        <= len(files_after_growth - publish_and_list_files(names[:1], 2, bucket_rows=1))
        <= 2
    )
    # Reducing the bucket count reassigns most datasets and must not leave stale facts behind.
    publish_and_list_files(names[::4], 3, bucket_rows=1000)


def test_ingested_batches_are_compacted(spark, tmp_path):
    for pull_no in range(7):
        new_response = response(body(samples.trade("1")), pull_no=pull_no)
        data_dir = write_input_tables(tmp_path, stat_responses=[new_response])
    output = tmp_path / "out"
    responses.stream_response_ingest(
        spark, data_dir, output_dir=str(output), files_per_batch=1
    )
    assert (
        responses.open_ingest_journals(spark, str(output))["response_rows"]
        .read()
        .count()
        == 14
    )
    assert (
        len(list(output.glob("response_rows/*/period_year=2022/period_month=1"))) == 3
    )


def test_journal_compaction_bounds_file_count_and_rewrites(
    spark, tmp_path, monkeypatch
):
    rows = [
        samples.make_observation(
            "金額", str(1 + n), month=1 + n % 5, hs_code=f"{n % 70:09d}"
        )
        for n in range(200)
    ]
    for start in range(0, len(rows), 10):
        data_dir = write_input_tables(tmp_path, observations=rows[start : start + 10])
    listings, original_record = [], Journal.record

    def record_and_list_files(journal, batch_df, batch_id):
        original_record(journal, batch_df, batch_id)
        listings.append(list_data_files(Path(journal.path)))

    monkeypatch.setattr(Journal, "record", record_and_list_files)
    job = observations.stream_new_markets
    result = job(spark, data_dir, output_dir=str(tmp_path / "out"), files_per_batch=1)

    assert_matches_sql(result, data_dir, get_job_sql(job))
    assert len(listings) == 20 and max(map(len, listings)) == 5 + 2
    # Each batch writes two files: one journal level and its count.
    assert all(len(after - before) == 2 for before, after in pairwise(listings))


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, observations=samples.trade("1"))
    options = {"output_dir": data_dir, "interval": "1 second"}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(observations.stream_arrivals, spark, data_dir, **options)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_input_tables(tmp_path, observations=samples.trade("2"))
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(future.result(), "n_delivered") == [(4,)]


def test_page_stream_matches_brute_force_after_restarts(
    spark, dirty_dir, tmp_path, monkeypatch
):
    write_input_tables(tmp_path, chapters=stored(dirty_dir, "chapters"))
    fetched_pages = stored(dirty_dir, "tariff_pages")
    for fetched_page in fetched_pages:
        fetched_page["url"] = fetched_page["url"][-6:]
    job = pages.stream_master_refresh
    result = run_interrupted_stream(
        spark, job, tmp_path, monkeypatch, tariff_pages=fetched_pages
    )

    latest_by_url = {}
    labelled_pages = brute_force.load_labelled_pages(str(tmp_path))
    for page in sorted(
        labelled_pages, key=lambda page: (page["fetched_at"], page["page_id"])
    ):
        if rows := brute_force.build_page_master(page):
            latest_by_url[page["url"]] = rows
    rows = [row for master in latest_by_url.values() for row in master]
    assert_same_rows(
        result, select_fields(rows, ["url", "row_no", "page_id", *MASTER_COLUMNS])
    )
