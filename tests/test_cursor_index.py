"""Tests that the cursor index and Bloom filter reduce work without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from tariffmill.operators.bloom import MAX_WORDS, apply_bloom_filter
from tariffmill.plans.responses import response_index
from tariffmill.plans.steps.trade import union_response_pages
from tariffmill.sources.inputs import Inputs
from tariffmill.stores.cursors import CursorIndex
from tests.samples import body, make_observation, response
from tests.support import (
    timestamp_at,
    list_data_files,
    make_df,
    write_input_tables,
    to_sorted_tuples,
)


def page(
    value: str, position: int = 1, next_key: int | None = None, **overrides
) -> dict:
    return response(
        body([make_observation("金額", value)], next_key), position, **overrides
    )


@pytest.mark.parametrize(
    ("max_words", "most_strays"), [(MAX_WORDS, 0.001), (256, 0.1), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_words, most_strays
):
    df = spark.range(-100_000, 100_000)
    is_member = F.col("id") % 100 == 0
    filtered_df = apply_bloom_filter(df, df.filter(is_member), "id", max_words)
    n_true_positives, n_false_positives = filtered_df.agg(
        F.count_if(is_member), F.count_if(~is_member)
    ).first()
    assert n_true_positives == 2000 and n_false_positives <= most_strays * 198_000


def test_empty_bloom_filter_matches_no_rows(spark):
    assert apply_bloom_filter(
        spark.range(9), make_df(spark, "id long", [(None,)]), "id"
    ).isEmpty()


def test_lagging_or_stale_index_returns_current_rows(spark, tmp_path):
    output_dir = str(tmp_path / "out")

    def append_and_read_values(dir_name: str, *responses: dict) -> list[str]:
        data_dir = write_input_tables(tmp_path / dir_name, stat_responses=responses)
        current_df = union_response_pages(spark, data_dir, output_dir=output_dir)
        return [value for (value,) in to_sorted_tuples(current_df, "value")]

    first = page("a")
    incomplete = page("b1", next_key=2, pull_no=2)
    assert append_and_read_values("growing", first, incomplete) == ["a"]
    assert append_and_read_values("growing", page("b2", 2, pull_no=2)) == ["b1", "b2"]
    assert append_and_read_values(
        "growing", response(None, 2, pull_no=2, fetched_at=timestamp_at(1))
    ) == ["a"]
    # Stale index: some indexed responses are missing, and one was refetched with the same ID.
    refetched = page(
        "c",
        pull_no=2,
        response_id=incomplete["response_id"],
        fetched_at=timestamp_at(2),
    )
    assert append_and_read_values("replaced", first, refetched) == ["c"]


def test_rerun_scans_bodies_once_and_skips_superseded_pulls(
    spark, tmp_path, monkeypatch
):
    def append_and_read(*responses: dict):
        data_dir = write_input_tables(tmp_path, stat_responses=responses)
        return CursorIndex(Inputs(spark, data_dir), data_dir).read()

    superseded = page("superseded", dataset_id="B")
    latest = page("settled", dataset_id="B", pull_no=2)
    append_and_read(superseded, latest, page("a"), page("b1", next_key=2, pull_no=2))

    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def explain_and_write(df):
        explain = spark._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(explain_and_write))
    pagination, current_df, parsed_df = append_and_read(page("b2", 2, pull_no=2))
    assert (
        len(re.findall(r"^ReadSchema:.*\bbody:", "\n".join(plans), re.MULTILINE)) == 1
    )
    assert to_sorted_tuples(current_df, "value") == [("b1",), ("b2",), ("settled",)]
    assert ("superseded",) not in to_sorted_tuples(parsed_df, "value")
    assert to_sorted_tuples(pagination.pulls, "pull_status") == [("complete",)] * 4


def test_cursor_is_extracted_once_per_response(spark, tmp_path):
    def append_and_read_cursors(dir_name: str, *responses: dict) -> list[tuple]:
        data_dir = write_input_tables(tmp_path / dir_name, stat_responses=responses)
        index_df = response_index(spark, data_dir, output_dir=str(tmp_path))
        return to_sorted_tuples(index_df, "start_position", "next_position", "has_data")

    first = page("a", next_key=7)
    failed = response(None, 7)
    assert append_and_read_cursors("one", first) == [(1, 7, True)]
    unreadable = first | {"body": None}
    assert append_and_read_cursors("two", unreadable, failed) == [
        (1, 7, True),
        (7, 1, False),
    ]
    files = list_data_files(tmp_path / "page_cursors")
    assert append_and_read_cursors("two") == [(1, 7, True), (7, 1, False)]
    assert list_data_files(tmp_path / "page_cursors") == files
