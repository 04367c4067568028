"""Tests that Python workers receive small Arrow batches regardless of the page count per task."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tariffmill.plans import pages
from tariffmill.plans.steps import pages as steps
from tests.support import timestamp_at, write_input_tables, to_sorted_tuples

# Synthetic page with one product, padded to 128 kB with an HTML comment.
ROW_HTML = "<tr><td>0101.21<td>000<td>Horses<td><td>NO"
LARGE_PAGE = f"<!--{'x' * (128 << 10)}--><table>{'<tr>' * 5}{ROW_HTML}</table>".encode()


@pytest.fixture
def on_each_page(spark, tmp_path, monkeypatch):
    """Return a job runner that uses 6 MB of pages per core and fails on any batch over 3 MB."""
    page_ids = range(48 * spark.sparkContext.defaultParallelism)
    fetches = [
        (page_id, 1, "j_01.htm", timestamp_at(0), LARGE_PAGE) for page_id in page_ids
    ]
    data_dir = write_input_tables(tmp_path, tariff_pages=fetches, chapters=[])
    original_arrow_udf = F.arrow_udf

    def make_size_limited_udf(parse, return_type):
        def parse_with_size_check(batch: pa.Array) -> pa.Array:
            if batch.nbytes > 3 << 20:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            return parse(batch)

        return original_arrow_udf(parse_with_size_check, return_type)

    def run_job(job, column: str, **options) -> set:
        rows = to_sorted_tuples(
            job(spark.newSession(), data_dir, **options), "page_id", column
        )
        assert sorted(page_id for page_id, _ in rows) == list(page_ids)
        return {value for _, value in rows}

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda parse: make_size_limited_udf(parse, return_type),
    )
    return run_job


def test_page_layout_check_limits_batch_size(on_each_page):
    assert on_each_page(pages.page_layout_check, "healthy") == {True}


def test_page_decode_limits_batch_size(on_each_page):
    assert on_each_page(steps.page_decode, "html") == {LARGE_PAGE.decode()}


def test_drifted_page_recovery_limits_batch_size(on_each_page):
    assert on_each_page(pages.drifted_page_recovery, "name") == {"Horses"}


def test_mended_outlines_limits_batch_size(on_each_page):
    assert on_each_page(pages.mended_outlines, "name", include_sound_pages=True) == {
        "Horses"
    }


def test_html_table_rows_limits_batch_size(on_each_page):
    def get_last_rows(spark, data_dir):
        rows_df = pages.html_table_rows(spark, data_dir).filter("row_no = 5")
        return rows_df.withColumn("cells", F.array_join("cells", "|"))

    assert on_each_page(get_last_rows, "cells") == {"0101.21|000|Horses||NO"}


def test_page_outline_limits_batch_size(on_each_page):
    assert on_each_page(pages.page_outline, "name") == {"Horses"}


def test_outline_columns_limits_batch_size(on_each_page):
    assert on_each_page(steps.outline_columns, "unit2") == {"NO"}
