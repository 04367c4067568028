"""Decode stored tariff pages and parse them into table rows."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.session import cap_size_setting
from tariffmill.sources import markup

# Pickle the markup module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)

BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size for :func:`decode_page` and :func:`parse_page_cells`.

    A worker needs many times the batch size in memory, and a default batch has thousands of pages.
    A page larger than :data:`BATCH_BYTES` is still read whole. The setting is not restored, because
    Spark reads it only at query execution time.
    """
    cap_size_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def decode_page(content: Column) -> Column:
    """Decode page bytes as cp932, regardless of the declared charset."""

    @F.arrow_udf("string")
    def decode_pages(contents: pa.Array) -> pa.Array:
        texts = [
            None if page is None else markup.decode(page)
            for page in contents.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return decode_pages(content)


def parse_page_cells(
    content: Column, *, any_encoding: bool = False, nested: bool = True
) -> Column:
    """Parse a page into table rows, each an array of cell texts. Null content yields no rows.

    With ``any_encoding``, UTF-8 pages are also accepted. With ``nested=False``, the content of
    nested tables is excluded from the enclosing cells.
    """
    decode = markup.decode_either if any_encoding else markup.decode

    @F.arrow_udf("array<array<string>>")
    def parse_pages(contents: pa.Array) -> pa.Array:
        texts = (decode(page.as_py() or b"") for page in contents)
        tables = (
            markup.parse_table_rows(text, include_nested=nested) for text in texts
        )
        return pa.array(tables, pa.list_(pa.list_(pa.string())), size=len(contents))

    return parse_pages(content)


def explode_table_rows(pages: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode ``content`` into one row per ``tr``, with a zero-based ``row_no`` and ``cells``.

    With ``keep_empty``, a page without table rows yields one row in which both are null.
    """
    limit_arrow_batch_size(pages.sparkSession)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rows = explode(parse_page_cells(F.col("content"))).alias("row_no", "cells")
    return pages.select("*", rows).drop("content")
