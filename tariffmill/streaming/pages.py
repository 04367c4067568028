"""Streaming job that refreshes the product master from fetched tariff pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.operators.master import get_latest_masters
from tariffmill.schemas import MASTER_COLUMNS, string_columns_ddl
from tariffmill.sources.inputs import Inputs
from tariffmill.streaming.journal import register
from tariffmill.streaming.runner import each_batch, run
from tariffmill.workspace import resolve_output_dir, stage

_MASTER_SCHEMA = (
    "url string, fetched_at timestamp, page_id bigint, row_no int, "
    + string_columns_ddl(*MASTER_COLUMNS)
)


def stream_master_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``live_master/`` from each URL's latest page that contains products.

    A failed fetch therefore never erases a master, and pages older than the stored one are not
    parsed. Each batch appends rows for the URLs it updates, superseding their previous rows.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    pages = inputs.stream("tariff_pages", files_per_batch)
    key = ["url"]
    order_columns = ("fetched_at", "page_id")
    master = register(spark, f"{output_path}/live_master", _MASTER_SCHEMA, key)

    def refresh_master(batch: DataFrame, batch_id: int) -> None:
        stored_rows = master.before(batch_id, batch)
        stored_versions = stage(
            stored_rows.select(*key, F.struct(*order_columns).alias("kept")).distinct()
        )
        newer_pages = (
            batch.select(*key, *order_columns)
            .join(stored_versions, key, "left")
            .filter(F.col("kept").isNull() | (F.struct(*order_columns) > F.col("kept")))
        )
        updates = get_latest_masters(
            newer_pages.drop("kept"), key, order_columns, batch, inputs.chapters()
        )
        master.record(
            updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    run(output_path, interval, live_master=each_batch(pages, refresh_master))
    return master.read().select("url", "row_no", "page_id", *MASTER_COLUMNS)
