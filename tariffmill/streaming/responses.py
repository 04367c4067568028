"""Streaming jobs that parse raw responses on arrival and publish facts as pulls complete."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.functions.measures import AMOUNT, SECOND_QUANTITY, extract_measure
from tariffmill.functions.text import is_true
from tariffmill.joins import join_null_safe
from tariffmill.operators import chains
from tariffmill.operators.facts import Lookups, build_facts
from tariffmill.schemas import (
    DATASET_PERIOD_KEY,
    FACT_SCHEMA,
    PERIOD_KEY,
    PULL_KEY,
    PULL_SCHEMA,
    RESPONSE_HEADERS,
    string_columns_ddl,
)
from tariffmill.sinks.tables import Table, list_partitions
from tariffmill.sources.inputs import Inputs, repartition_if_needed
from tariffmill.sources.responses import (
    ROW_COLUMNS,
    has_data_marker,
    is_sentinel,
    filter_malformed_lines,
    parse_lines,
    parse_rows_with_sentinels,
    filter_valid_rows,
)
from tariffmill.streaming.journal import Journal
from tariffmill.streaming.runner import each_batch, run
from tariffmill.workspace import resolve_output_dir, stage

# Minimum buckets per month. Facts are bucketed by dataset, and each bucket is rewritten separately.
MIN_BUCKETS = 8

_SENTINEL_SCHEMA = f"response_id bigint, {PULL_SCHEMA}, lacks_marker boolean"
_LINE_SCHEMA = f"response_id bigint, line_no int, {PULL_SCHEMA}"
_BUFFERED_LINE_SCHEMA = (
    f"{_LINE_SCHEMA}, start_position bigint, fetched_at timestamp, next_position bigint, "
    f"has_data boolean, {string_columns_ddl(*RESPONSE_HEADERS)}"
)


def open_ingest_journals(spark: SparkSession, folder: str) -> dict[str, Journal]:
    """Open the journals of :func:`stream_response_ingest`. Parsed rows are partitioned by month."""
    layouts = {
        "response_rows": (
            f"{_LINE_SCHEMA}, {string_columns_ddl(*RESPONSE_HEADERS)}",
            PERIOD_KEY,
        ),
        "quarantined_lines": (f"{_LINE_SCHEMA}, line string", ()),
        "receipts": (_SENTINEL_SCHEMA, ()),
    }
    return {
        name: Journal(
            spark,
            f"{folder}/{name}",
            schema,
            PERIOD_KEY,
            partition_by=partition_columns,
        )
        for name, (schema, partition_columns) in layouts.items()
    }


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append the rows of incoming responses to ``response_rows/``, and return counts per pull.

    Lines with unbalanced quotes go to ``quarantined_lines/``, and ``receipts/`` records every
    response. All three are journals, which are compacted as they grow and are safe to replay. Read
    them through :func:`open_ingest_journals`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    responses = Inputs(spark, data_dir).stream("stat_responses", files_per_batch)
    journals = open_ingest_journals(spark, output_path)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = stage(parse_lines(batch))
        receipts = batch.withColumn("lacks_marker", ~has_data_marker(F.col("body")))
        with (
            journals["receipts"].recording(receipts, batch_id),
            journals["quarantined_lines"].recording(
                filter_malformed_lines(parsed), batch_id
            ),
        ):
            journals["response_rows"].record(filter_valid_rows(parsed), batch_id)

    run(output_path, interval, ingest=each_batch(responses, ingest_batch))

    def count_by_pull(journal_name: str, **count_exprs: Column) -> DataFrame:
        df = journals[journal_name].read()
        return df.groupBy(*PULL_KEY).agg(
            *(expr.alias(alias) for alias, expr in count_exprs.items())
        )

    return (
        count_by_pull(
            "receipts",
            n_responses=F.count("*"),
            n_without_marker=F.count_if("lacks_marker"),
        )
        .join(
            count_by_pull("response_rows", n_rows=F.count("*")), list(PULL_KEY), "left"
        )
        .join(
            count_by_pull("quarantined_lines", n_quarantined=F.count("*")),
            list(PULL_KEY),
            "left",
        )
        .fillna(0, ["n_rows", "n_quarantined"])
    )


def held_pages(spark: SparkSession, folder: str) -> Journal:
    """Open the journal in which :func:`stream_trade_publish` buffers sentinel and measure rows."""
    return Journal(
        spark,
        f"{folder}/held_pages",
        _BUFFERED_LINE_SCHEMA,
        DATASET_PERIOD_KEY,
        _drop_superseded_lines,
    )


def stream_trade_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    bucket_rows: int = 1_000_000,
) -> DataFrame:
    """Maintain ``live_facts/`` from the latest complete pull of each dataset and month.

    Each response body is parsed once, on arrival, and then discarded. Its cursor and the rows that
    can produce facts are buffered in ``held_pages/`` until their cursor chain is complete. A
    dataset's month is rewritten only when its current pages change. That includes a late retry
    that breaks their chain, so older pulls are retained; a page superseded by a retry is dropped
    at the next journal compaction.

    A month gets more buckets as it grows, about one per ``bucket_rows`` facts. A revision rewrites
    only its dataset's old and new buckets, so its cost does not scale with the size of the month.
    ``bucket_rows`` may change between runs.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    responses = inputs.stream("stat_responses", files_per_batch)
    journal = held_pages(spark, output_path)
    schema = f"{FACT_SCHEMA}, pull_no int, bucket int"
    fact_table = Table(
        spark, f"{output_path}/live_facts", schema, (*PERIOD_KEY, "bucket")
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch_keys = batch.select(*DATASET_PERIOD_KEY).distinct()
        published_facts = fact_table.read(list_partitions(batch, PERIOD_KEY))
        pull_buckets = published_facts.select(*PULL_KEY, "bucket").distinct()
        published_pulls = stage(
            join_null_safe(pull_buckets, batch_keys, DATASET_PERIOD_KEY, "left_semi")
        )
        new_lines = stage(_extract_lines_to_buffer(batch))
        all_lines = new_lines.withColumn("is_new", F.lit(True)).unionByName(
            journal.before(batch_id, batch).withColumn("is_new", F.lit(False))
        )
        with journal.recording(new_lines, batch_id):
            cursors = all_lines.filter(is_sentinel()).drop("line_no", *RESPONSE_HEADERS)
            current_pages = chains.resolve_cursor_chains(cursors).current_pages()
            changed_months = stage(_find_changed_months(current_pages, published_pulls))
            pages_to_publish = stage(
                current_pages.join(
                    changed_months, list(DATASET_PERIOD_KEY), "left_semi"
                )
            )
            buffered_rows = all_lines.filter(~is_sentinel()).select(ROW_COLUMNS)
            rows_to_publish = stage(
                buffered_rows.join(pages_to_publish, "response_id", "left_semi")
            )
            facts = build_facts(rows_to_publish, Lookups.read(inputs), ["pull_no"])
            bucket_counts = stage(
                _compute_bucket_counts(published_facts, rows_to_publish, bucket_rows)
            )
            stale_keys = published_pulls.join(
                changed_months, list(DATASET_PERIOD_KEY), "left_semi"
            ).drop("pull_no")
            keys_to_replace = stale_keys.unionByName(
                _assign_buckets(changed_months, bucket_counts)
            )
            fact_table.replace_keys(
                keys_to_replace, _assign_buckets(facts, bucket_counts)
            )

    run(output_path, interval, live_facts=each_batch(responses, publish_batch))
    return fact_table.read().drop("bucket")


def _compute_bucket_counts(
    published_facts: DataFrame, new_rows: DataFrame, bucket_rows: int
) -> DataFrame:
    """Compute each month's ``n_buckets`` from its published facts plus one fact per two new rows.

    The count is a power of two, so a dataset changes bucket only if its month's bucket count has
    doubled since it was written.
    """
    existing = published_facts.select(*PERIOD_KEY, F.lit(1.0).alias("n_facts"))
    incoming = new_rows.select(*PERIOD_KEY, F.lit(0.5).alias("n_facts"))
    required_buckets = F.greatest(F.sum("n_facts") / bucket_rows, F.lit(MIN_BUCKETS))
    n_buckets = (
        F.pow(2, F.ceil(F.log2(required_buckets))).cast("int").alias("n_buckets")
    )
    return existing.unionByName(incoming).groupBy(*PERIOD_KEY).agg(n_buckets)


def _assign_buckets(df: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64("dataset_id"), "n_buckets").cast("int")
    return (
        df.join(bucket_counts, list(PERIOD_KEY))
        .withColumn("bucket", bucket)
        .drop("n_buckets")
    )


def _extract_lines_to_buffer(responses: DataFrame) -> DataFrame:
    """Extract the sentinel, amount and second-quantity rows, which lookup changes cannot affect."""
    lines = parse_rows_with_sentinels(
        chains.with_cursors(repartition_if_needed(responses, "response_id"))
    )
    is_pairable = extract_measure(F.col("measure_label")).isin(AMOUNT, SECOND_QUANTITY)
    # With ``inline`` each line is split once. A filter would split it again for the predicate.
    return lines.select(
        F.inline(F.when(is_sentinel() | is_pairable, F.array(F.struct("*"))))
    )


def _drop_superseded_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest response's lines per pull and position. Older ones can never be current."""
    by_position = lines.filter(is_sentinel()).groupBy(*PULL_KEY, "start_position")
    latest = by_position.agg(
        F.max(F.struct("fetched_at", "response_id")).alias("latest")
    )
    return lines.join(latest.select("latest.response_id"), "response_id", "left_semi")


def _find_changed_months(current_pages: DataFrame, published: DataFrame) -> DataFrame:
    """Return the datasets and periods whose published facts do not match their current pages."""
    current_pulls = current_pages.groupBy(*PULL_KEY).agg(
        F.bool_or("is_new").alias("has_new_page")
    )
    published_pulls = (
        published.select(*PULL_KEY).distinct().withColumn("is_published", F.lit(True))
    )
    is_unchanged = is_true(F.col("is_published") & ~F.col("has_new_page"))
    joined = current_pulls.join(published_pulls, list(PULL_KEY), "full")
    return joined.filter(~is_unchanged).select(*DATASET_PERIOD_KEY).distinct()
