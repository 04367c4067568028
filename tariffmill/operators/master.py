"""Build product masters from raw tariff pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.functions.codes import chapter_of, is_ascii_code
from tariffmill.functions.text import blank_to_null
from tariffmill.functions.urls import chapter_from_url
from tariffmill.joins import join_null_safe
from tariffmill.operators.bloom import apply_bloom_filter
from tariffmill.operators.hierarchy import products
from tariffmill.operators.layout import recover_outlines
from tariffmill.operators.outline import PAGE_GROUPS, attach_chapter_labels, repair
from tariffmill.operators.whole_pages import extract_page_products
from tariffmill.schemas import MASTER_COLUMNS
from tariffmill.sources.inputs import repartition_if_needed
from tariffmill.sources.pages import limit_arrow_batch_size, parse_page_cells
from tariffmill.workspace import stage

# Number of most recent pages to parse per chapter before falling back to older ones.
INITIAL_CANDIDATES = 3

_YEAR_CHAPTER_KEY = ["edition_year", "chapter"]


def build_page_masters(
    pages_df: DataFrame, chapters_df: DataFrame, recover: bool = False
) -> DataFrame:
    """Replace each page's ``content`` with one master row per product.

    The other page columns are kept, followed by ``chapter``, ``row_no`` and the master columns.
    Malformed and duplicate codes are kept for the audit to report. With ``recover``, each page's
    layout is inferred rather than assumed to be standard, and its cells are repaired where possible.
    """
    if recover:
        products_df = products(
            repair(recover_outlines(pages_df), PAGE_GROUPS), PAGE_GROUPS
        )
    else:
        limit_arrow_batch_size(pages_df.sparkSession)
        chapter_pages_df = pages_df.withColumn(
            "chapter", chapter_from_url(F.col("url"))
        )
        products_df = extract_page_products(
            chapter_pages_df, parse_page_cells(F.col("content"))
        )
    return attach_chapter_labels(products_df, chapters_df).select(
        *pages_df.drop("content").columns, "chapter", "row_no", *MASTER_COLUMNS
    )


def crawl_masters(
    selected_df: DataFrame,
    pages_df: DataFrame,
    chapters_df: DataFrame,
    recover: bool = False,
) -> DataFrame:
    """Build the master rows of all selected pages, with their ``crawl_id`` and ``edition_year``."""
    masters_df = _build_selected_masters(
        selected_df.drop("url"), pages_df, chapters_df, recover
    )
    return masters_df.select(
        "crawl_id", "edition_year", "chapter", "row_no", *MASTER_COLUMNS
    )


def get_latest_masters(
    selected_df: DataFrame,
    keys: list[str],
    recency_cols: Sequence[str],
    pages_df: DataFrame,
    chapters_df: DataFrame,
) -> DataFrame:
    """Return each key's latest selected page that yields master rows, joined to those rows.

    Pages are ranked by ``recency_cols``. When keys have many selected pages, the most recent few
    per key are built first, and its older pages only if those yield no rows.
    """
    selected_df = stage(selected_df)
    n_selected, n_keys = selected_df.agg(
        F.count("*"), F.approx_count_distinct(F.struct(*keys))
    ).first()
    if n_selected <= 2 * INITIAL_CANDIDATES * n_keys:
        masters_df = _build_selected_masters(selected_df, pages_df, chapters_df)
    else:
        recency_rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*map(F.desc, recency_cols))
        )
        recent_df = stage(
            selected_df.withColumn("age", recency_rank)
            .filter(F.col("age") <= INITIAL_CANDIDATES)
            .drop("age")
        )
        masters_df = _build_selected_masters(recent_df, pages_df, chapters_df)
        unmatched_df = join_null_safe(
            selected_df, masters_df.select(*keys).distinct(), keys, "left_anti"
        )
        fallback_df = stage(unmatched_df.join(recent_df, "page_id", "left_anti"))
        if not fallback_df.isEmpty():
            masters_df = masters_df.unionByName(
                _build_selected_masters(fallback_df, pages_df, chapters_df)
            )

    non_empty_df = selected_df.join(
        masters_df.select("page_id").distinct(), "page_id", "left_semi"
    )
    latest_df = non_empty_df.groupBy(*keys).agg(
        F.max_by("page_id", F.struct(*recency_cols)).alias("page_id")
    )
    return masters_df.join(stage(latest_df), "page_id", "left_semi")


def merge_yearly_masters(
    crawls_df: DataFrame,
    selected_df: DataFrame,
    pages_df: DataFrame,
    chapters_df: DataFrame,
) -> DataFrame:
    """Build one master per year, taking each chapter from the latest crawl with rows for it."""
    matched_df = selected_df.select("page_id", "crawl_id", *_YEAR_CHAPTER_KEY).dropna(
        subset="page_id"
    )
    timestamped_df = matched_df.join(
        crawls_df.select("crawl_id", "started_at"), "crawl_id"
    )
    return get_latest_masters(
        timestamped_df,
        _YEAR_CHAPTER_KEY,
        ("started_at", "crawl_id"),
        pages_df,
        chapters_df,
    )


def detect_drift(built_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return well-formed codes on which built and stored masters differ, within built chapters."""
    built_chapters_df = built_df.select(*_YEAR_CHAPTER_KEY).distinct()
    stored_df = stored_df.withColumn("chapter", chapter_of("hs_code"))
    stored_df = stored_df.join(built_chapters_df, _YEAR_CHAPTER_KEY, "left_semi")
    join_keys = [*_YEAR_CHAPTER_KEY, "hs_code"]

    def aggregate_by_code(master_df: DataFrame, side: str) -> DataFrame:
        return (
            master_df.filter(is_ascii_code(F.col("hs_code")))
            .groupBy(*join_keys)
            .agg(
                F.count("*").alias(f"n_{side}"),
                F.max(blank_to_null(F.col("unit2"))).alias(f"{side}_unit"),
            )
        )

    finding = (
        F.when(F.col("n_stored") == 0, "only_built")
        .when(F.col("n_built") == 0, "only_stored")
        .when(F.greatest("n_built", "n_stored") > 1, "repeated")
        .when(~F.col("built_unit").eqNullSafe(F.col("stored_unit")), "unit_differs")
    )
    return (
        aggregate_by_code(built_df, "built")
        .join(aggregate_by_code(stored_df, "stored"), join_keys, "full")
        .fillna(0, ["n_built", "n_stored"])
        .select(*join_keys, "n_built", "n_stored", finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )


def _build_selected_masters(
    selected_df: DataFrame,
    pages_df: DataFrame,
    chapters_df: DataFrame,
    recover: bool = False,
) -> DataFrame:
    """Join selected pages to their master rows. A Bloom filter skips nearly all other pages."""
    candidate_pages_df = apply_bloom_filter(
        pages_df.select("page_id", "url", "content"), selected_df, "page_id"
    )
    masters_df = build_page_masters(
        repartition_if_needed(candidate_pages_df, "page_id"), chapters_df, recover
    )
    return stage(masters_df.drop("url").join(selected_df.drop("chapter"), "page_id"))
