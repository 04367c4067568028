"""Compare each crawl's expected and fetched pages, and track page versions over time."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tariffmill.functions.codes import zero_pad_two_digits
from tariffmill.functions.urls import DEFAULT_SITE, build_chapter_url
from tariffmill.operators.groups import Groups, apply_over_groups
from tariffmill.workspace import stage

FIRST_EDITION = 2010

# The Harmonized System's chapters. Chapter 77 is reserved and has no page.
FIRST_CHAPTER = 1
LAST_CHAPTER = 97
RESERVED_CHAPTER = 77


def rejection_reason() -> Column:
    """Return the reason a crawl's edition cannot be built, or null for a valid crawl."""
    return F.when(
        F.col("edition_year") < FIRST_EDITION, f"year before {FIRST_EDITION}"
    ).when(~F.col("edition_month").between(1, 12), "month outside 1 to 12")


def rejected_crawls(crawls: DataFrame) -> DataFrame:
    """Return the invalid crawls, each with its rejection ``reason``."""
    return crawls.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def select_crawls(
    crawls: DataFrame,
    year: int | None = None,
    month: int | None = None,
    first_chapter: int | None = None,
    last_chapter: int | None = None,
    crawl_id: int | None = None,
) -> DataFrame:
    """Filter crawls by ID or edition and clamp their chapter range. ``None`` disables a filter."""
    if crawl_id is not None:
        crawls = crawls.filter(F.col("crawl_id") == crawl_id)
    if year is not None:
        if year < FIRST_EDITION:
            raise ValueError(
                f"Editions before {FIRST_EDITION} are not supported, got {year}"
            )
        crawls = crawls.filter(F.col("edition_year") == year)
    if month is not None:
        crawls = crawls.filter(F.col("edition_month") == _validate_month(month))
    return crawls.withColumns(
        {
            "first_chapter": F.greatest("first_chapter", F.lit(first_chapter)),
            "last_chapter": F.least("last_chapter", F.lit(last_chapter)),
        }
    )


def filter_by_edition_urls(crawls: DataFrame, month: int) -> DataFrame:
    """Keep crawls whose URLs match those of ``month`` in their year, whichever month they requested."""

    def first_chapter_url(edition_month: Column) -> Column:
        return build_chapter_url(
            F.col("edition_year"),
            edition_month,
            zero_pad_two_digits(F.lit(FIRST_CHAPTER)),
        )

    return crawls.filter(
        first_chapter_url(F.col("edition_month"))
        == first_chapter_url(_validate_month(month))
    )


def infer_crawls(pages: DataFrame, year: int, month: int) -> DataFrame:
    """Infer missing crawl records from pages, assuming each crawl requested the whole edition."""
    return pages.groupBy("crawl_id").agg(
        F.lit(year).alias("edition_year"),
        F.lit(month).alias("edition_month"),
        F.lit(FIRST_CHAPTER).alias("first_chapter"),
        F.lit(LAST_CHAPTER).alias("last_chapter"),
        F.min("fetched_at").alias("started_at"),
    )


def get_expected_pages(crawls: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Return one row per valid crawl and chapter in its range, with the chapter's ``url``."""
    first = F.greatest("first_chapter", F.lit(FIRST_CHAPTER))
    last = F.least("last_chapter", F.lit(LAST_CHAPTER))
    chapter_numbers = F.when(
        first <= last, F.array_remove(F.sequence(first, last), RESERVED_CHAPTER)
    )
    chapter = zero_pad_two_digits(F.col("number"))
    url = build_chapter_url(
        F.col("edition_year"), F.col("edition_month"), chapter, site
    )
    return (
        crawls.filter(rejection_reason().isNull())
        .withColumn("number", F.explode(chapter_numbers))
        .select("crawl_id", chapter.alias("chapter"), "edition_year", url.alias("url"))
    )


def select_latest_pages(
    crawls: DataFrame, pages: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Return :func:`get_expected_pages` with the last successful fetch's ``page_id``, if any."""
    latest_pages = get_expected_pages(crawls, site).join(
        _aggregate_fetches_by_url(pages), ["crawl_id", "url"], "left"
    )
    return latest_pages.select("crawl_id", "chapter", "edition_year", "url", "page_id")


def compute_crawl_coverage(
    crawls: DataFrame, pages: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Report each crawl's missing chapters and its total, failed and unexpected fetch counts."""
    url_stats = get_expected_pages(crawls, site).join(
        _aggregate_fetches_by_url(pages), ["crawl_id", "url"], "full"
    )
    crawl_stats = url_stats.groupBy("crawl_id").agg(
        F.count("chapter").alias("n_expected"),
        F.collect_list(F.when(F.col("page_id").isNull(), F.col("chapter"))).alias(
            "missing"
        ),
        F.sum("n_fetches").alias("n_fetches"),
        F.sum("n_failed").alias("n_failed"),
        F.sum(F.when(F.col("chapter").isNull(), F.col("n_fetches"))).alias("n_stray"),
    )
    return (
        crawls.join(crawl_stats, "crawl_id", "left")
        .fillna(0, ["n_expected", "n_fetches", "n_failed", "n_stray"])
        .select(
            "crawl_id",
            rejection_reason().isNull().alias("is_valid"),
            "n_expected",
            F.sort_array(F.coalesce("missing", F.array())).alias("missing_chapters"),
            "n_fetches",
            "n_failed",
            "n_stray",
        )
    )


def build_page_versions(pages: DataFrame) -> DataFrame:
    """Return one row per URL and run of consecutive successful fetches with identical content."""
    fetches = pages.filter(F.col("content").isNotNull()).select(
        "url",
        "fetched_at",
        "page_id",
        F.unhex(F.sha2("content", 256)).alias("digest"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
    )
    return apply_over_groups(
        stage(fetches), ["url"], ["fetched_at", "page_id"], _group_digest_runs
    )


def _group_digest_runs(fetches: DataFrame, urls: Groups) -> DataFrame:
    def with_next_digest(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_digest", F.lead("digest").over(window))

    is_version_end = (~F.col("digest").eqNullSafe(F.col("next_digest"))).cast("int")
    running_counts = urls.running_sums(
        urls.look_ahead(fetches, 1, with_next_digest), n_ended=is_version_end
    )
    version_no = (F.col("n_ended") - is_version_end + 1).cast("int")
    return running_counts.groupBy("url", version_no.alias("version_no")).agg(
        F.min(F.struct("fetched_at", "page_id"))["page_id"].alias("first_page_id"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("n_fetches"),
        F.max("n_bytes").alias("n_bytes"),
        F.bool_or(F.col("next_digest").isNull()).alias("is_latest"),
    )


def _validate_month(month: int) -> Column:
    if not 1 <= month <= 12:
        raise ValueError(f"The month must be 1 to 12, got {month}")
    return F.lit(month)


def _aggregate_fetches_by_url(pages: DataFrame) -> DataFrame:
    """Aggregate retries into one row per crawl and URL, without sorting or shuffling content."""
    successful_fetch = F.when(
        F.col("content").isNotNull(), F.struct("fetched_at", "page_id")
    )
    fetches = pages.select("crawl_id", "url", successful_fetch.alias("success"))
    return fetches.groupBy("crawl_id", "url").agg(
        F.max("success")["page_id"].alias("page_id"),
        F.count("*").alias("n_fetches"),
        F.count_if(F.isnull("success")).alias("n_failed"),
    )
