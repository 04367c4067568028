"""Resolve the pagination cursor chains of the statistics service.

A *pull* is one attempt to fetch all pages of a dataset and period. Its pages form a chain that
starts at position 1, each pointing to the position of the next. If a position was fetched more
than once, the latest response is used. A pull is

* ``complete`` if the chain ends on a page that has data and no further cursor,
* ``empty`` if the first page has no data, and
* ``broken`` if a page is missing, a later page has no data, or the chain contains a cycle.

The pages of the latest complete pull of a dataset and period are *current*. Facts are built only
from current pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.periods import time_code
from tariffmill.functions.text import is_true
from tariffmill.joins import join_null_safe
from tariffmill.operators.bloom import apply_bloom_filter
from tariffmill.operators.groups import find_large_groups, max_group_rows
from tariffmill.operators.vintages import FIRST_PULL, get_latest_pulls
from tariffmill.schemas import DATASET_PERIOD_KEY, PULL_KEY
from tariffmill.sources import responses as bodies
from tariffmill.sources.inputs import repartition_if_needed
from tariffmill.sources.responses import FIRST_POSITION
from tariffmill.workspace import stage, stage_with_cleanup

COMPLETE = "complete"
EMPTY = "empty"
BROKEN = "broken"

# Pulls with more responses than this are traversed with joins instead of collected into one row.
MAX_COLLECTED_PAGES = 1024

_POSITION_KEY = [*PULL_KEY, "start_position"]


@dataclass(frozen=True)
class Chains:
    """The resolved cursor chains of all pulls.

    ``pages`` holds the input cursors with their ``page_no``, null unless the chain visits them.
    ``pulls`` has one row per pull: ``pull_status``, the ``n_pages`` visited and ``stopped_at``,
    the position at which a broken chain failed.
    """

    pages: DataFrame
    pulls: DataFrame

    def union(self, other: "Chains") -> "Chains":
        """Union these chains with those of other datasets and periods."""
        return Chains(
            self.pages.unionByName(other.pages), self.pulls.unionByName(other.pulls)
        )

    def current_pulls(self) -> DataFrame:
        """Return the latest complete pull of each dataset and period that has one."""
        return get_latest_pulls(
            self.pages.filter(F.col("page_no").isNotNull() & _is_last_page())
        )

    def current_pages(self) -> DataFrame:
        """Return the visited pages of :meth:`current_pulls`."""
        visited = self.pages.filter(F.col("page_no").isNotNull())
        return join_null_safe(visited, self.current_pulls(), PULL_KEY, "left_semi")

    def marked_pages(self) -> DataFrame:
        """Return all pages with their ``pull_status`` and an ``is_current`` flag."""
        current = self.current_pulls().withColumn("is_current", F.lit(True))
        statuses = self.pulls.select(*PULL_KEY, "pull_status").join(
            current, list(PULL_KEY), "left"
        )
        is_current = is_true(F.col("is_current")) & F.col("page_no").isNotNull()
        return self.pages.join(stage(statuses), list(PULL_KEY)).withColumn(
            "is_current", is_current
        )

    def broken_pulls(self) -> DataFrame:
        """Return the pulls whose chain is broken."""
        return self.pulls.filter(F.col("pull_status") == BROKEN)

    def unloaded(self, expected_periods: DataFrame) -> DataFrame:
        """Return the empty and broken pulls, plus the ``expected_periods`` that have no pull."""
        unfetched = expected_periods.join(
            self.pages, list(DATASET_PERIOD_KEY), "left_anti"
        )
        return self.pulls.filter(F.col("pull_status") != COMPLETE).unionByName(
            unfetched.withColumn("pull_status", F.lit("not fetched")),
            allowMissingColumns=True,
        )


def with_cursors(responses: DataFrame) -> DataFrame:
    """Add the pagination fields ``next_position`` and ``has_data``, parsed from each body."""
    body = F.col("body")
    return responses.withColumns(
        {"next_position": bodies.next_position(body), "has_data": bodies.has_data(body)}
    )


def resolve_response_chains(responses: DataFrame) -> Chains:
    """Resolve chains from raw responses. Each body is read once and never shuffled."""
    return resolve_cursor_chains(with_cursors(responses).drop("body"))


def resolve_cursor_chains(cursors: DataFrame) -> Chains:
    """Resolve chains from the output of :func:`with_cursors`."""
    spark = cursors.sparkSession
    long_pulls = find_large_groups(
        cursors, PULL_KEY, min(MAX_COLLECTED_PAGES, max_group_rows(spark))
    )

    def traverse_by_pull_size() -> DataFrame:
        staged_cursors = stage(cursors)
        long_pull_keys = stage(long_pulls)
        short_cursors, long_cursors = (
            staged_cursors.join(long_pull_keys, list(PULL_KEY), how)
            for how in ("anti", "semi")
        )
        page_numbers = _traverse_by_pointer_jumping(
            stage(_build_page_links(long_cursors))
        )
        return _traverse_collected(short_cursors).unionByName(
            long_cursors.join(page_numbers, "response_id", "left")
        )

    all_short = long_pulls.isEmpty()
    pages = (
        stage(_traverse_collected(cursors))
        if all_short
        else stage_with_cleanup(spark, traverse_by_pull_size)
    )
    return Chains(pages, _get_pull_outcomes(pages))


def parse_page_observations(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Parse the observations from a subset of :attr:`Chains.pages`, such as the current pages.

    Bodies are parsed before the join, and a Bloom filter skips almost all those of other pages.
    """
    response_ids = pages.select("response_id")
    candidates = repartition_if_needed(
        apply_bloom_filter(responses, response_ids, "response_id"), "response_id"
    )
    return bodies.response_rows(candidates).join(response_ids, "response_id")


def reconcile_row_counts(responses: DataFrame) -> DataFrame:
    """Compare each complete pull's row count with the total declared on its first page."""
    body = F.col("body")
    chains = resolve_response_chains(
        responses.withColumns(
            {
                "n_rows": bodies.row_count(body),
                "n_announced": bodies.declared_row_count(body),
            }
        )
    )
    totals = (
        chains.pages.filter(F.col("page_no").isNotNull())
        .groupBy(*PULL_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min_by("n_announced", "page_no").alias("n_announced"),
        )
    )
    counts_match = F.col("n_rows").eqNullSafe(F.col("n_announced"))
    return (
        chains.pulls.filter(F.col("pull_status") == COMPLETE)
        .join(totals, list(PULL_KEY))
        .select(
            *PULL_KEY,
            "n_pages",
            "n_rows",
            "n_announced",
            counts_match.alias("balanced"),
        )
    )


def compute_period_coverage(
    listed_periods: DataFrame, chains: Chains, observations: DataFrame
) -> DataFrame:
    """Report whether each dataset and period is listed, what has landed, and if it needs a fetch."""
    key = list(DATASET_PERIOD_KEY)
    observation_counts = observations.groupBy(*key).agg(
        F.count("*").alias("n_observations")
    )
    pull_stats = chains.pulls.groupBy(*key).agg(
        F.count("*").alias("n_pulls"),
        F.max(F.when(F.col("pull_status") == COMPLETE, F.col("pull_no"))).alias(
            "current_pull"
        ),
        F.max_by("pull_status", "pull_no").alias("last_status"),
    )
    is_missing_or_broken = F.col("last_status").isNull() | (
        F.col("last_status") == BROKEN
    )
    return (
        listed_periods.withColumn("listed", F.lit(True))
        .join(observation_counts, key, "full")
        .join(pull_stats, key, "full")
        .fillna({"listed": False, "n_observations": 0, "n_pulls": 0})
        .withColumn(
            "needs_fetch",
            F.col("listed") & (F.col("n_observations") == 0) & is_missing_or_broken,
        )
    )


def build_next_requests(
    coverage: DataFrame, chains: Chains, month_codes: DataFrame
) -> DataFrame:
    """Build the next request for each :func:`compute_period_coverage` row that needs a fetch.

    A broken pull resumes where its chain stopped, so earlier pages need not be fetched again.
    A month that was never pulled starts its first pull at the first position.
    """
    pending_periods = coverage.filter("needs_fetch").select(*DATASET_PERIOD_KEY)
    latest_pulls = chains.pulls.groupBy(*DATASET_PERIOD_KEY).agg(
        F.max("pull_no").alias("pull_no"),
        F.max_by("stopped_at", "pull_no").alias("start_position"),
    )
    month = F.col("month_key").try_cast("int").alias("period_month")
    time_code_col = time_code(F.col("period_year")).alias("time_code")
    return (
        pending_periods.join(latest_pulls, list(DATASET_PERIOD_KEY), "left")
        .fillna({"pull_no": FIRST_PULL, "start_position": FIRST_POSITION})
        .join(month_codes.select(month, "measure_codes"), "period_month")
        .select(*PULL_KEY, "start_position", time_code_col, "measure_codes")
    )


def _build_page_links(cursors: DataFrame) -> DataFrame:
    """Return the latest response at each position and the ``target`` it links to, if any."""
    response = F.struct("fetched_at", "response_id", "next_position", "has_data")
    latest = cursors.groupBy(*_POSITION_KEY).agg(F.max(response).alias("latest"))
    return latest.select(*_POSITION_KEY, "latest.response_id", _target(F.col("latest")))


def _target(page: Column) -> Column:
    has_next_page = page["has_data"] & (page["next_position"] > FIRST_POSITION)
    return F.when(has_next_page, page["next_position"]).alias("target")


def _traverse_collected(cursors: DataFrame) -> DataFrame:
    """Add ``page_no`` to the cursors by collecting each pull into one row and traversing it."""
    sort_columns = ("start_position", "fetched_at", "response_id")
    response = F.struct(*sort_columns, *cursors.drop(*PULL_KEY, *sort_columns).columns)
    pulls = cursors.groupBy(*PULL_KEY).agg(
        F.sort_array(F.collect_list(response)).alias("responses")
    )

    def is_latest(page: Column, index: Column) -> Column:
        return ~page["start_position"].eqNullSafe(
            F.get("responses", index + 1)["start_position"]
        )

    def to_link_entry(page: Column) -> Column:
        link = F.struct(page["response_id"].alias("response_id"), _target(page))
        return F.struct(page["start_position"], link)

    def build_path(links: Column) -> Column:
        def append_next_page(path: Column, _: Column) -> Column:
            page = F.try_element_at(links, F.try_element_at(path, F.lit(-1))["target"])
            is_unvisited = page.isNotNull() & ~F.array_contains(path, page)
            return F.when(is_unvisited, F.array_append(path, page)).otherwise(path)

        initial_path = F.array(
            F.try_element_at(links, F.lit(FIRST_POSITION).cast("bigint"))
        )
        return F.aggregate(F.map_keys(links), initial_path, append_next_page)[
            "response_id"
        ]

    links = F.map_from_entries(
        F.transform(F.filter("responses", is_latest), to_link_entry)
    )
    # Single-element arrays make Spark evaluate the links and path once per pull, not per page.
    traversed = pulls.withColumn(
        "path", F.explode(F.transform(F.array(links), build_path))
    )
    page_no = F.nullifzero(F.array_position("path", F.col("response_id"))).cast("int")
    pages = traversed.select(*PULL_KEY, "path", F.inline("responses"))
    return pages.select(*cursors.columns, page_no.alias("page_no"))


def _traverse_by_pointer_jumping(links: DataFrame) -> DataFrame:
    """Find ``response_id`` and ``page_no`` of the visited pages of long pulls by pointer jumping.

    ``jumps`` maps each position to the one ``stride`` pages ahead. Applying it to the first
    ``stride`` pages finds the next ``stride``, so ``n`` pages take ``log2(n)`` iterations.
    """
    first_pages = links.filter(F.col("start_position") == FIRST_POSITION)
    visited = first_pages.select(*_POSITION_KEY, F.lit(1).alias("page_no"))
    jumps = links.filter(F.col("target").isNotNull()).select(*_POSITION_KEY, "target")
    target_position = F.col("target").alias("start_position")
    stride = 1
    while not visited.filter(F.col("page_no") == stride).isEmpty():
        next_pages = visited.join(jumps, _POSITION_KEY).select(
            *PULL_KEY, target_position, (F.col("page_no") + stride).alias("page_no")
        )
        # A position revisited through a cycle keeps the page number of its first visit.
        visits_by_position = visited.unionByName(next_pages).groupBy(*_POSITION_KEY)
        visited = stage(visits_by_position.agg(F.min("page_no").alias("page_no")))
        first_hops = jumps.select(
            *PULL_KEY, F.col("start_position").alias("origin"), target_position
        )
        doubled_jumps = first_hops.join(jumps, _POSITION_KEY)
        jumps = stage(
            doubled_jumps.select(
                *PULL_KEY, F.col("origin").alias("start_position"), "target"
            )
        )
        stride *= 2
    return visited.join(links, _POSITION_KEY).select("response_id", "page_no")


def _is_last_page() -> Column:
    return F.col("has_data") & (F.col("next_position") <= FIRST_POSITION)


def _get_pull_outcomes(pages: DataFrame) -> DataFrame:
    """Derive each pull's status from its last visited page."""
    last_page_aggs = (
        F.max_by(column, "page_no").alias(column)
        for column in ("start_position", "next_position", "has_data")
    )
    last_pages = pages.groupBy(*PULL_KEY).agg(
        F.count("page_no").alias("n_pages"), *last_page_aggs
    )
    has_data = F.col("has_data")
    status = (
        F.when(_is_last_page(), COMPLETE)
        .when(~has_data & (F.col("start_position") == FIRST_POSITION), EMPTY)
        .otherwise(BROKEN)
    )
    expected_position = F.when(has_data, F.col("next_position")).otherwise(
        F.col("start_position")
    )
    failed_position = F.coalesce(expected_position, F.lit(FIRST_POSITION))
    return last_pages.select(
        *PULL_KEY,
        status.alias("pull_status"),
        "n_pages",
        F.when(status == BROKEN, failed_position).alias("stopped_at"),
    )
