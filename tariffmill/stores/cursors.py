"""A persistent index of pagination cursors, for resolving cursor chains without reading bodies."""

from collections.abc import Collection
from contextlib import AbstractContextManager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmill.operators import chains
from tariffmill.operators.bloom import apply_bloom_filter
from tariffmill.schemas import DATASET_PERIOD_KEY, PERIOD_KEY, PULL_KEY, PULL_SCHEMA
from tariffmill.session import meanwhile
from tariffmill.sinks.tables import Partition, Table, partition_filter
from tariffmill.sources import responses as bodies
from tariffmill.sources.inputs import Inputs, repartition_if_needed
from tariffmill.workspace import stage

_FETCH_COLUMNS = ["response_id", *PULL_KEY, "start_position", "fetched_at"]
_INDEX_COLUMNS = [*_FETCH_COLUMNS, "next_position", "has_data"]
_INDEX_SCHEMA = (
    f"response_id bigint, {PULL_SCHEMA}, start_position bigint, fetched_at timestamp, "
    "next_position bigint, has_data boolean"
)


class ReadResult(NamedTuple):
    """The resolved cursor chains (``followed``) and the ``rows`` of their current pages.

    ``parsed`` also includes the rows of other new pages, and is cheaper to sample.
    """

    followed: chains.Chains
    rows: DataFrame
    parsed: DataFrame


class CursorIndex:
    """An append-only index of ``next_position`` and ``has_data`` for each response already read.

    Stored responses are immutable, so the id, position and fetch time identify a body. Entries for
    deleted or refetched responses are ignored, and unindexed responses are read from the source,
    so a stale or incomplete index never affects correctness.
    """

    def __init__(self, inputs: Inputs, folder: str):
        self._inputs = inputs
        self._entries = Table(inputs.spark, f"{folder}/page_cursors", _INDEX_SCHEMA)

    def update(self, periods: Collection[Partition] | None = None) -> DataFrame:
        """Index new responses and return both the existing and the new entries."""
        responses = self._inputs.responses(periods)
        indexed, unindexed = self._look_up(responses, periods)
        candidates = chains.with_cursors(
            apply_bloom_filter(responses, unindexed, "response_id")
        )
        new_entries = stage(
            candidates.select(_INDEX_COLUMNS).join(unindexed, "response_id", "semi")
        )
        self._add(new_entries)
        return indexed.unionByName(new_entries)

    def read(self, periods: Collection[Partition] | None = None) -> ReadResult:
        """Resolve cursor chains for ``periods`` (default: all) and parse their current pages.

        Bodies are scanned once and are never parsed twice or shuffled for a join. If a dataset and
        month has no new pages, the index identifies its current pages and almost all others are
        skipped. A new page can complete or invalidate a pull, so its dataset and month is parsed in full.
        """
        responses = self._inputs.responses(periods)
        if not self._entries.exists():
            lines = _parse_lines_with_cursors(responses)
            new_entries = lines.filter(bodies.is_sentinel()).select(_INDEX_COLUMNS)
            with self._adding(new_entries):
                return _build_read_result(
                    chains.resolve_cursor_chains(new_entries), lines
                )

        indexed, unindexed = self._look_up(responses, periods)
        affected_keys = unindexed.select(*DATASET_PERIOD_KEY).distinct()
        affected, unaffected = (
            indexed.join(affected_keys, affected_keys.columns, how)
            for how in ("semi", "anti")
        )
        unaffected_chains = chains.resolve_cursor_chains(unaffected)
        pages_to_parse = (
            unindexed,
            affected.filter("has_data"),
            unaffected_chains.current_pages(),
        )
        response_ids = reduce(
            DataFrame.unionByName,
            (pages.select("response_id") for pages in pages_to_parse),
        )
        lines = _parse_lines_with_cursors(
            apply_bloom_filter(responses, response_ids, "response_id")
        )
        new_entries = (
            lines.filter(bodies.is_sentinel())
            .select(_INDEX_COLUMNS)
            .join(unindexed, "response_id", "semi")
        )
        with self._adding(new_entries):
            return _build_read_result(
                unaffected_chains.union(
                    chains.resolve_cursor_chains(new_entries.unionByName(affected))
                ),
                lines,
            )

    def _look_up(
        self, responses: DataFrame, periods: Collection[Partition] | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the entries of indexed responses and the fetch metadata of unindexed ones."""
        entries = self._entries.read()
        if periods is not None:
            entries = entries.filter(partition_filter(PERIOD_KEY, periods))
        joined = stage(
            responses.select(_FETCH_COLUMNS).join(
                entries.distinct(), _FETCH_COLUMNS, "left"
            )
        )
        is_new = F.col("has_data").isNull()
        return joined.filter(~is_new), joined.filter(is_new).select(_FETCH_COLUMNS)

    def _add(self, entries: DataFrame) -> None:
        if not entries.isEmpty():
            self._entries.append(entries)

    def _adding(self, entries: DataFrame) -> AbstractContextManager[None]:
        return meanwhile(self._inputs.spark, lambda: self._add(entries))


def _parse_lines_with_cursors(responses: DataFrame) -> DataFrame:
    """Parse each response into its data rows plus a sentinel row holding its cursor."""
    return stage(
        bodies.parse_rows_with_sentinels(
            chains.with_cursors(repartition_if_needed(responses, "response_id"))
        )
    )


def _build_read_result(resolved_chains: chains.Chains, lines: DataFrame) -> ReadResult:
    parsed = lines.filter(~bodies.is_sentinel()).select(bodies.ROW_COLUMNS)
    current_ids = resolved_chains.current_pages().select("response_id")
    return ReadResult(
        resolved_chains, parsed.join(current_ids, "response_id", "left_semi"), parsed
    )
