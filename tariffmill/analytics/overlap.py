"""Pairwise overlap between members, computed as a tiled sparse matrix product."""

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmill.workspace import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_MEMBERS = 1500
TILE_ROWS = 1_000_000
PAIRS_PER_BATCH = 50_000

# Replaces a null scope in the Python workers, where NaN != NaN. Outside the 32-bit int range.
_NULL_SCOPE_SENTINEL = 1 << 32
_TILE_KEYS = ["scope", "shard", "low_block", "high_block"]


def compute_pairwise_overlaps(
    entries: DataFrame, tile_members: int = TILE_MEMBERS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Count the shared items of each member pair in a scope and sum their minimum weights.

    ``entries`` has one row per ``scope`` (int), ``item`` and ``member`` (non-null strings), with a
    ``weight``. The result has ``scope``, ``member_a`` < ``member_b``, ``n_common`` and ``overlap``
    for each pair that shares at least one item.

    A self-join on ``item`` would produce one row per item and member pair. Instead, members are
    hashed into blocks and items into shards. A task processes a tile (one shard of a pair of
    blocks), accumulates its items in a matrix of bounded size, and emits each pair at most once per
    tile. This spreads skewed items with many members across many tasks. Input and output are
    streamed in batches, so the matrix is the only state a worker retains.
    """
    entries = stage(
        entries.select("scope", "item", "member", F.col("weight").cast("double"))
    )
    scope_sizes = entries.groupBy("scope").agg(
        F.approx_count_distinct("member").alias("n_members"),
        F.count("*").alias("n_rows"),
    )
    size_stats = scope_sizes.agg(F.max("n_members"), F.max("n_rows"), F.sum("n_rows"))
    max_members, max_rows, total_rows = size_stats.first()
    n_blocks = max(2, math.ceil((max_members or 0) / tile_members))
    # Shard the largest scope across at least its share of the cores, so no task receives all rows.
    n_cores = max(2, entries.sparkSession.sparkContext.defaultParallelism)
    rows_per_shard = min(n_blocks * tile_rows, (total_rows or 1) / n_cores)
    n_shards = max(1, math.ceil((max_rows or 0) / rows_per_shard))

    tiles = (
        entries.withColumn("block", F.pmod(F.xxhash64("member"), n_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .select(
            F.coalesce("scope", F.lit(_NULL_SCOPE_SENTINEL)).alias("scope"),
            *entries.drop("scope").columns,
            "block",
            F.pmod(F.xxhash64("item"), n_shards).alias("shard"),
            F.least("block", "other_block").alias("low_block"),
            F.greatest("block", "other_block").alias("high_block"),
        )
    )
    n_partitions = max(n_cores, math.ceil((total_rows or 0) * n_blocks / TILE_ROWS))
    sorted_tiles = tiles.repartition(n_partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "item", "block", "member"
    )
    schema = "scope bigint, one string, other string, n_common bigint, overlap double"
    scope = F.nullif("scope", F.lit(_NULL_SCOPE_SENTINEL)).cast("int")
    member_a = F.least("one", "other")
    member_b = F.greatest("one", "other")
    return (
        sorted_tiles.mapInPandas(add_up_tiles, schema)
        .groupBy(
            scope.alias("scope"), member_a.alias("member_a"), member_b.alias("member_b")
        )
        .agg(F.sum("n_common").alias("n_common"), F.sum("overlap").alias("overlap"))
    )


def add_up_tiles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each tile's pair aggregates. Rows must be sorted by tile, item, block and member."""
    for tile_key, chunks in groupby(
        _rebatch_by_item(batches), key=lambda chunk: chunk[0]
    ):
        yield from _aggregate_tile(tile_key, (rows for _, rows in chunks))


def _rebatch_by_item(
    batches: Iterable[pd.DataFrame],
) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Split each batch by tile, buffering its last item in case it continues in the next batch."""
    buffered = None
    for batch in batches:
        rows = pd.concat([buffered, batch], ignore_index=True)
        item_keys = rows[[*_TILE_KEYS, "item"]]
        is_last_item = (item_keys == item_keys.iloc[-1]).all(axis="columns")
        buffered = rows[is_last_item]
        yield from rows[~is_last_item].groupby(_TILE_KEYS, sort=False)
    if buffered is not None:
        yield from buffered.groupby(_TILE_KEYS, sort=False)


def _aggregate_tile(
    tile_key: tuple, chunks: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Accumulate pair totals in matrices indexed by (low-block member, high-block member)."""
    scope, _, low_block, high_block = tile_key
    members_by_block = {
        block_id: np.empty(0, dtype=object) for block_id in (low_block, high_block)
    }
    n_common = np.zeros((0, 0), dtype=np.int64)
    overlap = np.zeros((0, 0))
    for rows in chunks:
        item_idx, _ = pd.factorize(rows["item"])
        block = rows["block"].to_numpy()
        weight = rows["weight"].to_numpy()
        member_idx = np.empty(len(rows), dtype=np.int64)
        for block_id, seen_members in members_by_block.items():
            chunk_members = rows["member"].to_numpy()[block == block_id]
            indices, members_by_block[block_id] = pd.factorize(
                np.concatenate([seen_members, chunk_members])
            )
            member_idx[block == block_id] = indices[len(seen_members) :]
        height = len(members_by_block[low_block])
        width = len(members_by_block[high_block])
        if (height, width) != overlap.shape:
            padding = [(0, height - overlap.shape[0]), (0, width - overlap.shape[1])]
            n_common = np.pad(n_common, padding)
            overlap = np.pad(overlap, padding)
        # Each pass pairs every row with the row ``offset`` positions later within the same item.
        left = np.arange(len(item_idx))
        rows_after = np.searchsorted(item_idx, item_idx, side="right") - left - 1
        for offset in range(1, rows_after.max() + 1):
            left = left[rows_after[left] >= offset]
            tile_left = (
                left
                if low_block == high_block
                else left[block[left] != block[left + offset]]
            )
            flat_idx = member_idx[tile_left] * width + member_idx[tile_left + offset]
            np.add.at(n_common.reshape(-1), flat_idx, 1)
            np.add.at(
                overlap.reshape(-1),
                flat_idx,
                np.minimum(weight[tile_left], weight[tile_left + offset]),
            )
    flat_idx = np.flatnonzero(n_common)
    for start in range(0, len(flat_idx), PAIRS_PER_BATCH):
        row_idx, col_idx = np.unravel_index(
            flat_idx[start : start + PAIRS_PER_BATCH], n_common.shape
        )
        yield pd.DataFrame(
            {
                "scope": scope,
                "one": members_by_block[low_block][row_idx],
                "other": members_by_block[high_block][col_idx],
                "n_common": n_common[row_idx, col_idx],
                "overlap": overlap[row_idx, col_idx],
            }
        )
