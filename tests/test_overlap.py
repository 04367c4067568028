"""Tests for batched tile aggregation in the pairwise overlap computation."""

from itertools import combinations

import pandas as pd

from tariffmill.analytics.overlap import (
    PAIRS_PER_BATCH,
    add_up_tiles,
    compute_pairwise_overlaps,
)
from tests.support import assert_same_rows, make_df


def test_tile_aggregation_consumes_and_yields_batches():
    tile = {
        "scope": 0,
        "shard": 0,
        "low_block": 0,
        "high_block": 0,
        "block": 0,
        "weight": 0.5,
    }
    tile_pdf = pd.DataFrame(
        tile | {"item": i, "member": f"{n:03d}"} for i in "abc" for n in range(400)
    )
    batches = list(
        add_up_tiles(
            tile_pdf[start : start + 150] for start in range(0, len(tile_pdf), 150)
        )
    )
    pairs = pd.concat(batches)
    assert max(map(len, batches)) <= PAIRS_PER_BATCH < len(pairs)
    assert list(zip(pairs["one"], pairs["other"])) == list(
        combinations(tile_pdf["member"][:400], 2)
    )
    assert set(zip(pairs["n_common"], pairs["overlap"])) == {(3, 1.5)}


def test_overlaps_handle_items_spanning_batches_and_null_scope(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    scopes, members = (None, 1), "abcdefg"
    rows = [
        (scope, item, member, 0.5)
        for scope in scopes
        for item in "wxyz"
        for member in members
    ]
    weights_df = make_df(
        session, "scope int, item string, member string, weight double", rows
    )
    expected = [
        (scope, *pair, 4, 2.0) for scope in scopes for pair in combinations(members, 2)
    ]
    assert_same_rows(compute_pairwise_overlaps(weights_df), expected)
