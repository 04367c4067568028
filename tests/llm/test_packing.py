"""Test sequence packing against exhaustive search and token IDs against the reference tokenizer."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tariffmill.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    bin_count_lower_bound,
)
from tariffmill.llm.packing import build_sequences, tokenize_and_chunk, pack_pieces
from tariffmill.llm.queries import packed_pieces
from tariffmill.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows, select_fields, records, stored

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
EDGE_CASE_FRAGMENTS = [
    *"ab1'sé²×Ж.,",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_tokenizer())


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of bins, using dynamic programming over item subsets."""
    best = {0: (0, capacity)}
    for subset in range(1, 1 << len(lengths)):
        candidates = []
        for i, length in enumerate(lengths):
            if subset >> i & 1:
                n_bins, used = best[subset ^ 1 << i]
                candidates.append(
                    (n_bins, used + length)
                    if used + length <= capacity
                    else (n_bins + 1, length)
                )
        best[subset] = min(candidates)
    return best[(1 << len(lengths)) - 1][0]


def expected_pieces(
    tokenizer, texts: dict[int, str | None], capacity: int
) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            rows.append(
                (doc_id, piece, start, stop - start, zlib.crc32(token_ids[start:stop]))
            )
    return rows


def assert_contiguous(placements: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for row in placements:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_search_with_high_step_limit_is_optimal_and_can_beat_best_fit():
    rng, n_improved = random.Random(0), 0
    for _ in range(400):
        min_length, max_length = rng.choice([(1, 30), (6, 16), (7, 14)])
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(0, 10))
        ]
        bins = pack_by_bin_completion(lengths, 30, max_steps=10**6)
        assert sorted(length for items in bins for length in items) == sorted(lengths)
        assert all(sum(items) <= 30 for items in bins)
        assert (
            bin_count_lower_bound(lengths, 30)
            <= len(bins)
            == optimal_bin_count(lengths, 30)
        )
        n_improved += len(bins) < len(best_fit_decreasing(lengths, 30))
    assert n_improved >= 5


@pytest.mark.parametrize("max_steps", [0, 500, 100_000])
def test_packs_all_items_when_step_limit_is_reached(max_steps):
    rng = random.Random(1)
    lengths = [rng.randint(200, 500) for _ in range(3000)]
    bins = pack_by_bin_completion(lengths, 1024, max_steps)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert max(map(sum, bins)) <= 1024
    assert len(bins) <= len(best_fit_decreasing(lengths, 1024))


def test_step_limited_search_halves_best_fit_gap_on_realistic_lengths():
    lengths = (
        np.random.default_rng(0)
        .lognormal(5.9, 0.5, 5000)
        .clip(1, 1023)
        .astype(int)
        .tolist()
    )
    lower_bound = bin_count_lower_bound(lengths, 1024)
    n_best_fit_bins = len(best_fit_decreasing(lengths, 1024))
    assert (
        len(pack_by_bin_completion(lengths, 1024, max_steps=50_000)) - lower_bound
        < (n_best_fit_bins - lower_bound) / 2
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_full_text_tokenization(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [token_ids.tolist() for token_ids in encoded] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_documents_round_trip_through_packed_sequences(spark, tokenizer):
    boundary_texts = [" a" * n for n in (62, 63, 64, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "x" * 50_000,
        *(random_text(i, i) for i in range(80)),
    ]
    pieces_df = tokenize_and_chunk(
        with_conflicting_columns(with_duplicate_and_null_ids(documents(spark, texts))),
        capacity=64,
    )
    placements_df = pack_pieces(pieces_df, capacity=64, shard_pieces=40)
    placements = records(placements_df)
    assert_same_rows(
        select_fields(placements, PIECE_COLUMNS),
        expected_pieces(tokenizer, dict(enumerate(texts)), 64),
    )
    assert_contiguous(placements, 64)

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in records(build_sequences(pieces_df, placements_df))
    }
    token_ids_by_doc = defaultdict(list)
    for row in sorted(placements, key=lambda row: row["piece"]):
        token_ids_by_doc[row["doc_id"]] += sequences[row["sequence_id"]][
            row["offset"] :
        ][: row["length"]]
    decoded = [tokenizer.decode(token_ids_by_doc[i][:-1]) for i in range(len(texts))]
    assert decoded == [text or "" for text in texts]


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(tokenize_and_chunk(documents(spark, []))).isEmpty()


def test_query_sequence_count_is_near_lower_bound(spark, dirty_dir, tokenizer):
    texts = {row["doc_id"]: row["text"] for row in stored(dirty_dir, "documents")}
    placements = records(packed_pieces(spark, dirty_dir))
    assert_same_rows(
        select_fields(placements, PIECE_COLUMNS),
        expected_pieces(tokenizer, texts, 1024),
    )
    lower_bound = bin_count_lower_bound([row["length"] for row in placements], 1024)
    assert assert_contiguous(placements, 1024) <= lower_bound * 1.005
