"""Exact passage deduplication using a sparse word-level suffix array.

A *window* is ``min_words`` consecutive words. Its *seed* is the short n-gram within it that has
the smallest hash, and its *minimiser* is the position where that seed starts. Identical windows
have their minimiser at the same offset, so indexing only the suffixes that start at minimisers,
about one in sixteen, misses no duplicates.

1. Find the minimisers and retain those whose seed occurs more than once.
2. Sort their suffixes globally. Each suffix is truncated at the end of its last window and carries
   its left context back to the start of its first window.
3. Extend matches between adjacent suffixes to the right, then to the left one word at a time. A
   match of ``min_words`` words is a repeated window, and overlapping windows merge into a passage.

The result is the same as comparing all windows. A very frequent seed can span many tasks, so the
windows of each batch's first and last seeds are also compared across batches by digest, with one
row per distinct window per batch.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.llm.batches import (
    hash_ngrams,
    run_indices,
    concat_ranges,
    find_runs,
    split_batches,
    split_words,
    run_start_offsets,
)
from tariffmill.llm.documents import WORD_PATTERN, select_valid_texts
from tariffmill.workspace import stage

SEEDS_PER_WINDOW = 32
SUFFIXES_PER_BATCH = 10_000
MINIMISER_SCHEMA = "seed long, doc_id long, position int, n_before int, n_after int"
SUFFIX_TYPE = pa.struct(
    {
        "suffix": pa.string(),
        "before": pa.string(),
        "doc_id": pa.int64(),
        "position": pa.int32(),
    }
)
MATCH_SCHEMA = "doc_id long, start long, stop long, is_copy boolean, digest binary"
SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
CLEANED_SCHEMA = (
    "doc_id long, n_words long, repeated array<struct<start: long, stop: long>>, "
    "removed array<struct<start: long, stop: long>>, text string"
)


def remove_duplicate_passages(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words, keeping the first occurrence.

    Returns ``doc_id``, ``n_words``, ``repeated``, ``removed`` and the remaining ``text``. The two
    arrays contain half-open word spans ``[start, stop)``: ``repeated`` covers windows that occur
    anywhere else, including in the same document, and ``removed`` covers those that also occur
    earlier, ordered by ``doc_id`` and position. Words must match exactly; whitespace between them
    is ignored.

    Null, empty and short texts have no windows and are returned unchanged, except that null becomes
    an empty string. Rows with a null id are dropped and rows are deduplicated by id. Long texts are
    not truncated, other columns are ignored, and an empty table returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_valid_texts(docs)
    minimisers = stage(
        texts.mapInArrow(
            partial(_extract_minimisers, min_words=min_words), MINIMISER_SCHEMA
        )
    )
    shared_seeds = stage(
        minimisers.groupBy("seed").count().filter(F.col("count") > 1).select("seed")
    )
    retained = (
        minimisers.join(shared_seeds, "seed", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.array("position", "n_before", "n_after")).alias("retained")
        )
    )
    suffixes = texts.join(retained, "doc_id").mapInArrow(
        _extract_suffixes, "suffix string, before string, doc_id long, position int"
    )
    sort_cols = ("suffix", "doc_id", "position")
    suffix_array = suffixes.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    matches = stage(
        suffix_array.mapInArrow(
            partial(_find_matches, min_words=min_words), MATCH_SCHEMA
        )
    )

    def collect_spans(condition: Column) -> Column:
        return F.collect_list(F.when(condition, F.array("start", "stop")))

    spans_by_doc = (
        _resolve_matches(matches)
        .groupBy("doc_id")
        .agg(
            collect_spans(F.lit(True)).alias("repeated"),
            collect_spans(F.col("is_copy")).alias("removed"),
        )
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _clean_batches, CLEANED_SCHEMA
    )


def _seeds_per_window(min_words: int) -> int:
    """Return a power-of-two seed count that keeps seeds at least a third of the window length."""
    return min(SEEDS_PER_WINDOW, 1 << (max(2 * min_words // 3, 1).bit_length() - 1))


def _extract_minimisers(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each minimiser with the number of words its windows cover before it and from it on."""
    n_seeds = _seeds_per_window(min_words)
    position_mask = np.uint64(0xFFFFFFFF)
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        seeds = hash_ngrams(words.hashes(), min_words - n_seeds + 1)
        # Pack the position into the low bits so the minimum also gives the leftmost argmin.
        rolling_min = seeds & ~position_mask | np.arange(len(seeds), dtype=np.uint64)
        for level in range(n_seeds.bit_length() - 1):
            rolling_min = np.minimum(
                rolling_min[: -(1 << level)], rolling_min[1 << level :]
            )
        text_starts = run_start_offsets(words.counts)
        n_windows = np.maximum(words.counts - min_words + 1, 0)
        window_starts = concat_ranges(text_starts, n_windows)
        window_minimisers = (rolling_min[window_starts] & position_mask).astype(
            np.int64
        )
        run_starts, run_lengths = find_runs(window_minimisers)
        positions = window_minimisers[run_starts]
        doc_indices = run_indices(n_windows)[run_starts]
        n_before = positions - window_starts[run_starts]
        yield pa.record_batch(
            {
                "seed": seeds[positions].view(np.int64),
                "doc_id": batch["doc_id"].take(doc_indices),
                "position": (positions - text_starts[doc_indices]).astype(np.int32),
                "n_before": n_before.astype(np.int32),
                "n_after": (min_words + run_lengths - 1 - n_before).astype(np.int32),
            }
        )


def _extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            for doc_id, text, retained in zip(
                batch["doc_id"].to_pylist(), texts, batch["retained"]
            ):
                words = text.as_py().split()
                for position, n_before, n_after in _lists_to_matrix(
                    retained, 3
                ).tolist():
                    # The trailing space makes suffixes with the same leading words sort together.
                    suffix = b" ".join(words[position : position + n_after]) + b" "
                    yield suffix, b" ".join(
                        words[position - n_before : position]
                    ), doc_id, position

    for chunk in batched(iter_rows(), SUFFIXES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, SUFFIX_TYPE))


def _find_matches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in each batch of sorted suffixes, flagging later occurrences.

    A row with a ``digest`` is instead an unresolved window that may match one in another batch.
    """
    n_seeds = _seeds_per_window(min_words)
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        positions = batch["position"].to_numpy().astype(np.int64)
        suffix_words, n_after = _build_word_matrix(batch["suffix"], min_words)
        context_words, n_before = _build_word_matrix(batch["before"], n_seeds)
        matches_previous = (suffix_words[1:] == suffix_words[:-1]) & (
            suffix_words[1:] >= 0
        )
        lcp_lengths = np.append(
            0, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        )
        seed_groups = np.cumsum(lcp_lengths <= min_words - n_seeds)
        is_boundary_seed = (seed_groups == seed_groups[0]) | (
            seed_groups == seed_groups[-1]
        )

        # Column n of each mask refers to the window starting n words before the suffix.
        is_repeated, is_copy, is_unresolved = np.zeros((3, len(batch), n_seeds), bool)
        rows = np.lexsort((positions, doc_ids))
        left_groups = np.zeros(len(batch), np.int64)
        for n_left in range(n_seeds):
            rows = rows[n_before[rows] >= n_left]
            if n_left:
                left_keys = (
                    left_groups[rows] << 32
                    | context_words[rows, n_before[rows] - n_left]
                )
                left_groups[rows] = np.unique(left_keys, return_inverse=True)[1]
            full_window_rows = rows[n_after[rows] >= min_words - n_left]
            right_groups = np.cumsum(lcp_lengths < min_words - n_left)
            window_keys = (
                right_groups[full_window_rows] << 32 | left_groups[full_window_rows]
            )
            _, first_indices, counts = np.unique(
                window_keys, return_index=True, return_counts=True
            )
            earliest_rows = full_window_rows[first_indices]
            is_copy[np.delete(full_window_rows, first_indices), n_left] = True
            is_repeated[earliest_rows, n_left] = counts > 1
            is_unresolved[earliest_rows, n_left] = is_boundary_seed[earliest_rows]

        for window_mask, are_copies in ((is_repeated, False), (is_copy, True)):
            # All windows of a suffix contain its seed, so they merge into one contiguous span.
            rows = np.flatnonzero(window_mask.any(axis=1))
            starts = positions[rows] - (
                n_seeds - 1 - window_mask[rows, ::-1].argmax(axis=1)
            )
            stops = positions[rows] - window_mask[rows].argmax(axis=1) + min_words
            yield _build_match_batch(
                doc_ids[rows], starts, stops, are_copies, [None] * len(rows)
            )
        rows, n_left = np.nonzero(is_unresolved)
        starts = positions[rows] - n_left
        digests = _hash_windows(batch, rows, n_before[rows] - n_left, min_words)
        yield _build_match_batch(
            doc_ids[rows], starts, starts + min_words, False, digests
        )


def _build_word_matrix(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word codes, one row per text padded with -1, and the word counts."""
    words = split_words(texts)
    matrix = np.full((len(texts), width), -1, np.int32)
    matrix[np.arange(width) < words.counts[:, None]] = words.codes
    return matrix, words.counts


def _hash_windows(
    batch: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, min_words: int
) -> list[bytes]:
    digests = []
    for run_start, run_length in zip(*find_runs(rows)):
        parts = (batch[name][rows[run_start]].as_py() for name in ("before", "suffix"))
        words = " ".join(parts).encode().split()
        for offset in offsets[run_start : run_start + run_length]:
            window = b" ".join(words[offset : offset + min_words])
            digests.append(hashlib.blake2b(window, digest_size=16).digest())
    return digests


def _build_match_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    are_copies: bool,
    digests: list,
) -> pa.RecordBatch:
    columns = [
        doc_ids,
        starts,
        stops,
        np.full(len(starts), are_copies),
        pa.array(digests, pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "stop", "is_copy", "digest"])


def _resolve_matches(matches: DataFrame) -> DataFrame:
    """Return all repeated spans, matching unresolved windows across batches by digest."""
    by_digest = Window.partitionBy("digest")
    candidates = matches.filter(F.col("digest").isNotNull()).withColumns(
        {
            "is_copy": F.row_number().over(by_digest.orderBy("doc_id", "start")) > 1,
            "n_equal": F.count("*").over(by_digest),
        }
    )
    cross_batch_matches = candidates.filter(F.col("n_equal") > 1).drop("n_equal")
    return matches.filter(F.col("digest").isNull()).unionByName(cross_batch_matches)


def _clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        repeated, removed = (
            [_merged(s) for s in batch[name]] for name in ("repeated", "removed")
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": [len(text.encode().split()) for text in texts],
                "repeated": pa.array(repeated, SPAN_LIST_TYPE),
                "removed": pa.array(removed, SPAN_LIST_TYPE),
                "text": list(map(_remove_spans, texts, removed)),
            }
        )


def _merged(spans: pa.ListScalar) -> list[tuple[int, int]]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, stop in (
        sorted(_lists_to_matrix(spans, 2).tolist()) if spans.is_valid else ()
    ):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove the given word spans from a text, including each word's trailing whitespace."""
    if not spans:
        return text
    word_starts = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [
        len(text)
    ]
    boundaries = [
        0,
        *(word_starts[endpoint] for span in spans for endpoint in span),
        len(text),
    ]
    return "".join(text[start:stop] for start, stop in batched(boundaries, 2))


def _lists_to_matrix(lists: pa.ListScalar, width: int) -> np.ndarray:
    return lists.values.flatten().to_numpy().reshape(-1, width)
