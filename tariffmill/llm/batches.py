"""Array helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text is worked on in slices of about this size, which bounds the arrays made from it.
SLICE_BYTES = 2 << 20
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """The words of several texts in a row, as ``codes`` into a ``vocabulary``."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        spellings = pc.utf8_lower(self.vocabulary) if lower else self.vocabulary
        return hash_strings(spellings)[self.codes]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = pc.list_value_length(pieces).to_numpy().astype(np.int64)
    blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    np.subtract.at(counts, np.searchsorted(np.cumsum(counts), blanks, side="right"), 1)
    return EncodedWords(np.delete(codes, blanks), encoded.dictionary, counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` items that start at each position; past the end there are zeros."""
    grams = hashes.copy()
    for step in range(1, n):
        grams *= HASH_MULTIPLIER
        grams ^= grams >> np.uint64(32)
        grams[:-step] += hashes[step:]
    return grams


def run_start_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each run starts, if runs of these lengths are laid end to end."""
    return np.cumsum(counts) - counts


def run_indices(counts: np.ndarray) -> np.ndarray:
    """The run that each item belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` integers from ``starts`` on, laid end to end."""
    return np.repeat(starts - run_start_offsets(counts), counts) + np.arange(
        counts.sum()
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs in which no key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices that each hold less than ``size`` bytes besides their last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts, _ = find_runs(run_start_offsets(lengths) // size)
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut by :func:`text_slices` of their ``text``."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], size):
            yield batch[rows]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that no group is divided."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        last_start = find_runs(rows[key].to_numpy())[0][-1]
        if last_start:
            yield rows[:last_start]
        held = [rows[last_start:]]
    yield from held


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Runs of values as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow array of lists."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
