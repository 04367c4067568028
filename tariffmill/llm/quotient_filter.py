"""Lossless counting quotient filters (Pandey et al., 2017) for n-grams of word ids.

An n-gram's ids are packed into one key, which is hashed with an invertible permutation so that its
leading bits look random. Those bits are the *quotient* and are implied by the key's position in
the filter. All other bits are stored as the *remainder*. No bits are truncated and the hash is
invertible, so counts are exact and a filter can enumerate its n-grams.

Keys are the rows of a matrix of 64-bit limbs. The first limb, the *head*, contains the quotient.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tariffmill.llm.batches import HASH_MULTIPLIER, find_runs

LIMB_BITS = 64
# Ensures keys have enough leading bits to address any shard, even with a tiny vocabulary.
MIN_HEAD_BITS = 32

_INVERSE_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << LIMB_BITS))


@dataclass(frozen=True)
class KeyCode:
    """A reversible key encoding for n-grams of ``n_ids`` ids of ``id_bits`` bits each."""

    id_bits: int
    n_ids: int

    @property
    def key_bits(self) -> int:
        """Total key width in bits."""
        return max(self.id_bits * self.n_ids, MIN_HEAD_BITS)

    @property
    def head_bits(self) -> int:
        """Number of key bits in the head limb."""
        return min(self.key_bits, LIMB_BITS)

    def encode(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode n-grams as keys, given one array of unsigned ids per n-gram position."""
        limbs = np.zeros((-(-self.key_bits // LIMB_BITS), len(ids[0])), np.uint64)
        for column, (limb, shift) in zip(ids, self._places()):
            limbs[limb] |= column << shift
            if shift + self.id_bits > LIMB_BITS:
                limbs[limb + 1] |= column >> (LIMB_BITS - shift)
        limbs[0] = self._mix(limbs[0] ^ _hash_tail_limbs(limbs[1:]), HASH_MULTIPLIER)
        return np.ascontiguousarray(limbs.T)

    def decode(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into a matrix with one row of ids per key."""
        limbs = keys.T.copy()
        limbs[0] = self._mix(limbs[0], _INVERSE_MULTIPLIER) ^ _hash_tail_limbs(
            limbs[1:]
        )
        ids = np.empty((len(keys), self.n_ids), np.uint64)
        for position, (limb, shift) in enumerate(self._places()):
            ids[:, position] = limbs[limb] >> shift
            if shift + self.id_bits > LIMB_BITS:
                ids[:, position] |= limbs[limb + 1] << (LIMB_BITS - shift)
        return ids & ((1 << self.id_bits) - 1)

    def _places(self) -> Iterator[tuple[int, int]]:
        return (
            divmod(position * self.id_bits, LIMB_BITS) for position in range(self.n_ids)
        )

    def _mix(self, heads: np.ndarray, multiplier: np.uint64) -> np.ndarray:
        """Apply an invertible xorshift-multiply hash to the head limbs.

        A half-width xorshift is its own inverse, so the inverse multiplier reverses the hash.
        """
        half_bits = (self.head_bits + 1) // 2
        heads = heads ^ heads >> half_bits
        for _ in range(2):
            heads *= multiplier
            heads &= (1 << self.head_bits) - 1
            heads ^= heads >> half_bits
        return heads


class Tally(NamedTuple):
    """Distinct ``keys`` in ascending order, with their occurrence ``counts``."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray | None = None) -> "Tally":
        """Sum ``counts`` (1 per row by default) by key. ``keys`` must not be empty."""
        order = np.argsort(keys[:, 0])
        sorted_keys = keys.take(order, axis=0)
        run_starts, run_lengths = find_runs(*sorted_keys.T)
        heads = sorted_keys[run_starts, 0]
        if (heads[1:] == heads[:-1]).any():
            order = np.lexsort(keys.T[::-1])
            sorted_keys = keys.take(order, axis=0)
            run_starts, run_lengths = find_runs(*sorted_keys.T)
        totals = (
            run_lengths
            if counts is None
            else np.add.reduceat(counts[order], run_starts)
        )
        return cls(sorted_keys.take(run_starts, axis=0), totals)

    def filters(
        self, codec: KeyCode, shard_bits: int
    ) -> Iterator[tuple[int, "QuotientFilter"]]:
        """Yield ``(shard, filter)`` pairs, sharding keys by their first ``shard_bits`` bits."""
        shards = self.keys[:, 0] >> 1 >> (codec.head_bits - shard_bits - 1)
        for start, size in zip(*find_runs(shards)):
            rows = slice(start, start + size)
            shard_tally = Tally(self.keys[rows], self.counts[rows])
            yield int(shards[start]), QuotientFilter.of(shard_tally, codec)


class QuotientFilter(NamedTuple):
    """A filter serialized for storage and shuffling, with its empty slots omitted.

    ``occupied`` has one bit per quotient, starting at ``first_quotient``. ``run_ends`` has one bit
    per key, set on the last key of each quotient, so the n-th set bits of the two bitmaps
    correspond. Most keys occur once and need no counter; ``repeated`` flags those that have one.
    """

    first_quotient: int
    remainder_bytes: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes

    @classmethod
    def of(cls, tally: Tally, codec: KeyCode) -> "QuotientFilter":
        """Build a filter from a non-empty tally, using at most a few quotient slots per key."""
        heads = tally.keys[:, 0]
        spacing_bits = (int(heads[-1] - heads[0]) // len(heads)).bit_length()
        remainder_bytes = min(max((spacing_bits + 5) // 8, 1), 7)
        quotients = (heads >> 8 * remainder_bytes).astype(np.int64)
        occupied = np.zeros(quotients[-1] - quotients[0] + 1, bool)
        occupied[quotients - quotients[0]] = True
        is_repeated = tally.counts > 1
        key_bytes = tally.keys.astype("<u8", copy=False).view(np.uint8)
        counter_dtype = np.min_scalar_type(tally.counts.max()).newbyteorder("<")
        return cls(
            int(quotients[0]),
            remainder_bytes,
            np.packbits(occupied).tobytes(),
            np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
            key_bytes.T[_stored_byte_indices(codec, remainder_bytes)].tobytes(),
            np.packbits(is_repeated).tobytes(),
            tally.counts[is_repeated].astype(counter_dtype).tobytes(),
        )

    def tally(self, codec: KeyCode) -> Tally:
        """Deserialize the filter into its keys and their counts."""
        run_lengths = np.diff(_set_bit_positions(self.run_ends), prepend=-1)
        quotients = np.repeat(
            _set_bit_positions(self.occupied) + self.first_quotient, run_lengths
        )
        keys = np.zeros((len(quotients), -(-codec.key_bits // LIMB_BITS)), "<u8")
        planes = np.frombuffer(self.remainders, np.uint8).reshape(-1, len(keys))
        for byte_index, plane in zip(
            _stored_byte_indices(codec, self.remainder_bytes), planes
        ):
            keys.view(np.uint8)[:, byte_index] = plane
        keys[:, 0] |= quotients.astype(np.uint64) << 8 * self.remainder_bytes
        counts = np.ones(len(keys), np.int64)
        if len(repeated_rows := _set_bit_positions(self.repeated)):
            counter_bytes = len(self.counters) // len(repeated_rows)
            counts[repeated_rows] = np.frombuffer(self.counters, f"<u{counter_bytes}")
        return Tally(keys, counts)


def merge(filters: Iterable[QuotientFilter], codec: KeyCode) -> Tally:
    """Merge one or more filters of any size, summing the counts for each key."""
    return Tally.of(*map(np.concatenate, zip(*(part.tally(codec) for part in filters))))


def _hash_tail_limbs(limbs: np.ndarray) -> np.ndarray:
    """Hash the limbs after the head so that the quotient depends on every id."""
    hashes = np.zeros(limbs.shape[1], np.uint64)
    for limb in limbs:
        hashes = (hashes + limb) * HASH_MULTIPLIER
    return hashes


def _stored_byte_indices(codec: KeyCode, remainder_bytes: int) -> list[int]:
    return [*range(remainder_bytes), *range(LIMB_BITS // 8, -(-codec.key_bits // 8))]


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))
