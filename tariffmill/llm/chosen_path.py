"""Chosen Path candidate generation for a Jaccard join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a fixed number of MinHash samples of its tokens, so two sets agree on a
sample with probability equal to their similarity. A run starts with all sets in one bucket and
recursively splits each bucket on about ``1 / threshold`` samples: just enough for a similar pair
to stay together on some path. Small buckets are compared by brute force on *sketches*, one byte per
sample. Runs are repeated until a pair at the threshold is found with the target recall.

Buckets too large for one task are split by Spark, and the rest are split within tasks. Pairs are
never enumerated: a bucket emits at most one link per member, which is enough to connect all of its
candidate pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.llm.batches import find_runs, run_start_offsets, rebatch_by_key
from tariffmill.llm.documents import stage_without_broadcast
from tariffmill.workspace import stage_with_cleanup

N_SAMPLES = 128
# Path depth assumed when planning runs. Deeper paths need repeats within a task, or more runs.
DEFAULT_DEPTH = 6
# Number of bucket members sampled to estimate each member's mean similarity to the bucket.
N_WITNESSES = 16
TOKENS_PER_CHUNK = 1 << 15
LINKS_SCHEMA = "set_id long, other_id long, depth long"


@dataclass(frozen=True)
class ChosenPathConfig:
    """The join's similarity ``threshold``, target ``recall`` and bucket size limits."""

    threshold: float = 0.8
    recall: float = 0.9999
    leaf_sets: int = 128
    task_sets: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        if not self.min_agreement():
            raise ValueError(
                f"The threshold is too low for {N_SAMPLES} samples at this recall"
            )

    def min_agreement(self) -> int:
        """Return the minimum number of samples on which a candidate pair must agree.

        This cutoff uses at most a tenth of the allowed false-negative rate.
        """
        cdf = accumulate(self._agreement_chances())
        return sum(prob <= (1 - self.recall) / 10 for prob in cdf)

    def runs_needed(self, depth: int, further: int = 0, repeats: int = 1) -> int:
        """Return the number of runs needed to reach the target recall for a pair at the threshold.

        Paths are ``depth`` levels deep. From there, each run may search ``further`` additional
        levels ``repeats`` times.
        """
        extra_prob, n_splits = math.modf(1 / self.threshold)
        candidate_range = slice(self.min_agreement(), None)
        similarities = (np.arange(N_SAMPLES + 1) / N_SAMPLES)[candidate_range]

        def propagate_recall(recall: np.ndarray, n_levels: int) -> np.ndarray:
            for _ in range(n_levels):
                miss_prob = 1 - similarities * recall
                recall = 1 - miss_prob**n_splits * (
                    1 - extra_prob + extra_prob * miss_prob
                )
            return recall

        repeat_recall = propagate_recall(np.ones(len(similarities)), further)
        run_recall = propagate_recall(1 - (1 - repeat_recall) ** repeats, depth)
        pmf = np.array(self._agreement_chances())[candidate_range]
        return next(
            n for n in count(1) if pmf @ (1 - (1 - run_recall) ** n) >= self.recall
        )

    def _agreement_chances(self) -> list[float]:
        """Return the binomial PMF of the number of matching samples for a pair at the threshold."""
        match_prob = self.threshold
        mismatch_prob = 1 - self.threshold
        return [
            math.comb(N_SAMPLES, n) * match_prob**n * mismatch_prob ** (N_SAMPLES - n)
            for n in range(N_SAMPLES + 1)
        ]


def sample_tokens(tokens: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Return one row of 32-bit MinHash samples per set of hashed tokens. Sets must not be empty."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 64, size=N_SAMPLES, dtype=np.uint64)
        | 1
    )
    min_hashes = np.empty((N_SAMPLES, len(sizes)), np.uint64)
    starts = run_start_offsets(sizes)
    for first, n_sets in zip(*find_runs(starts // TOKENS_PER_CHUNK)):
        sets = slice(first, first + n_sets)
        chunk = tokens[starts[first] :][: sizes[sets].sum()]
        offsets = starts[sets] - starts[first]
        for row, multiplier in zip(min_hashes, multipliers):
            row[sets] = np.minimum.reduceat(chunk * multiplier, offsets)
    return np.ascontiguousarray(min_hashes.T.astype(np.int32))


def find_candidate_links(sets: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return (``set_id``, ``other_id``) links that connect similar pairs at the target recall.

    ``sets`` has a ``set_id``, the ``samples`` from :func:`sample_tokens`, and their low bytes as
    ``sketch``. The result may contain duplicates and false positives.
    """
    link_dfs, n_runs, depth = [], 0, DEFAULT_DEPTH
    while n_runs < (required_runs := search.runs_needed(depth)):
        run_search = partial(
            _run_path_search, sets, range(n_runs, required_runs), search
        )
        link_dfs.append(stage_with_cleanup(sets.sparkSession, run_search))
        n_runs = required_runs
        depth = max(depth, link_dfs[-1].agg(F.max("depth")).first()[0] or 0)
    links = reduce(DataFrame.unionByName, link_dfs).select("set_id", "other_id")
    return links.filter(F.col("set_id") != F.col("other_id"))


def _run_path_search(
    sets: DataFrame, runs: range, search: ChosenPathConfig
) -> DataFrame:
    """Execute several runs at once, splitting level by level until every bucket fits in a task.

    A set's samples are shuffled once per level regardless of how many paths it is on, and not at
    all once all its buckets fit. Shuffles by path carry only ids and hashes until the buckets are
    searched.
    """
    roots = F.array(*(F.xxhash64(F.lit(search.seed), F.lit(run)) for run in runs))
    active_sets = sets.select("set_id", "samples", roots.alias("paths"))
    children = _child_paths(search).alias("children")
    parents = stage_without_broadcast(
        _explode_paths(active_sets).select("set_id", children)
    )
    fits_in_task = F.col("count") <= search.task_sets
    is_linked = F.col("other_id").isNotNull()
    small_buckets, links = [], []
    for level in count(1):
        depth = F.lit(level).cast("long").alias("depth")
        members = parents.select("set_id", F.explode("children").alias("path"))
        sizes = stage_without_broadcast(
            members.groupBy("path").count().filter(F.col("count") > 1)
        )
        members = stage_without_broadcast(members.join(sizes, "path"))
        small_buckets.append(
            members.filter(fits_in_task).select("set_id", "path", depth)
        )
        if sizes.filter(~fits_in_task).isEmpty():
            break
        paths = (
            members.filter(~fits_in_task)
            .groupBy("set_id")
            .agg(F.collect_list("path").alias("paths"))
        )
        active_sets = stage_without_broadcast(
            active_sets.drop("paths").join(paths, "set_id")
        )
        oversized_buckets = _explode_paths(active_sets)
        dense_buckets = stage_without_broadcast(
            _find_dense_buckets(oversized_buckets, search)
        )
        classified = stage_without_broadcast(
            oversized_buckets.select("set_id", "path", children).join(
                dense_buckets, "path", "left"
            )
        )
        links.append(classified.filter(is_linked).select("set_id", "other_id", depth))
        parents = classified.filter(~is_linked)

    buckets = reduce(DataFrame.unionByName, small_buckets).join(
        sets.select("set_id", "sketch"), "set_id"
    )
    sorted_buckets = buckets.repartition("path").sortWithinPartitions("path", "set_id")
    bucket_links = sorted_buckets.mapInArrow(
        partial(_search_buckets, search=search), LINKS_SCHEMA
    )
    return reduce(DataFrame.unionByName, links, bucket_links)


def _explode_paths(sets: DataFrame) -> DataFrame:
    return sets.select("set_id", "samples", F.explode("paths").alias("path"))


def _child_paths(search: ChosenPathConfig) -> Column:
    """Extend a set's path with its token at each sample index selected by the path's hash."""
    extra_prob, n_splits = math.modf(1 / search.threshold)

    def child_path(split: int) -> Column:
        split_hash = F.xxhash64("path", F.lit(split))
        return F.xxhash64(
            split_hash,
            F.get("samples", F.pmod(split_hash, F.lit(N_SAMPLES)).cast("int")),
        )

    children = [child_path(split) for split in range(int(n_splits) + 1)]
    has_extra_split = F.xxhash64("path") / 2.0**64 + 0.5 < extra_prob
    return F.when(has_extra_split, F.array(*children)).otherwise(
        F.array(*children[:-1])
    )


def _find_dense_buckets(
    oversized_buckets: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Return the buckets whose mean pairwise similarity meets the candidate cutoff.

    Splitting these buckets would only duplicate them.
    """
    signs = (F.col("samples")[i].bitwiseAND(1) * 2 - 1 for i in range(N_SAMPLES // 2))
    mean_signs = F.array(*map(F.avg, signs))
    similarity = F.aggregate(
        mean_signs, F.lit(0.0), lambda acc, x: acc + x * x
    ) / F.size(mean_signs)
    buckets = oversized_buckets.groupBy("path").agg(
        F.min("set_id").alias("other_id"), similarity.alias("similarity")
    )
    return buckets.filter(F.col("similarity") >= search.min_agreement() / N_SAMPLES)


def _search_buckets(
    batches: Iterator[pa.RecordBatch], search: ChosenPathConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's links, plus a self-link that only reports the depth for planning runs."""
    min_agreement = search.min_agreement()
    for batch in rebatch_by_key(batches, "path"):
        set_ids, paths, depths = (
            batch[name].to_numpy() for name in ("set_id", "path", "depth")
        )
        sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8)
        searcher = _BucketSearcher(
            sketches.reshape(-1, N_SAMPLES), min_agreement, search
        )
        max_depth = max(
            searcher.search(
                np.arange(start, start + size), int(paths[start]), int(depths[start])
            )
            for start, size in zip(*find_runs(paths))
        )
        endpoints = set_ids[np.array([(0, 0), *searcher.links])].T
        yield pa.record_batch(
            [*endpoints, np.full(len(endpoints[0]), max_depth)],
            ["set_id", "other_id", "depth"],
        )


class _BucketSearcher:
    """Searches buckets of sketch matrix rows for candidates and accumulates their ``links``."""

    def __init__(
        self, sketches: np.ndarray, min_agreement: int, search: ChosenPathConfig
    ) -> None:
        self._sketches = sketches
        self._min_agreement = min_agreement
        self._search = search
        self.links: set[tuple[int, int]] = set()

    def search(self, members: np.ndarray, path: int, depth: int) -> int:
        """Link the candidates in a bucket at ``depth`` and return the depth for planning runs.

        Deeper paths have lower recall. Repeating the search on this bucket alone compensates for
        that, whereas additional runs would rescan the whole corpus.
        """
        runs_needed = self._search.runs_needed
        planned_depth = max(DEFAULT_DEPTH, depth + 1)
        further, repeats = self._descend(members, path), 1
        if depth + further <= planned_depth:
            return depth + further
        while runs_needed(depth, further, repeats) > runs_needed(planned_depth):
            further = max(further, self._descend(members, path + repeats))
            repeats += 1
        return planned_depth

    def _descend(self, members: np.ndarray, path: int) -> int:
        """Search a bucket once and return the maximum recursion depth below it."""
        if len(members) <= self._search.leaf_sets:
            self._brute_force(members, members)
            return 0
        rng = np.random.default_rng(path % (1 << 64))
        pivots = rng.choice(members, N_WITNESSES)
        mean_agreement = np.mean(
            [self._agreements(pivot, members) for pivot in pivots], axis=0
        )
        members = self._brute_force(
            members[mean_agreement >= self._min_agreement], members
        )
        depth = 0
        for _ in range(int(1 / self._search.threshold + rng.random())):
            tokens = self._sketches[members, rng.integers(N_SAMPLES)]
            for token in np.unique(tokens):
                child = members[tokens == token]
                depth = max(depth, 1 + self._descend(child, int(rng.integers(1 << 63))))
        return depth

    def _brute_force(self, roots: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Link each root's connected component of candidates and return the remaining members."""
        visited: set[int] = set()
        for root in roots.tolist():
            if root in visited:
                continue
            members, component = members[members != root], [root]
            for member in component:
                if not len(members):
                    break
                is_candidate = self._agreements(member, members) >= self._min_agreement
                component += members[is_candidate].tolist()
                members = members[~is_candidate]
            visited.update(component)
            min_member = min(component)
            self.links.update(
                (member, min_member) for member in component if member != min_member
            )
        return members

    def _agreements(self, member: int, others: np.ndarray) -> np.ndarray:
        return (self._sketches[others] == self._sketches[member]).sum(axis=1)
