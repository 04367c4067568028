"""A similarity self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingles are deduplicated into one *set*, so duplicates add no comparisons.
Chosen Path search then generates candidate links, whose connected components are *neighbourhoods*.
Every link within a neighbourhood is verified against the full shingle sets.

A neighbourhood's *core* is the sets within half the maximum distance of its *pivot*, the first set.
By the triangle inequality they are all linked, so they need no pairwise comparison. The remaining
*fringe* sets are compared in tiles of bounded size. Links are counted in place, never materialized.

The candidates connected by one bucket form a *star*, and only sets that share a star need to be
compared. This keeps the cost of a long chain linear. If the stars overlap so much that comparing
the whole neighbourhood once would shuffle less text, that is done instead.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.joins import join_salted
from tariffmill.llm.batches import (
    hash_ngrams,
    matrix_to_list_array,
    run_indices,
    concat_ranges,
    find_runs,
    split_batches,
    split_words,
    run_start_offsets,
    iter_text_slices,
    rebatch_by_key,
)
from tariffmill.llm.chosen_path import (
    ChosenPathConfig,
    find_candidate_links,
    sample_tokens,
)
from tariffmill.llm.documents import select_valid_texts, stage_without_broadcast
from tariffmill.operators.components import connected_components
from tariffmill.workspace import stage_with_cleanup

SIGNED = "doc_id long, digest binary, samples array<int>, sketch binary"
VERIFIED = "set_id long, other_id long, n_links long"
BLOCK_BYTES = 4 << 20
# Tokens in more than this many sets of a tile are counted by matrix multiplication, not pairwise.
FEW_HOLDERS = 8
TOKENS_PER_PRODUCT = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    search: ChosenPathConfig = ChosenPathConfig(),
    block_sets: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``class_id`` and ``n_links`` for each ``doc_id``.

    Two documents are linked if the case-insensitive Jaccard similarity of their shingles is at
    least ``search.threshold``. A class is a connected component, identified by its smallest
    ``doc_id``. There are no false positives, and a link exactly at the threshold is missed with
    probability below ``1 - search.recall``.

    A text shorter than a shingle counts as one shingle, so texts without words, including nulls,
    are duplicates of each other. Rows with a null id are dropped and the rest are deduplicated by
    id. Texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    assign_classes = partial(
        _assign_classes, select_valid_texts(docs), shingle_words, search, block_sets
    )
    return stage_with_cleanup(docs.sparkSession, assign_classes).hint("merge")


def _assign_classes(
    texts: DataFrame, shingle_words: int, search: ChosenPathConfig, block_sets: int
) -> DataFrame:
    # Stage the result so that the samples are released before any text is shuffled.
    find_neighbourhoods = partial(_find_neighbourhoods, texts, shingle_words, search)
    assignments = stage_with_cleanup(texts.sparkSession, find_neighbourhoods).hint(
        "merge"
    )
    representatives = assignments.filter(F.col("doc_id") == F.col("set_id")).dropna(
        subset="pivot_id"
    )
    members = stage_without_broadcast(
        _assign_slices(representatives, block_sets).join(texts, "doc_id").drop("doc_id")
    )
    verified = stage_without_broadcast(
        _verify_candidates(members, shingle_words, search.threshold, block_sets)
    )
    link_counts = verified.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    set_classes = stage_without_broadcast(
        link_counts.join(_label_components(verified, "class_id"), "set_id", "left")
    )
    return assignments.join(set_classes, "set_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "set_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
    )


def _find_neighbourhoods(
    texts: DataFrame, shingle_words: int, search: ChosenPathConfig
) -> DataFrame:
    """Return each document's ``set_id``, ``n_copies``, and nullable ``pivot_id`` and ``stars``."""
    compute_signatures = partial(_compute_signatures, n=shingle_words, seed=search.seed)
    signatures = stage_without_broadcast(texts.mapInArrow(compute_signatures, SIGNED))
    sets = stage_without_broadcast(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("n_copies"),
            *(
                F.any_value(col_name).alias(col_name)
                for col_name in ("samples", "sketch")
            ),
        )
    )
    links = find_candidate_links(sets, search)
    star_members = links.select(
        F.explode(F.array("set_id", "other_id")).alias("set_id"), "other_id"
    )
    pivots = (
        _label_components(links, "pivot_id")
        .unionByName(star_members, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(
            F.max("pivot_id").alias("pivot_id"),
            F.collect_set("other_id").alias("stars"),
        )
    )
    assignments = sets.select("digest", "set_id", "n_copies").join(
        pivots, "set_id", "left"
    )
    return (
        signatures.select("doc_id", "digest")
        .join(stage_without_broadcast(assignments), "digest")
        .drop("digest")
    )


def build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    # Pad each text so that shingles never cross into the next, and short texts get a full shingle.
    starts = run_start_offsets(words.counts + n)
    padded = np.zeros(len(words.codes) + n * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes(lower=True)
    shingles = hash_ngrams(padded, n)
    counts = np.maximum(words.counts - n + 1, 1)
    sorted_shingles = (
        np.sort(shingles[start : start + size]) for start, size in zip(starts, counts)
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_shingles
    ]


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], n: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = build_shingle_sets(batch["text"], n)
        samples = sample_tokens(
            np.concatenate(sets), np.fromiter(map(len, sets), np.int64), seed
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in sets],
                "samples": matrix_to_list_array(samples),
                "sketch": [row.tobytes() for row in samples.astype(np.uint8)],
            }
        )


def _label_components(links: DataFrame, name: str) -> DataFrame:
    components = connected_components(links, "set_id", "other_id")
    return components.select(
        F.col("node").alias("set_id"), F.col("component").alias(name)
    )


def _assign_slices(members: DataFrame, block_sets: int) -> DataFrame:
    """Hash each neighbourhood into ``n_slices`` of about ``block_sets`` sets, before joining texts."""
    slice_counts = members.groupBy("pivot_id").agg(
        F.ceil(F.count("*") / block_sets).alias("n_slices")
    )
    with_slice_counts = join_salted(members, slice_counts, "pivot_id", salt_by="set_id")
    return with_slice_counts.withColumn(
        "slice", F.pmod(F.xxhash64("set_id"), "n_slices")
    )


def _join_pivot_texts(members: DataFrame) -> DataFrame:
    """Add each member's ``pivot`` text, replicating the pivot once per slice for the join."""
    slice_id = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("n_slices") - 1)
    ).alias("slice")
    pivots = members.filter(F.col("set_id") == F.col("pivot_id"))
    replicated_pivots = pivots.select(
        "pivot_id", slice_id, F.col("text").alias("pivot")
    )
    return members.join(replicated_pivots, ["pivot_id", "slice"]).drop(
        "slice", "n_slices"
    )


def _verify_candidates(
    members: DataFrame, n: int, threshold: float, block_sets: int
) -> DataFrame:
    """Return edges connecting linked sets. A set's ``n_links`` sum to its linked documents in other sets."""
    is_core = _shingle_jaccard(F.col("text"), F.col("pivot"), n) > (1 + threshold) / 2
    load = F.greatest(F.octet_length("text") / BLOCK_BYTES, F.lit(1 / block_sets))
    classified = _join_pivot_texts(members).withColumns(
        {"is_core": is_core, "load": load}
    )
    classified = stage_without_broadcast(classified.drop("text", "pivot"))

    # A group is a single star, or the whole neighbourhood when the star is null.
    null_star = F.array(F.lit(None).cast("long"))
    group_id = F.xxhash64("pivot_id", "star").alias("group_id")
    groups = stage_without_broadcast(
        _compute_group_sizes(
            classified.withColumn("star", F.explode(F.concat(null_star, "stars")))
        )
    )
    load_delta = F.when(F.isnull("star"), -F.col("tiled_load")).otherwise(
        F.col("tiled_load")
    )
    neighbourhoods = groups.groupBy("pivot_id").agg(
        F.max("core_copies").alias("core_copies"),
        (F.sum(load_delta) < 0).alias("by_stars"),
    )
    classified = stage_without_broadcast(
        classified.join(stage_without_broadcast(neighbourhoods), "pivot_id")
    )
    core_links = classified.filter("is_core").select(
        "set_id",
        F.col("pivot_id").alias("other_id"),
        (F.col("core_copies") - F.col("n_copies")).alias("n_links"),
    )
    candidates = (
        classified.withColumn(
            "star", F.explode_outer(F.when(F.col("by_stars"), F.col("stars")))
        )
        .select("*", group_id)
        .join(groups.select(group_id, "core_blocks", "fringe_blocks"), "group_id")
        .filter(F.col("fringe_blocks") > 0)
    )
    tiles = _tiles(candidates.join(members.select("set_id", "text"), "set_id"))
    partitioned_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "set_id")
    return core_links.unionByName(
        partitioned_tiles.mapInArrow(
            partial(_compare_tiles, n=n, threshold=threshold), VERIFIED
        )
    )


def _compute_group_sizes(members: DataFrame) -> DataFrame:
    """Compute each group's block counts and the total text load across its tiles."""

    def sum_where(column: str, in_core: bool) -> Column:
        return F.sum(F.when(F.col("is_core") == in_core, F.col(column)).otherwise(0))

    core_load = sum_where("load", True)
    fringe_load = sum_where("load", False)
    return members.groupBy("pivot_id", "star").agg(
        sum_where("n_copies", True).alias("core_copies"),
        F.ceil(core_load).alias("core_blocks"),
        F.ceil(fringe_load).alias("fringe_blocks"),
        (
            fringe_load * (F.ceil(fringe_load) + F.ceil(core_load))
            + core_load * F.ceil(fringe_load)
        ).alias("tiled_load"),
    )


def _shingle_jaccard(one: Column, other: Column, n: int) -> Column:
    @F.arrow_udf("double")
    def jaccard(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        similarities = []
        for rows in iter_text_slices(texts):
            # Members of a slice are adjacent, so dictionary encoding shingles their pivot only once.
            encoded = pa.concat_arrays(
                [texts[rows], other_texts[rows]]
            ).dictionary_encode()
            sets = build_shingle_sets(encoded.dictionary, n)
            for left_index, right_index in encoded.indices.to_numpy().reshape(2, -1).T:
                left, right = sets[left_index], sets[right_index]
                n_common = len(np.intersect1d(left, right, assume_unique=True))
                similarities.append(n_common / (len(left) + len(right) - n_common))
        return pa.array(similarities, pa.float64())

    return jaccard(one, other)


def _tiles(members: DataFrame) -> DataFrame:
    """Hash sets into fringe blocks, then core blocks. A tile is any block pair except core-core."""
    is_core = F.col("is_core")
    fringe_blocks = F.col("fringe_blocks")
    core_blocks = F.col("core_blocks")
    set_hash = F.xxhash64("set_id")
    block = F.when(is_core, fringe_blocks + F.pmod(set_hash, core_blocks)).otherwise(
        F.pmod(set_hash, fringe_blocks)
    )
    n_partners = F.when(is_core, fringe_blocks).otherwise(fringe_blocks + core_blocks)
    replicated = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    block_pair = F.sort_array(F.array(block, "partner"))
    return replicated.select(
        F.xxhash64("group_id", block_pair).alias("tile"),
        F.filter("stars", lambda star: star < F.col("star")).alias("earlier_stars"),
        F.signum(block - F.col("partner")).alias("side"),
        "set_id",
        "n_copies",
        "text",
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], n: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare the two sides of each tile. A block paired with itself has side 0.

    A pair that shares several stars is counted only in the first of them.
    """
    for batch in rebatch_by_key(split_batches(batches), "tile"):
        all_sets = build_shingle_sets(batch["text"], n)
        set_ids, n_copies, sides = (
            batch[name].to_numpy() for name in ("set_id", "n_copies", "side")
        )
        earlier_stars = batch["earlier_stars"].to_numpy(zero_copy_only=False)
        other_ids, n_links = np.zeros((2, len(batch)), np.int64)
        for start, size in zip(*find_runs(batch["tile"].to_numpy())):
            tile = slice(start, start + size)
            is_link = _jaccard_matrix(all_sets[tile]) >= threshold
            is_link &= (sides[tile, None] == -sides[tile]) & ~np.eye(size, dtype=bool)
            if sum(map(len, earlier_stars[tile])) > 1:
                is_link &= _intersection_size_matrix(earlier_stars[tile]) == 0
            n_links[tile] = is_link @ n_copies[tile]
            other_ids[tile] = set_ids[tile][_component_roots(is_link)]
        links = pa.record_batch(
            {"set_id": set_ids, "other_id": other_ids, "n_links": n_links}
        )
        yield links.filter(n_links > 0)


def _jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise Jaccard similarities. Only off-diagonal entries are meaningful."""
    sizes = np.fromiter(map(len, sets), np.int64)
    intersections = _intersection_size_matrix(sets)
    return np.divide(
        intersections, sizes[:, None] + sizes - intersections, out=intersections
    )


def _intersection_size_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    postings = run_indices(np.fromiter(map(len, sets), np.int64))[order]
    starts, posting_sizes = find_runs(tokens[order])

    intersections = np.zeros((len(sets), len(sets)))
    for offset in range(1, min(FEW_HOLDERS, len(sets))):
        is_rare = (posting_sizes > offset) & (posting_sizes <= FEW_HOLDERS)
        entries = concat_ranges(starts[is_rare], posting_sizes[is_rare] - offset)
        np.add.at(
            intersections.ravel(),
            postings[entries] * len(sets) + postings[entries + offset],
            1.0,
        )
    intersections += intersections.T
    frequent_tokens = np.flatnonzero(posting_sizes > FEW_HOLDERS)
    for chunk_start in range(0, len(frequent_tokens), TOKENS_PER_PRODUCT):
        chunk = frequent_tokens[chunk_start : chunk_start + TOKENS_PER_PRODUCT]
        incidence = np.zeros((len(chunk), len(sets)), np.float32)
        incidence[
            run_indices(posting_sizes[chunk]),
            postings[concat_ranges(starts[chunk], posting_sizes[chunk])],
        ] = 1
        intersections += incidence.T @ incidence
    return intersections


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
