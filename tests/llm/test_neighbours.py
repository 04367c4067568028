"""Test nearest neighbour search against brute-force inner product ranking."""

import numpy as np
import pytest

from tariffmill.llm.neighbours import build_index, recall, scan_index, search_index
from tariffmill.llm.pruned_graph import NO_NODE, GraphConfig, build_graph
from tariffmill.llm.queries import nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df, stored, to_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
RANKING_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def make_vectors(distribution: str, n: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(n, 48))
    if distribution == "uneven lengths":
        return vectors * rng.lognormal(0, 0.5, (n, 1))
    if distribution == "clusters":
        return vectors + 3 * rng.normal(size=(60, 48))[rng.integers(60, size=n)]
    if distribution == "one crowd":
        vectors[: n // 3] = vectors[0] + 0.01 * vectors[: n // 3]
    return vectors


@pytest.mark.parametrize("shape", ["even", "uneven lengths", "clusters", "one crowd"])
def test_beam_search_meets_target_recall_while_expanding_few_nodes(shape):
    vectors = make_vectors(shape, 3000)
    graph = build_graph(vectors, GraphConfig())
    candidates, expanded = graph.search(vectors[::30], beam=64)
    ground_truth = np.argsort(-vectors[::30] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean([np.isin(exact, beam) for exact, beam in zip(ground_truth, candidates)])
        >= 0.9
    )
    assert (expanded != NO_NODE).sum(axis=1).max() < 300


def test_full_scan_is_exact_across_shards_and_blocks(spark):
    vectors = dict(enumerate(make_vectors("even", 900).tolist()))
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, vectors.items())
    index_df = build_index(embeddings_df, shard_rows=400)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index_df.count() == 900
    exact_df = scan_index(index_df, queries_df, block_rows=20)
    assert_same_rows(exact_df, brute_force_neighbours(vectors, range(0, 900, 20), 20))
    assert recall(search_index(index_df, queries_df, block_rows=20), exact_df) >= 0.9


def compute_recall(neighbours_df, vectors: dict, query_ids) -> float:
    pairs = set(to_sorted_tuples(neighbours_df, "query_id", "vec_id"))
    ground_truth = brute_force_neighbours(vectors, query_ids, 20)
    assert len(pairs) == len(ground_truth)
    return np.mean(
        [(query_id, vec_id) in pairs for query_id, _, vec_id, _ in ground_truth]
    )


def test_search_probes_few_cells_for_clustered_vectors(spark):
    vectors = dict(enumerate(make_vectors("clusters", 3000).tolist()))
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, vectors.items())
    index_df = build_index(embeddings_df, shard_rows=160)
    neighbours_df = search_index(
        index_df, embeddings_df.filter("vec_id % 5 = 0"), n_sampled=100
    )
    assert (
        neighbours_df.first()["n_probes"] <= 2
        and index_df.select("cell").distinct().count() >= 20
    )
    assert compute_recall(neighbours_df, vectors, range(0, 3000, 5)) >= 0.9


def test_beam_width_increases_to_meet_target_recall_on_random_vectors(spark):
    points = np.random.default_rng(0).normal(size=(3000, 384))
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist())
    )
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, vectors.items())
    index_df = build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    narrow_beam_df, wide_beam_df = (
        search_index(index_df, queries_df, beam=32, min_recall=target)
        for target in (0, 0.9)
    )
    query_ids = range(0, 3000, 10)
    assert (
        compute_recall(narrow_beam_df, vectors, query_ids)
        < 0.9
        <= compute_recall(wide_beam_df, vectors, query_ids)
    )


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vectors = dict(enumerate(make_vectors("even", 300).tolist()))
    vectors |= {vec_id: vectors[0] for vec_id in range(0, 300, 3)}
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, vectors.items())
    neighbours_df = search_index(
        build_index(embeddings_df, shard_rows=200),
        embeddings_df.filter("vec_id in (0, 99)"),
    )
    assert_same_rows(
        neighbours_df.select(*RANKING_COLUMNS),
        brute_force_neighbours(vectors, (0, 99), 20),
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [-2.0, 1.0], 3: [0.5, 0.5]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 4),
        (1, valid_vectors[1]),
        (None, [9.0, 9.0]),
        (20, [1.0] * 3),
    ]
    embeddings_df = with_conflicting_columns(make_df(spark, EMBEDDING_SCHEMA, rows))
    neighbours_df = search_index(build_index(embeddings_df), embeddings_df)
    assert_same_rows(
        neighbours_df.select(*RANKING_COLUMNS),
        brute_force_neighbours(valid_vectors, valid_vectors, 20),
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_df(spark, EMBEDDING_SCHEMA, [])
    assert search_index(build_index(empty_df), empty_df).isEmpty()


def test_query_meets_target_recall(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in stored(large_dir, "embeddings")
    }
    ground_truth = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    pairs = set(
        to_sorted_tuples(nearest_neighbours(spark, large_dir), "query_id", "vec_id")
    )
    assert len(pairs) == len(ground_truth)
    assert (
        np.mean(
            [(query_id, vec_id) in pairs for query_id, _, vec_id, _ in ground_truth]
        )
        >= 0.9
    )
