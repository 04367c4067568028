"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tariffmill.llm import jaccard
from tariffmill.llm.chosen_path import ChosenPathConfig
from tariffmill.llm.jaccard import cluster_near_duplicates
from tariffmill.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import assert_same_rows, stored


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    set_sizes, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = [word.lower() for word in words(text)]
        shingles = {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        set_sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    clusters, degrees = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for (left_id, right_id), overlap in overlaps.items():
        if 5 * overlap >= 4 * (set_sizes[left_id] + set_sizes[right_id] - overlap):
            degrees.update((left_id, right_id))
            if clusters[left_id] is not clusters[right_id]:
                merged = clusters[left_id] | clusters[right_id]
                clusters |= dict.fromkeys(merged, merged)
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def make_adversarial_corpus() -> list[str]:
    original = random_text(1, 140)
    boilerplate = random_text(2, 60)
    chain_text = random_text(3, 400)
    texts = [original] * 40 + [
        edited(original, seed, 1 + seed % 4) for seed in range(90)
    ]
    texts += [
        f"{boilerplate} {random_text(seed, 25 + seed % 40)}" for seed in range(100, 220)
    ]
    texts += [edited(text, 7, 1) for text in texts[-30:]]
    texts += [
        " ".join(chain_text.split()[start : start + 104]) for start in range(0, 290, 10)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "options",
    [
        pytest.param({}, id="small buckets"),
        pytest.param(
            {"search": ChosenPathConfig(leaf_sets=4), "block_sets": 16},
            id="split in tasks",
        ),
        pytest.param({"search": ChosenPathConfig(task_sets=60)}, id="split by Spark"),
    ],
)
def test_clusters_match_brute_force_on_adversarial_corpus(spark, options):
    texts = make_adversarial_corpus()
    clusters_df = cluster_near_duplicates(documents(spark, texts), **options)
    assert_same_rows(clusters_df, brute_force_clusters(dict(enumerate(texts))))


def test_tile_row_count_scales_linearly_with_chain_length(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = jaccard._tiles

    def spy_tiles(members_df):
        tile_row_counts.extend(
            original_tiles(members_df).filter(f"set_id {op} 700").count()
            for op in ("<", ">=")
        )
        return original_tiles(members_df)

    def make_chain(n_texts: int) -> list[str]:
        tokens = random_text(n_texts, 5 * n_texts + 104).split()
        return [
            " ".join(tokens[start : start + 104]) for start in range(0, 5 * n_texts, 5)
        ]

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    texts = make_chain(700) + make_chain(1400)
    clusters_df = cluster_near_duplicates(documents(spark, texts), block_sets=32)
    assert_same_rows(clusters_df, brute_force_clusters(dict(enumerate(texts))))
    assert tile_row_counts[1] < 2.3 * tile_row_counts[0]


def test_links_pairs_at_threshold_but_not_below(spark):
    texts, expected = [], []
    for seed in range(200):
        tokens = random_text(seed, 104).split()
        is_linked = seed % 2 == 0
        expected += [
            (2 * seed, 2 * seed, is_linked),
            (2 * seed + 1, 2 * seed + 1 - is_linked, is_linked),
        ]
        texts += [" ".join(tokens), " ".join(tokens[: 83 + is_linked])]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert_same_rows(
        clusters_df,
        [(doc_id, cluster_id, int(degree)) for doc_id, cluster_id, degree in expected],
    )


def test_runs_needed_increases_with_depth_and_recall():
    assert (
        ChosenPathConfig().runs_needed(1)
        < ChosenPathConfig().runs_needed(6)
        < ChosenPathConfig().runs_needed(20)
    )
    assert ChosenPathConfig(recall=0.9).runs_needed(6) < ChosenPathConfig().runs_needed(
        6
    )
    assert ChosenPathConfig(threshold=1).runs_needed(20) == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1)


def test_repeating_deep_levels_reduces_runs_needed():
    config = ChosenPathConfig()
    assert config.runs_needed(1, further=19) == config.runs_needed(20)
    assert (
        config.runs_needed(1)
        <= config.runs_needed(1, 19, repeats=20)
        <= config.runs_needed(6)
    )


def test_finds_pairs_at_threshold_when_boilerplate_forces_deep_bucket_splits(spark):
    boilerplate = random_text(0, 64)
    token_lists = [
        f"{boilerplate} {random_text(seed, 40)}".split() for seed in range(1, 151)
    ]
    texts = [
        " ".join(tokens[:length]) for tokens in token_lists for length in (104, 84)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), search=ChosenPathConfig(leaf_sets=2)
    )
    assert_same_rows(clusters_df, brute_force_clusters(dict(enumerate(texts))))


def test_handles_edge_case_rows(spark):
    long_text = random_text(5, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        edited(long_text, 0, 900),
        edited(long_text, 1, 4000),
    ]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(with_duplicate_and_null_ids(documents(spark, texts)))
    )
    assert_same_rows(clusters_df, brute_force_clusters(dict(enumerate(texts))))
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, dirty_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(dirty_dir, "documents")}
    assert_same_rows(
        near_duplicate_classes(spark, dirty_dir), brute_force_clusters(texts)
    )
