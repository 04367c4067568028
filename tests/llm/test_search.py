"""Test ranked search against brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tariffmill.llm import search
from tariffmill.llm.norm_buckets import Bucket, TopKResults, SparseVector
from tariffmill.llm.queries import benchmark_matches
from tariffmill.llm.ranking import top_rows
from tariffmill.llm.search import search_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_job_matches_sql, assert_same_rows, make_df

ITEM_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def brute_force_search(texts: list, items: list, k: int) -> list[tuple]:
    tf_by_doc = {
        doc_id: Counter(terms(text)) for doc_id, text in enumerate(texts) if terms(text)
    }
    n_docs = len(tf_by_doc)
    total_terms = sum(doc_tf.total() for doc_tf in tf_by_doc.values())
    doc_freq = Counter(term for doc_tf in tf_by_doc.values() for term in doc_tf)
    idf = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
        for t in doc_freq
    }

    def bm25_score(query_tf: Counter, doc_tf: Counter) -> int:
        length_norm = 75 + 25 * doc_tf.total() * n_docs // total_terms
        impacts = {
            t: 10**9 * doc_tf[t] // (1000 * doc_tf[t] + 12 * length_norm)
            for t in doc_tf.keys() & query_tf.keys()
        }
        return sum(query_tf[t] * idf[t] * impact for t, impact in impacts.items())

    rows = []
    for item_id, text in enumerate(items):
        query_tf = Counter(terms(text))
        top_k = sorted(
            (-bm25_score(query_tf, doc_tf), doc_id)
            for doc_id, doc_tf in tf_by_doc.items()
        )[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


def test_bucket_and_coordinate_pruning_is_exact_and_skips_most_dot_products():
    rng = np.random.default_rng(0)
    scales = rng.lognormal(5, 1.2, (4096, 1))
    matrix = (scales * rng.random((4096, 60)) + 1).astype(np.int64)
    matrix[:, 1:] *= rng.random((4096, 59)) < 0.2
    matrix[::3] = matrix[0]
    queries = rng.integers(1, 3000, (25, 60)) * (rng.random((25, 60)) < 0.2)
    top_k = TopKResults(
        [SparseVector(np.flatnonzero(row), row[row > 0]) for row in queries], k=10
    )
    norms = np.linalg.norm(matrix, axis=1)
    for ids in np.argsort(-norms).reshape(-1, 64):
        rows, coordinates = np.nonzero(matrix[ids])
        entries = SparseVector(coordinates, matrix[ids][rows, coordinates])
        top_k.offer(Bucket(ids, norms[ids], np.bincount(rows), entries))

    expected_ids = np.argsort(-queries @ matrix.T, axis=1, kind="stable")[:, :10]
    assert np.array_equal(top_k.ids, expected_ids)
    assert np.array_equal(
        top_k.scores, np.take_along_axis(queries @ matrix.T, expected_ids, axis=1)
    )
    assert top_k.work["offered"] > 3 * top_k.work["bounded"] > 9 * top_k.work["scored"]


def test_score_threshold_prunes_lower_scores_and_keeps_ties():
    values = np.array([9, 7, 7, 6, 2])
    entries = SparseVector(np.zeros(5, np.int32), values)
    query = SparseVector(np.array([0]), np.array([10]))
    top_k = TopKResults([query] * 3, k=4, floors=np.array([1, 70, 91]))
    top_k.offer(Bucket(np.arange(5), values.astype(float), np.ones(5, int), entries))
    assert [ids.tolist() for ids in top_k.ids] == [[0, 1, 2, 3], [0, 1, 2], []]
    assert top_k.work["scored"] == 5 + 3


def test_hit_count_does_not_grow_with_task_count(spark, monkeypatch):
    texts = [random_text(i, 20 + i % 50, 300) for i in range(3000)]
    items = [random_text(-1, 40, 300)] * 2
    hit_counts = []

    def top_rows_spy(hits_df, *args):
        hit_counts.append(hits_df.count())
        return top_rows(hits_df, *args)

    monkeypatch.setattr(search, "top_rows", top_rows_spy)
    monkeypatch.setattr(search, "WAVE_GROWTH", 2)
    docs = documents(spark, texts, partitions=8)
    items_df = make_df(spark, ITEM_SCHEMA, enumerate(items))
    result = search_documents(docs, items_df, first_wave_rows=700)
    assert_same_rows(result, brute_force_search(texts, items, 20))
    # Expect the current top k, plus about as many hits from a wave that doubles the rows searched.
    assert len(hit_counts) == 3 and max(hit_counts[1:]) < 3 * 20 * len(items)


@pytest.mark.parametrize("division", [{}, {"block_bytes": 400}, {"first_wave_rows": 4}])
def test_ranking_matches_brute_force_for_edge_cases_and_ties(spark, division):
    texts = [random_text(i, 5 + 7 * (i % 40), 400) for i in range(700)] + [
        "w1, W2_w3!"
    ] * 400
    texts = [f"the {text}" for text in texts] + [
        *EDGE_CASE_TEXTS,
        random_text(1, 100_000) + " Needle",
    ]
    items = [
        *EDGE_CASE_TEXTS,
        "w3 w2 w1 w1",
        "the",
        "NEEDLE absent",
        random_text(2, 30, 400),
        random_text(3, 9000),
    ]
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(documents(spark, texts))
    )
    items_df = with_conflicting_columns(
        make_df(spark, ITEM_SCHEMA, [*enumerate(items), (8, items[8]), (None, "w5")])
    )
    result = search_documents(docs, items_df, **division)
    assert_same_rows(result, brute_force_search(texts, items, 20))


def test_term_in_every_document_of_large_corpus_returns_no_hits(spark):
    docs = documents(spark, ["a"] * 600)
    assert search_documents(docs, make_df(spark, ITEM_SCHEMA, [(1, "a")])).isEmpty()


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a"]), (["a"], []), (["a"], [None, "?"])]
)
def test_empty_corpus_or_queries_return_no_rows(spark, texts, items):
    result = search_documents(
        documents(spark, texts), make_df(spark, ITEM_SCHEMA, enumerate(items))
    )
    assert result.columns == ["item_id", "rank", "doc_id", "score"] and result.isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    assert_job_matches_sql(spark, benchmark_matches, str(data_root / "sf0.01"))
