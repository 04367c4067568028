"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from tariffmill.llm import backoff
from tariffmill.llm.backoff import compute_backoff_scores
from tariffmill.llm.ngram_tables import build_count_table, score_with_count_table
from tariffmill.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import assert_same_rows, stored

SCORE_COLUMNS = ("doc_id", "n_words", "n_matched", "log_score")


def count_ngrams(text: str | None, order: int) -> Counter:
    tokens = [word.lower() for word in words(text)]
    counts = Counter({(): len(tokens)})
    for n in range(1, order + 1):
        counts.update(zip(*(tokens[start:] for start in range(n))))
    return counts


def reference_backoff_scores(
    texts: dict, training: list | None = None, order: int = 3
) -> list[tuple]:
    corpus_counts = Counter()
    for text in texts.values() if training is None else training:
        corpus_counts.update(count_ngrams(text, order))

    def score_ngram(ngram: tuple, held_out_counts: Counter) -> tuple[float, int]:
        count, context_count = (
            corpus_counts[key] - held_out_counts[key] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return (count + 1) / (context_count + 1), int(count > 0)
        if count:
            return count / context_count, len(ngram)
        lower_order_score, matched_order = score_ngram(ngram[1:], held_out_counts)
        return 0.4 * lower_order_score, matched_order

    rows = []
    for doc_id, text in texts.items():
        held_out_counts = count_ngrams(text, order) if training is None else Counter()
        tokens = tuple(word.lower() for word in words(text))
        scores = [
            score_ngram(tokens[max(end - order, 0) : end], held_out_counts)
            for end in range(1, len(tokens) + 1)
        ]
        matches_by_order = Counter(n for _, n in scores)
        log_score = math.fsum(math.log(value) for value, _ in scores)
        rows.append(
            (
                doc_id,
                len(tokens),
                [matches_by_order[n] for n in range(order + 1)],
                log_score,
            )
        )
    return rows


def test_scores_match_hand_computed_example(spark):
    training_df = documents(spark, ["a b c a b d"])
    row = compute_backoff_scores(documents(spark, ["A b d c z"]), training_df).first()
    # Factors: unigram "a", bigram "a b", trigram "a b d", then "c" and unseen "z" with two backoffs each.
    expected = 3 / 7 * (2 / 2) * (1 / 2) * (0.16 * 2 / 7) * (0.16 * 1 / 7)
    assert row["log_score"] == pytest.approx(math.log(expected))
    assert row["perplexity"] == pytest.approx(expected ** (-1 / 5))
    assert row["n_matched"] == [1, 2, 1, 1]


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (3, 1500), (5, 4000)])
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    texts = [random_text(seed, seed % 50, 4 + seed % 9) for seed in range(120)] + [
        random_text(1, 30)
    ] * 2
    scores_df = compute_backoff_scores(
        documents(spark, texts), order=order, block_bytes=block_bytes
    )
    assert_same_rows(
        scores_df.select(*SCORE_COLUMNS),
        reference_backoff_scores(dict(enumerate(texts)), order=order),
    )


@pytest.mark.parametrize("n_training", [0, 60])
def test_uses_only_training_corpus_counts_when_provided(spark, n_training):
    texts = [random_text(seed, 30, 12) for seed in range(40)]
    training = [random_text(seed, 30, 8) for seed in range(n_training)]
    scores_df = compute_backoff_scores(
        documents(spark, texts), documents(spark, training), block_bytes=2000
    )
    assert_same_rows(
        scores_df.select(*SCORE_COLUMNS),
        reference_backoff_scores(dict(enumerate(texts)), training),
    )


@pytest.mark.parametrize(
    "training", [None, [random_text(seed, 30, 8) for seed in range(30)]]
)
def test_multistage_shuffle_preserves_scores_and_limits_fanout(
    spark, monkeypatch, training
):
    max_row_counts = []
    original_with_counts = backoff._with_counts

    def spy_with_counts(ngrams_df, routing):
        max_row_counts.append(
            ngrams_df.groupBy("block", "n").count().agg({"count": "max"}).first()[0]
        )
        return original_with_counts(ngrams_df, routing)

    monkeypatch.setattr(backoff, "_with_counts", spy_with_counts)
    texts = [random_text(seed, seed % 50, 4 + seed % 9) for seed in range(70)]
    training_df = training and documents(spark, training)
    scores_df = compute_backoff_scores(
        documents(spark, texts), training_df, block_bytes=1000, fan=3
    )
    assert_same_rows(
        scores_df.select(*SCORE_COLUMNS),
        reference_backoff_scores(dict(enumerate(texts)), training),
    )
    assert len(max_row_counts) == (3 if training else 2) and max_row_counts[0] <= 3


@pytest.mark.parametrize(("order", "n_training"), [(1, 60), (4, 60), (3, 0)])
def test_saved_count_table_scores_new_documents(spark, tmp_path, order, n_training):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 30, 12).upper() for seed in range(40)),
        random_text(0, 20_000, 9),
    ]
    training = [random_text(seed, 30, 8) for seed in range(n_training)]
    build_count_table(documents(spark, training), order=order).write.parquet(
        str(tmp_path / "model")
    )
    docs_df = with_conflicting_columns(
        with_duplicate_and_null_ids(documents(spark, texts))
    )
    scores_df = score_with_count_table(
        docs_df, spark.read.parquet(str(tmp_path / "model")), order=order
    )
    expected = reference_backoff_scores(dict(enumerate(texts)), training, order)
    assert_same_rows(
        scores_df.drop("perplexity"),
        [(doc_id, n_words, log_score) for doc_id, n_words, _, log_score in expected],
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 100_000, 50), random_text(1, 500, 50)]
    scores_df = compute_backoff_scores(
        with_conflicting_columns(with_duplicate_and_null_ids(documents(spark, texts))),
        block_bytes=20_000,
    )
    assert_same_rows(
        scores_df.select(*SCORE_COLUMNS),
        reference_backoff_scores(dict(enumerate(texts))),
    )
    assert scores_df.filter("perplexity is null").count() == 4
    assert compute_backoff_scores(documents(spark, [])).isEmpty()


def test_query_matches_reference(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(tiny_dir, "documents")}
    assert_same_rows(
        language_model_scores(spark, tiny_dir).select(*SCORE_COLUMNS),
        reference_backoff_scores(texts),
    )
