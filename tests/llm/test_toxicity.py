"""Test toxicity scoring on held-out texts. The insults are synthetic test data."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from tariffmill.llm.documents import read_table
from tariffmill.llm.factorization import (
    Bags,
    FactorizationMachine,
    TrainingConfig,
    WindowFeatures,
    fit,
)
from tariffmill.llm.queries import toxicity_scores
from tariffmill.llm.toxicity import (
    DEFAULT_THRESHOLD,
    score_toxicity,
    extract_term_windows,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import make_df, records, stored, to_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_corpus(spark, n: int = 200):
    texts = [
        random_text(i, 40, 300) + " you Dolt, you ninny!" * (i % 4 == 0)
        for i in range(n)
    ]
    return documents(spark, texts), make_df(
        spark, LABEL_SCHEMA, [(i, int(i % 4 == 0)) for i in range(n)]
    )


def test_log_odds_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.arange(6), 0.3, rng.normal(size=6), rng.normal(size=(3, 6))
    )
    terms = np.array([0, 2, 3, 5])
    values = np.array([1.0, 2.0, 0.5, 1.5])
    scaled = model.factors[:, terms] * values
    expected = 0.3 + model.weights[terms] @ values + np.triu(scaled.T @ scaled, 1).sum()
    assert np.allclose(
        model.log_odds(Bags(terms, values, np.array([0, 4]))), [0.3, expected]
    )


@pytest.mark.parametrize("n_between", [20, 200])
def test_learns_pairwise_interactions_that_linear_weights_miss(n_between):
    # Each word is toxic for one group and neutral for the other, so it is not predictive on its own.
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(2000)]
    texts = [
        f"{('elves', 'robots')[group]} {random_text(i, n_between, 400)} {('rusty', 'leafy')[word]}"
        for i, (group, word) in enumerate(pairs)
    ]
    labels = np.array([int(group == word) for group, word in pairs])
    model = fit(
        extract_term_windows(pa.array(texts[:1500])), labels[:1500], TrainingConfig()
    )
    padded_texts = [
        f"{random_text(i, i, 400)} {texts[1500 + i]} {random_text(i, 900, 400)}"
        for i in range(500)
    ]
    held_out = extract_term_windows(pa.array(texts[1500:] + padded_texts))

    def compute_accuracy() -> float:
        return np.mean(
            (model.probabilities(held_out) >= DEFAULT_THRESHOLD)
            == np.tile(labels[1500:], 2)
        )

    assert compute_accuracy() > 0.97
    model.factors[:] = 0
    assert compute_accuracy() < 0.6


def reference_score(text: str | None, model: FactorizationMachine) -> float:
    term_index = {
        term % 2**32: index for index, term in enumerate(model.vocabulary.tolist())
    }

    def hash_terms(word: str) -> list[int]:
        tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", word.lower())
        prefixes = [
            token[:length]
            for token in tokens
            for length in (4, 6)
            if len(token) > length
        ]
        hashes = [
            xxhash.xxh3_64_intdigest(term.encode()) >> 32 for term in tokens + prefixes
        ]
        return hashes[: len(tokens)] + [
            2**32 - 1 - prefix_hash for prefix_hash in hashes[len(tokens) :]
        ]

    def compute_log_odds(window: list[str]) -> float:
        counts = Counter(
            term_index[term]
            for word in window
            for term in hash_terms(word)
            if term in term_index
        )
        x = {i: math.sqrt(count) for i, count in counts.items()}
        v = model.factors.T
        interactions = sum(x[i] * x[j] * v[i] @ v[j] for i, j in combinations(x, 2))
        return model.bias + sum(model.weights[i] * x[i] for i in x) + interactions

    doc_words = words(text)
    windows = (
        doc_words[start : start + 512]
        for start in range(0, max(len(doc_words) - 256, 1), 256)
    )
    return 1 / (1 + math.exp(-max(map(compute_log_odds, windows))))


def test_scores_match_sliding_window_reference(spark):
    mentions = ["", "Elves", "rusty-looking!", "Elves, so rusty-looking!"]
    texts = [
        f"{random_text(i, 3 * i, 300)} {mentions[i % 4]} {random_text(-i, i, 300)}"
        for i in range(400)
    ]
    labels = make_df(spark, LABEL_SCHEMA, [(i, int(i % 4 == 3)) for i in range(400)])
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    model = train_toxicity(docs, labels)
    model.factors = np.random.default_rng(0).normal(0, 0.1, (2, len(model.weights)))
    for text, score in to_sorted_tuples(score_toxicity(docs, model), "text", "score"):
        assert score == pytest.approx(reference_score(text, model), abs=1e-5)


def test_detection_is_robust_to_clean_padding(large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in stored(large_dir, "labels")}
    rows = [
        row
        for row in stored(large_dir, "documents")
        if labels.get(row["doc_id"]) is not None
    ]
    texts = [r["text"] for r in rows]
    is_toxic = np.array([labels[r["doc_id"]] for r in rows])
    model = fit(
        extract_term_windows(pa.array(texts[1000:])), is_toxic[1000:], TrainingConfig()
    ).pruned()
    clean_words = words(
        " ".join(text for text, y in zip(texts[1000:], is_toxic[1000:]) if not y)
    )

    def predict_with_padding(n_words: int) -> np.ndarray:
        padded_texts = [
            " ".join([*clean_words[99 * i : 99 * i + n_words], texts[i]])
            for i in range(1000)
        ]
        windows = extract_term_windows(pa.array(padded_texts), model.vocabulary)
        return model.probabilities(windows) >= DEFAULT_THRESHOLD

    baseline_preds = predict_with_padding(0)
    padded_preds = predict_with_padding(5000)
    is_positive = is_toxic[:1000] == 1
    assert (
        padded_preds[is_positive].mean()
        > baseline_preds[is_positive].mean() - 0.02
        > 0.85
    )
    assert padded_preds[~is_positive].mean() < 0.005


def test_learns_rare_toxic_term_among_more_frequent_terms():
    # Each of the 150,000 clean terms appears in seven examples; the toxic term appears in six.
    toxic_term = 150_000
    clean_rows = np.arange(toxic_term).reshape(-1, 500)
    rows = [
        *np.tile(clean_rows, (7, 1)),
        *(np.append(terms, toxic_term) for terms in clean_rows[:6]),
    ]

    def make_features(rows: list[np.ndarray]) -> WindowFeatures:
        terms = np.concatenate(rows)
        bags = Bags(
            terms, np.ones(len(terms), np.float32), np.array([len(row) for row in rows])
        )
        return WindowFeatures(bags, np.ones(len(rows), int))

    model = fit(
        make_features(rows),
        np.array([int(toxic_term in row) for row in rows]),
        TrainingConfig(),
    )
    toxic_score, clean_score = model.probabilities(
        make_features([np.append(clean_rows[-1], toxic_term), clean_rows[-1]])
    )
    assert toxic_score >= DEFAULT_THRESHOLD > clean_score
    assert len(model.vocabulary) == toxic_term + 1


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    scores = toxicity_scores(spark, large_dir)
    rows = records(
        scores.join(read_table(spark, large_dir, "labels"), "doc_id", "left")
    )
    assert len(rows) == read_table(spark, large_dir, "documents").count()
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    recall, false_positive_rate = (
        np.mean(
            [
                row["predicted"]
                for row in rows
                if row["held_out"] and row["toxic"] == label
            ]
        )
        for label in (1, 0)
    )
    assert recall > 0.88 and false_positive_rate < 0.005


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, tiny_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert to_sorted_tuples(toxicity_scores(spark, str(tmp_path))) == to_sorted_tuples(
        toxicity_scores(spark, tiny_dir)
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs, labels = make_toxic_corpus(spark)
    edge_case_labels = make_df(
        spark, LABEL_SCHEMA, [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    )
    model = train_toxicity(
        with_conflicting_columns(with_duplicate_and_null_ids(docs)),
        labels.union(edge_case_labels),
    )
    text_with_toxic_suffix = random_text(1, 100_000, 300) + " you DOLT, you ninny"
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100_000, 300), text_with_toxic_suffix]
    scored_df = score_toxicity(
        with_conflicting_columns(with_duplicate_and_null_ids(documents(spark, texts))),
        model,
    )
    predictions = to_sorted_tuples(scored_df, "text", "predicted")
    assert len(predictions) == 3 * len(texts)
    assert all(
        predicted == (text == text_with_toxic_suffix) for text, predicted in predictions
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_training_sample_is_bounded_and_may_be_empty(spark):
    docs, labels = make_toxic_corpus(spark)
    assert len(train_toxicity(docs, labels, max_examples=3).vocabulary) <= 3 * 48 / 2
    assert len(train_toxicity(docs, labels, max_entries=200).vocabulary) <= 200 / 2
    untrained_model = train_toxicity(docs, make_df(spark, LABEL_SCHEMA, []))
    assert to_sorted_tuples(
        score_toxicity(docs, untrained_model).select("score").distinct()
    ) == [(0.5,)]
