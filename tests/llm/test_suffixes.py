"""Test passage deduplication against a brute-force n-gram index."""

import random
from collections import defaultdict
from itertools import groupby

import pytest

from tariffmill.llm.queries import repeated_passages
from tariffmill.llm.suffixes import remove_duplicate_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import records, stored, to_sorted_tuples

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that suffixes sharing a seed span many batches."""
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "17")
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def positions_to_spans(positions: set[int]) -> list[dict]:
    groups = groupby(enumerate(sorted(positions)), lambda item: item[1] - item[0])
    runs = ([position for _, position in group] for _, group in groups)
    return [{"start": run[0], "stop": run[-1] + 1} for run in runs]


def brute_force_spans(texts: dict[int, str | None], n: int) -> dict[int, tuple]:
    ngram_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = words(text)
        for start in range(len(tokens) - n + 1):
            ngram_index[" ".join(tokens[start : start + n])].append((doc_id, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in ngram_index.values():
        for positions_by_doc, selected in (
            (repeated, occurrences),
            (removed, occurrences[1:]),
        ):
            for doc_id, start in selected if len(occurrences) > 1 else ():
                positions_by_doc[doc_id].update(range(start, start + n))
    return {
        doc_id: (
            positions_to_spans(repeated[doc_id]),
            positions_to_spans(removed[doc_id]),
        )
        for doc_id in texts
    }


def collect_spans(df) -> dict[int, tuple]:
    return {row["doc_id"]: (row["repeated"], row["removed"]) for row in records(df)}


@pytest.mark.parametrize(
    ("min_words", "vocabulary"), [(1, 900), (3, 12), (7, 3), (13, 2)]
)
def test_dense_random_duplicates_match_brute_force(
    spark, tiny_batches, min_words, vocabulary
):
    texts = [random_text(seed, seed % 70, vocabulary) for seed in range(70)]
    actual = collect_spans(
        remove_duplicate_passages(documents(spark, texts), min_words=min_words)
    )
    assert actual == brute_force_spans(dict(enumerate(texts)), min_words)


def test_keeps_one_copy_of_high_frequency_passage(spark, tiny_batches):
    rng = random.Random(0)
    passage = random_text(0, 90).split()
    texts = []
    for seed in range(1, 240):
        excerpt = (
            passage[rng.randrange(25) : rng.randrange(65, 91)] if seed % 3 == 0 else []
        )
        texts.append(
            " ".join(
                [
                    random_text(seed, rng.randrange(60)),
                    *excerpt,
                    random_text(seed + 999, 30),
                ]
            )
        )
    actual = collect_spans(remove_duplicate_passages(documents(spark, texts)))
    assert actual == brute_force_spans(dict(enumerate(texts)), 50)


def test_removes_only_later_duplicates_of_at_least_fifty_words(spark):
    long = random_text(1, 50)
    short = random_text(2, 49)
    texts = [
        f"a {long} b {short} c",
        f"d\n{long.replace(' ', '  ')}\ne  {short} f",
        long,
    ]
    cleaned = to_sorted_tuples(
        remove_duplicate_passages(documents(spark, texts)), "doc_id", "text"
    )
    assert cleaned == [(0, texts[0]), (1, f"d\ne  {short} f"), (2, "")]


def test_handles_edge_case_rows(spark):
    long_text = random_text(3, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{random_text(4, 60)} {long_text[-2000:]}",
        "la " * 300,
    ]
    result = remove_duplicate_passages(
        with_conflicting_columns(with_duplicate_and_null_ids(documents(spark, texts)))
    )
    rows = sorted(records(result), key=lambda row: row["doc_id"])
    assert [row["n_words"] for row in rows] == [len(words(text)) for text in texts]
    assert [row["text"] for row in rows[:-2]] == [text or "" for text in texts[:-2]]
    assert collect_spans(result) == brute_force_spans(dict(enumerate(texts)), 50)
    assert remove_duplicate_passages(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, dirty_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(dirty_dir, "documents")}
    assert collect_spans(repeated_passages(spark, dirty_dir)) == brute_force_spans(
        texts, 50
    )
