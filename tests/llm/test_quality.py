"""Test quality rules against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tariffmill.llm.documents import read_table
from tariffmill.llm.quality import QualityRule, apply_quality_rules
from tariffmill.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_single_native_scan,
    documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import assert_same_rows, stored, to_sorted_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_TEXT = "\n".join(f"The {random_text(line, 8)} of it." for line in range(10))


def reference_quality_metrics(doc_id: int, text: str | None) -> tuple:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_metrics_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(0)
    alphabet = ["a", "b", "é", "A", "#", " ", " ", "\n", "\r", "\t"]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx ",
        random_text(1, 200_000, 60),
    ]
    result = apply_quality_rules(documents(spark, texts))
    assert_same_rows(
        result.select(*BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in enumerate(texts)],
    )


def test_base_thresholds_are_inclusive(spark):
    passage = random_text(1, 15)
    texts = [
        random_text(2, 49),
        random_text(2, 50),
        *(f"{passage} {random_text(3, n)} {passage}" for n in (30, 29)),
    ]
    result = apply_quality_rules(documents(spark, texts), rules=())
    assert to_sorted_tuples(result, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_each_rule_rejects_violating_text(spark):
    cases = {
        CLEAN_TEXT: [],
        CLEAN_TEXT.replace(" ", "## "): ["symbol_ratio", "stop_word_ratio"],
        CLEAN_TEXT.replace("w", "WWW"): ["capital_ratio"],
        CLEAN_TEXT.replace("w", "w" * 15): ["mean_word_length"],
        CLEAN_TEXT.replace("w", "1"): ["letter_word_ratio"],
        CLEAN_TEXT.replace("The", "•The"): ["bullet_line_ratio"],
        CLEAN_TEXT.replace(".", "..."): ["ellipsis_line_ratio"],
        CLEAN_TEXT + "\nMenu" * 7: ["dup_line_ratio"],
    }
    result = apply_quality_rules(documents(spark, list(cases)))
    expected = [
        (i, not failed_rules, failed_rules)
        for i, failed_rules in enumerate(cases.values())
    ]
    assert to_sorted_tuples(result, "doc_id", "kept", "failed_rules") == expected


def test_custom_rules_are_applied_and_validated(spark):
    docs = documents(spark, [CLEAN_TEXT])
    assert not apply_quality_rules(docs, [QualityRule("n_lines", maximum=9)]).first()[
        "kept"
    ]
    with pytest.raises(ValueError, match="colour"):
        apply_quality_rules(docs, [QualityRule("colour")])


def test_evaluates_every_row_regardless_of_id_and_extra_columns(spark):
    result = apply_quality_rules(
        with_conflicting_columns(
            with_duplicate_and_null_ids(documents(spark, [CLEAN_TEXT]))
        )
    )
    expected = [(doc_id, 110, True, "clash") for doc_id in (0, 0, None)]
    assert to_sorted_tuples(result, "doc_id", "n_words", "kept", "score") == expected
    assert apply_quality_rules(documents(spark, [])).select("kept").isEmpty()


def test_query_matches_reference_in_single_native_scan(spark, dirty_dir):
    result = quality_verdicts(spark, dirty_dir)
    assert_single_native_scan(result.filter("kept"))
    expected = [
        reference_quality_metrics(row["doc_id"], row["text"])
        for row in stored(dirty_dir, "documents")
    ]
    assert_same_rows(result.select(*BASE_COLUMNS), expected)

    # The base rules reject short texts regardless of quality, so only compare rows that pass them.
    labelled_df = result.filter("not base_failed").join(
        read_table(spark, dirty_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        to_sorted_tuples(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.01
