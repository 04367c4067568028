"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from tariffmill.llm.documents import WHITE_SPACE
from tariffmill.llm.lines import apply_bitmaps, build_keep_bitmaps
from tariffmill.llm.queries import deduplicated_lines
from tariffmill.llm.queries_sql import DEDUPLICATED_LINES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def reference_deduplicate_lines(
    texts: list[str], min_documents: int, keep_first: bool
) -> list[str]:
    occurrences_by_line = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for position, line in enumerate(text.split("\n")):
            occurrences_by_line[line.strip(WHITE_SPACE).encode().lower()].append(
                (doc_id, position)
            )
    dropped = set()
    for key, occurrences in occurrences_by_line.items():
        if key and len({doc_id for doc_id, _ in occurrences}) >= min_documents:
            dropped.update(occurrences[keep_first:])
    return [
        "\n".join(
            line
            for position, line in enumerate(text.split("\n"))
            if (doc_id, position) not in dropped
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (3, True), (1, True)]
)
def test_deduplication_matches_reference_on_random_lines(
    spark, min_documents, keep_first
):
    rng = random.Random(0)

    def make_random_line() -> str:
        return "".join(rng.choices("aAbéÉ \t\r ", k=rng.randrange(7)))

    texts = [
        "\n".join(make_random_line() for _ in range(rng.choice([1, 5, 64, 200])))
        for _ in range(40)
    ]
    docs_df = documents(spark, texts)
    bitmaps_df = build_keep_bitmaps(
        docs_df, min_documents=min_documents, keep_first=keep_first
    )
    deduplicated_df = apply_bitmaps(docs_df, bitmaps_df).select("doc_id", "text")
    assert_same_rows(
        deduplicated_df,
        enumerate(reference_deduplicate_lines(texts, min_documents, keep_first)),
    )


def test_threshold_counts_distinct_documents_not_occurrences(spark):
    texts = ["ten\n" + "nine\n" * 5] * 9 + [" TEN\t"]
    line_counts_df = build_keep_bitmaps(documents(spark, texts)).select(
        "n_lines", "n_dropped"
    )
    assert_same_rows(line_counts_df, [(7, 1)] * 9 + [(1, 1)])


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [f"line {position}" for position in range(100_000)]
    lines[63] = lines[64_000] = "menu"
    docs_df = documents(spark, ["\n".join(lines), "menu", "other"])
    bitmaps_df = build_keep_bitmaps(docs_df, min_documents=2)
    assert to_sorted_tuples(bitmaps_df, "doc_id", "keep_bitmap") == [
        (0, [{"word": 0, "bits": (1 << 63) - 1}, {"word": 1000, "bits": -2}]),
        (1, [{"word": 0, "bits": -2}]),
        (2, []),
    ]
    expected_text = "\n".join(line for line in lines if line != "menu")
    deduplicated_df = apply_bitmaps(docs_df, bitmaps_df)
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (0, expected_text),
        (1, ""),
        (2, "other"),
    ]


def test_edge_case_rows_pass_through_unchanged(spark):
    base_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    docs_df = with_duplicate_and_null_ids(base_df)
    bitmaps_df = build_keep_bitmaps(docs_df, min_documents=2)
    assert to_sorted_tuples(apply_bitmaps(docs_df, bitmaps_df)) == to_sorted_tuples(
        base_df
    )
    assert to_sorted_tuples(bitmaps_df, "doc_id", "n_lines") == list(
        enumerate([1, 1, 2, 3, 1, 2, 1, 1])
    )
    assert build_keep_bitmaps(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, dirty_dir):
    docs_table = spark.read.parquet(f"{dirty_dir}/documents.parquet").toArrow()
    expected = run_sql(dirty_dir, DEDUPLICATED_LINES, documents=docs_table)
    result_df = deduplicated_lines(spark, dirty_dir)
    assert result_df.columns == expected.column_names and any(
        expected["n_dropped"].to_pylist()
    )
    assert_same_rows(result_df, to_sorted_tuples(expected))
