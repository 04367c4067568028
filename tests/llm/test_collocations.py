"""Test phrase counts and collocations against brute-force in-memory counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tariffmill.llm.collocations import (
    PhraseCounts,
    ShardingConfig,
    rank_collocations,
    count_phrases,
)
from tariffmill.llm.queries import phrase_collocations
from tariffmill.llm.quotient_filter import KeyCode, Tally, merge
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    make_df,
    records,
    to_sorted_tuples,
)


def all_phrases(rows: list[tuple], max_words: int = 4) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(size)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def brute_force_collocations(
    rows: list[tuple], min_count: int, top: int
) -> list[tuple]:
    counts, expected = all_phrases(rows), []
    for lang in {lang for lang, _ in counts}:
        freqs = {
            words: count
            for (phrase_lang, words), count in counts.items()
            if phrase_lang == lang
        }
        n_words = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates = {
            " ".join(ngram): ngram
            for ngram in freqs
            if len(ngram) > 1 and freqs[ngram] >= min_count
        }
        scored = []
        for phrase, words in candidates.items():
            freq = freqs[words]
            containing_ngrams = (
                ngram
                for other, ngram in candidates.items()
                if f" {phrase} " in f" {other} "
            )
            if not any(
                ngram != words and 100 * freqs[ngram] >= 80 * freq
                for ngram in containing_ngrams
            ):
                split_freqs = [
                    (freqs[words[:k]], freqs[words[k:]]) for k in range(1, len(words))
                ]
                left, right = min(
                    split_freqs, key=lambda pair: 2_000_000 * freq // sum(pair)
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        n_words,
                        2_000_000 * freq // (left + right),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return expected


def make_edge_case_rows() -> list[tuple]:
    choice = random.Random(0).choice
    fragments = [
        *"abcAB",
        "É",
        "é",
        "😀",
        "ｚ",
        "New York",
        "new york city",
        "la la la",
        "x\x00y",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\r\n", "\x0b", "?!", "\xa0", "-"]
    texts = [
        "".join(choice(fragments) + choice(separators) for _ in range(60))
        for _ in range(90)
    ]
    texts += [*EDGE_CASE_TEXTS * 4, "same old song " * 20_000]
    rows = [
        (i % 50, text, choice(["en", "en", "", "und", None]))
        for i, text in enumerate(texts)
    ]
    return [*rows, *rows[:5], (None, texts[0], "en")]


@pytest.mark.parametrize(
    ("id_bits", "n_ids"), [(1, 2), (11, 3), (16, 4), (19, 4), (33, 6)]
)
def test_merged_filters_preserve_all_ngrams_and_counts(id_bits, n_ids):
    rng = np.random.default_rng(0)
    codec = KeyCode(id_bits, n_ids)
    pool = rng.integers(1 << id_bits, size=(3000, n_ids), dtype=np.uint64)
    blocks = [pool[rng.integers(3000, size=size)] for size in (1, 2, 900, 5000)]
    blocks.append(np.tile(pool[0], (70_000, 1)))
    filters_by_shard = {}
    for ngrams in blocks:
        for shard, shard_filter in Tally.of(codec.encode(ngrams.T)).filters(
            codec, shard_bits=3
        ):
            filters_by_shard.setdefault(shard, []).append(shard_filter)
    merged = [merge(filters, codec) for filters in filters_by_shard.values()]
    actual = [
        (*ids, n)
        for keys, counts in merged
        for ids, n in zip(codec.decode(keys), counts)
    ]
    expected = Counter(map(tuple, np.concatenate(blocks).tolist()))
    assert sorted(actual) == sorted((*ids, n) for ids, n in expected.items())


def test_keys_with_same_prefix_are_counted_separately():
    keys = np.array([[5, 2], [5, 1], [5, 2], [4, 9], [5, 1], [5, 2]], np.uint64)
    tally = Tally.of(keys)
    assert (tally.keys.tolist(), tally.counts.tolist()) == (
        [[4, 9], [5, 1], [5, 2]],
        [1, 2, 3],
    )


def test_skewed_ngrams_are_evenly_sharded_and_compressed():
    codec = KeyCode(20, 4)
    distinct_ids = np.arange(1 << 17, dtype=np.uint64)
    hot_ids = np.full(len(distinct_ids), 7, np.uint64)
    filters = [
        shard_filter
        for _, shard_filter in Tally.of(
            codec.encode([hot_ids, hot_ids, hot_ids, distinct_ids])
        ).filters(codec, 4)
    ]
    sizes = [
        sum(len(field) for field in shard_filter if isinstance(field, bytes))
        for shard_filter in filters
    ]
    assert len(sizes) == 16 and max(sizes) < 1.1 * min(sizes)
    assert 8 * sum(sizes) < (codec.key_bits - 10) * len(distinct_ids)


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(2000, 5000, fan_bits=2)]
)
def test_counts_are_exact_regardless_of_sharding(spark, sharding):
    rows = [
        *make_edge_case_rows(),
        *((i, random_text(i % 40, 300, 3000), "de") for i in range(120)),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(5)
    )
    phrases_df = count_phrases(
        docs_df, max_words=6, min_count=3, sharding=sharding
    ).phrases
    actual = [
        ((row["lang"], tuple(row["words"])), row["count"])
        for row in records(phrases_df)
    ]
    assert sorted(actual) == sorted(
        item for item in all_phrases(rows, 6).items() if item[1] >= 3
    )


def test_collocations_match_brute_force_on_edge_case_rows(spark):
    rows = make_edge_case_rows()
    counts = count_phrases(make_df(spark, DOCUMENT_SCHEMA, rows), min_count=2)
    assert_same_rows(
        rank_collocations(counts, top=150),
        brute_force_collocations(rows, min_count=2, top=150),
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    large_count = 2**62
    phrases = [
        ("en", ["a"], large_count + 3),
        ("en", ["b"], large_count),
        ("en", ["a", "b"], large_count),
    ]
    counts = PhraseCounts(
        make_df(spark, "lang string, words array<string>, count long", phrases),
        make_df(spark, "lang string, n long", [("en", large_count)]),
    )
    assert to_sorted_tuples(rank_collocations(counts), "phrase", "score") == [
        ("a b", 999_999)
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "too rare to count"]])
def test_returns_no_phrases_without_frequent_words(spark, texts):
    assert rank_collocations(count_phrases(documents(spark, texts))).isEmpty()


def test_query_matches_reference_sql(spark, dirty_dir):
    assert_job_matches_sql(spark, phrase_collocations, dirty_dir)
