"""Test source mixing against hand-computed token budgets and sampling invariants."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F

from tariffmill.llm.mixing import MixtureLevel, mix_sources
from tariffmill.llm.queries import source_mixture
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from tests.support import make_df, records, stored, to_sorted_tuples


def make_corpus(spark, available_tokens: dict[tuple, int]):
    """Build a corpus of one-word documents so that every budget can be met exactly."""
    leaves = [
        leaf for leaf, n_tokens in available_tokens.items() for _ in range(n_tokens)
    ]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, "word", *leaf) for doc_id, leaf in enumerate(leaves)],
    )


def tokens_by_leaf(mixture_df) -> dict[tuple, int]:
    return {
        tuple(path): n
        for path, n in to_sorted_tuples(
            mixture_df.groupBy("path").agg(F.sum("n_tokens"))
        )
    }


def make_levels(languages=None, sources=None) -> list[MixtureLevel]:
    return [
        MixtureLevel(F.col("lang"), languages or {}),
        MixtureLevel(F.col("source"), sources or {}),
    ]


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        pytest.param(80, (10, 10, 20, 40), id="by weight"),
        pytest.param(200, (10, 30, 60, 100), id="a shortage stays among siblings"),
        pytest.param(
            500, (10, 50, 90, 350), id="then it goes to the parent's siblings"
        ),
        pytest.param(9999, (10, 50, 90, 400), id="no more than there is"),
    ],
)
def test_allocates_budget_hierarchically(spark, budget, expected):
    available_tokens = {
        ("de", "a"): 10,
        ("de", "b"): 50,
        ("de", "c"): 90,
        ("en", "a"): 400,
    }
    mixture_df = mix_sources(
        make_corpus(spark, available_tokens),
        make_levels(sources={"c": 2}),
        budget_tokens=budget,
    )
    assert tokens_by_leaf(mixture_df) == dict(zip(available_tokens, expected))


def test_full_epochs_precede_partial_epoch(spark):
    docs_df = make_corpus(
        spark, {("de", "a"): 20, ("en", "a"): 100, ("fr", "a"): 5, ("fr", "shut"): 50}
    )
    mixture_df = mix_sources(
        docs_df, make_levels(sources={"shut": 0}), budget_tokens=115, max_epochs=3
    )
    counts_by_epoch = Counter(
        (row["path"][0], row["epoch"]) for row in records(mixture_df)
    )
    assert counts_by_epoch == {
        **{("de", 0): 20, ("de", 1): 20, ("de", 2): 10},
        **{("en", 0): 50},
        **{("fr", 0): 5, ("fr", 1): 5, ("fr", 2): 5},
    }


def test_leaf_selects_shortest_prefix_of_seeded_order_that_meets_budget(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(doc_id, rng.randint(1, 40)), "en", "a")
        for doc_id in range(400)
    ]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows)

    def collect_sorted_samples(df, **options) -> list[tuple]:
        mixture_df = mix_sources(df, make_levels(), max_epochs=2, **options)
        return sorted(
            to_sorted_tuples(mixture_df, "epoch", "draw", "doc_id", "n_tokens")
        )

    all_samples = collect_sorted_samples(docs_df, budget_share=2)
    assert [sample[2] for sample in all_samples[:400]] != [
        sample[2] for sample in all_samples[400:]
    ]
    n_needed = 1 + sum(
        total < 11_000 for total in accumulate(sample[3] for sample in all_samples)
    )
    assert (
        collect_sorted_samples(docs_df.repartition(5), budget_tokens=11_000)
        == all_samples[:n_needed]
    )
    assert (
        collect_sorted_samples(docs_df, budget_tokens=11_000, seed=1)
        != all_samples[:n_needed]
    )


def reference_mixture(
    rows: list[tuple], weights: list[dict], budget: int, max_epochs: int
) -> list:
    """Return the sampled (doc_id, epoch) pairs, allocating the budget recursively with exact fractions."""

    def compute_sort_key(epoch: int, doc_id: int) -> int:
        digest = 42
        for value, n_bytes in ((0, 4), (epoch, 4), (doc_id, 8)):
            digest = xxhash.xxh64_intdigest(value.to_bytes(n_bytes, "little"), digest)
        return digest ^ 1 << 63

    def sample_leaf(docs: list[tuple], remaining_budget: int):
        for epoch in range(max_epochs):
            for doc_id, text, *_ in sorted(
                docs, key=lambda doc: compute_sort_key(epoch, doc[0])
            ):
                if remaining_budget > 0:
                    yield doc_id, epoch
                remaining_budget -= len(words(text))

    def sample_node(docs: list[tuple], depth: int, remaining_budget: Fraction):
        if depth == len(weights):
            yield from sample_leaf(docs, int(remaining_budget + Fraction(1, 2)))
            return
        children = {
            name: [doc for doc in docs if doc[2 + depth] == name]
            for name in weights[depth]
        }
        available_tokens = {
            name: sum(len(words(doc[1])) for doc in child_docs)
            for name, child_docs in children.items()
        }
        pending_weights = dict(weights[depth])
        for name in sorted(
            children, key=lambda name: available_tokens[name] / pending_weights[name]
        ):
            allocation = min(
                available_tokens[name] * max_epochs,
                remaining_budget
                * pending_weights[name]
                / sum(pending_weights.values()),
            )
            yield from sample_node(children[name], depth + 1, Fraction(allocation))
            remaining_budget -= allocation
            del pending_weights[name]

    return sorted(sample_node(rows, 0, Fraction(budget)))


@pytest.mark.parametrize("budget", [1501, 9001])
def test_mixture_matches_reference(spark, budget):
    choice = random.Random(0).choice
    rows = [
        (i, random_text(i, 1 + i % 37), choice("eeeeeedf"), choice("aaaaabbc"))
        for i in range(300)
    ]
    weights = [{"e": 3, "d": 7, "f": 1}, {"a": 1, "b": 2, "c": 4}]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    mixture_df = mix_sources(
        docs_df, make_levels(*weights), budget_tokens=budget, max_epochs=3
    )
    assert sorted(to_sorted_tuples(mixture_df, "doc_id", "epoch")) == reference_mixture(
        rows, weights, budget, 3
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None, "en", "a"),
        (1, "", "en", "a"),
        (2, "a b", None, None),
        (3, random_text(0, 10**5)),
    ]
    docs_df = with_conflicting_columns(
        with_duplicate_and_null_ids(make_df(spark, DOCUMENT_SCHEMA, rows))
    )
    mixture_df = mix_sources(docs_df, make_levels())
    assert to_sorted_tuples(mixture_df, "doc_id", "path", "epoch") == [
        (2, [None, None], 0),
        (3, [None, None], 0),
    ]
    assert mix_sources(make_df(spark, DOCUMENT_SCHEMA, []), make_levels()).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        make_levels({"en": -1})


def test_query_token_shares_match_domain_weights(spark, large_dir):
    total_tokens = sum(
        len(words(row["text"])) for row in stored(large_dir, "documents")
    )
    shares_df = (
        source_mixture(spark, large_dir)
        .groupBy("domain")
        .agg(F.sum("n_tokens") / total_tokens)
    )
    weights = {"web": 0.5, "books": 0.2, "wikis": 0.15, "forums": 0.15}
    assert dict(to_sorted_tuples(shares_df)) == pytest.approx(weights, abs=0.01)
