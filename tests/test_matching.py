"""Tests for similarity joins, search and code families against brute-force comparisons."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tariffmill.operators.components import connected_components
from tariffmill.plans import drafts, editions, quality, totals
from tariffmill.plans.shared_sql import AMOUNTS
from tariffmill.schemas import LEVELS
from tests import samples
from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    make_df,
    write_input_tables,
    run_sql,
    stored,
    to_sorted_tuples,
)


def normalize_nfkc(text: str) -> str:
    return unicodedata.normalize("NFKC", text)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for index, right_char in enumerate(right):
            substitution_cost = prev_costs[index] + (left_char != right_char)
            costs.append(
                min(substitution_cost, prev_costs[index + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def add_typos(text: str, n_typos: int, rng: random.Random, alphabet: str) -> str:
    """Return ``text`` with synthetic typos: random deletions, insertions and substitutions."""
    for _ in range(n_typos):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def test_unmapped_countries_suggests_nearest_name_by_edit_distance(spark, tmp_path):
    rng = random.Random(0)
    alphabet = "abAａｶカ𠮷 \u3000"
    known_names = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 12))) for _ in range(40)
    ]
    observed_names = [
        add_typos(name, rng.randrange(6), rng, alphabet) for name in known_names * 25
    ]
    rows = [
        samples.make_observation("金額", "1", country=f"1_{name}")
        for name in observed_names
    ]
    rows += [
        samples.make_observation("金額", "1", country=label)
        for label in (None, "no name")
    ]

    def normalize(name: str) -> str:
        return re.sub(r"\s", "", normalize_nfkc(name))

    expected = []
    for name, n_rows in Counter(
        name for name in observed_names if name not in known_names
    ).items():
        distance, best_match = min(
            (edit_distance(normalize(name), normalize(known)), known)
            for known in known_names
        )
        expected.append(
            (name, n_rows, *((best_match, distance) if distance <= 2 else (None, None)))
        )
    countries = [(name, "North") for name in [*known_names, None]]
    data_dir = write_input_tables(tmp_path, observations=rows, countries=countries)
    assert_same_rows(quality.unmapped_countries(spark, data_dir), expected)


def test_similar_labels_matches_brute_force_jaccard(spark, tiny_dir, tmp_path):
    rng = random.Random(0)
    labels = [
        row[level] for row in stored(tiny_dir, "master_drafts") for level in LEVELS
    ]
    typos = [add_typos(label, 1, rng, "ｱア𠮷A ") for label in labels[:1500] if label]
    boundary_cases = ["abcdef", "－－ＡＢＣ DEFG", "ab", "aaa", "aaaa", ""]
    rows = [{"level3": label} for label in labels + typos + boundary_cases]

    normalized = {
        re.sub(r"\s", "", normalize_nfkc((r["level3"] or "").lstrip("－")).lower())
        for r in rows
    }
    trigrams = {
        text: set(zip(text, text[1:], text[2:]))
        for text in sorted(normalized)
        if len(text) > 2
    }
    pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
        if not trigrams[a].isdisjoint(trigrams[b])
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.8]
    assert ("abcdef", "abcdefg", 0.8) in expected and len(expected) > 100
    assert_same_rows(
        drafts.similar_labels(spark, write_input_tables(tmp_path, master_drafts=rows)),
        expected,
    )


def test_search_ignores_case_and_character_width(spark, dirty_dir):
    matched_levels = defaultdict(list)
    for row in stored(dirty_dir, "hs_masters"):
        for level_no, level in enumerate(LEVELS):
            if (
                row["hs_code"] is not None
                and "lx形" in normalize_nfkc(row[level] or "").lower()
            ):
                matched_levels[row["edition_year"], row["hs_code"]].append(level_no)
    amounts = defaultdict(list)
    for row in run_sql(dirty_dir, AMOUNTS).to_pylist():
        amounts[row["period_year"], row["hs_code"]].append(row["amount"])
    expected = [
        (*key, min(matched_levels[key]), sum(amounts[key]), len(amounts[key]))
        for key in matched_levels
    ]
    assert_same_rows(totals.product_search(spark, dirty_dir, term="Ｌx形"), expected)


@pytest.mark.parametrize("edges_per_batch", [2, 10_000])
def test_connected_components_handles_long_chains_cycles_and_stars(
    spark, edges_per_batch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    nodes = random.Random(0).sample(range(1000), k=400)
    chain = nodes[:200]
    cycle = nodes[200:300]
    star = nodes[300:]
    edges = [*zip(chain, chain[1:]), *zip(cycle, [*cycle[1:], cycle[0]])]
    edges += [(star[0], node) for node in star] * 2
    expected = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
    ]
    edges_df = make_df(session, "a int, b int", edges)
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)


def test_split_and_merged_codes_form_one_family(spark, tmp_path):
    labels_by_year = {
        2020: {
            "010110000": "live horses",
            "010120000": "live mules",
            "010210000": "live horses",
        },
        2021: {"010111000": "live horses, pure", "010119000": "live horses or mules"},
    }
    masters = [
        {"edition_year": year, "hs_code": code, "level1": f"－{label}", "level2": ""}
        for year, labels in labels_by_year.items()
        for code, label in labels.items()
    ]
    amount_by_code = {
        "010110000": 30,
        "010120000": 10,
        "010111000": 20,
        "010119000": 80,
    }
    observations = [
        samples.make_observation("金額", str(amount), year=year, hs_code=code)
        for code, amount in amount_by_code.items()
        for year in labels_by_year
        if code in labels_by_year[year]
    ]
    data_dir = write_input_tables(
        tmp_path, hs_masters=masters * 2, observations=observations
    )

    assert_job_matches_sql(spark, editions.code_families, data_dir)
    weights_df = editions.concordance_weights(spark, data_dir)
    assert to_sorted_tuples(
        weights_df, "old_code", "new_code", "weight", "carried_amount"
    ) == [
        ("010110000", "010111000", 0.25, 7.5),
        ("010110000", "010119000", 0.75, 22.5),
        ("010120000", "010119000", 1.0, 10.0),
    ]
