"""Test license detection against a brute-force comparison of passages and templates."""

import random
import time

import pytest
import regex

from tariffmill.llm import license_templates as wording
from tariffmill.llm.license_templates import LicenseTemplate
from tariffmill.llm.licenses import (
    MAX_TERMS_PER_BIGRAM,
    PASSAGE_BREAK_PATTERNS,
    scan_licenses,
)
from tariffmill.llm.queries import license_findings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_single_native_scan,
    documents,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import stored, to_sorted_tuples


def gnu_header(variant: str, version: str, work: str = "program") -> str:
    return wording.GNU_HEADER.format(
        work=work, name=f"GNU {variant} Public License", version=version
    )


def bigrams(text: str) -> set[tuple]:
    terms = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return set(zip(terms, terms[1:]))


def nearest(passage: str, templates: list[LicenseTemplate]) -> tuple[float, str]:
    passage_bigrams = bigrams(passage)
    return min(
        (
            -2
            * len(passage_bigrams & bigrams(template_text))
            / (len(passage_bigrams) + len(bigrams(template_text))),
            name,
        )
        for name, template_text in templates
    )


def reference_matching_runs(
    text: str, templates: list[LicenseTemplate], min_dice: float
) -> list[str]:
    parts = regex.split("|".join(PASSAGE_BREAK_PATTERNS), text)
    segments = [
        terms for part in parts if (terms := regex.findall(r"[\p{L}\p{N}]+", part))
    ]
    candidates = []
    for end in range(1, len(segments) + 1):
        for first in range(end):
            terms, tail_terms = sum(segments[first:end], []), sum(
                segments[first + 1 : end], []
            )
            run, start = " ".join(terms), sum(map(len, segments[:first]))
            has_enough_bigrams = len(terms) <= MAX_TERMS_PER_BIGRAM * len(bigrams(run))
            if has_enough_bigrams and bigrams(run) != bigrams(" ".join(tail_terms)):
                candidates.append((*nearest(run, templates), len(terms), start, run))
        candidates = deduplicate_runs(candidates, min_dice)
    return [run for *_, run in candidates]


def deduplicate_runs(runs: list[tuple], min_dice: float) -> list[tuple]:
    selected = {}
    for run in sorted(runs):
        _, name, length, start, _ = run
        positions = set(range(start, start + length))
        overlap_licenses = [
            selected_run[1]
            for selected_run, covered in selected.items()
            for _ in positions & covered
        ]
        if (
            name not in overlap_licenses
            and 2 * len(overlap_licenses) / (len(overlap_licenses) + length) < min_dice
        ):
            selected[run] = positions
    return list(selected)


def brute_force_license_matches(
    text: str, templates: list[LicenseTemplate], min_dice: float
) -> list[dict]:
    best_scores = {}
    parts = [
        part
        for pattern in PASSAGE_BREAK_PATTERNS
        for part in regex.split(pattern, text)
    ]
    for passage in [text, *parts, *reference_matching_runs(text, templates, min_dice)]:
        neg_dice, name = nearest(passage, templates)
        if -neg_dice >= min_dice:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    ranked = sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))
    return [{"license": name, "dice": dice} for name, dice in ranked]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(0)

    def make_random_text(fragments: list[str], max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(2, max_fragments)))

    templates = [
        LicenseTemplate(f"L{i % 5}", make_random_text(["a ", "b ", "c ", "d "], 14))
        for i in range(12)
    ]
    texts = [
        make_random_text(["a ", "b ", "C ", "d ", "e ", ". ", "\n"], 30)
        for _ in range(300)
    ]
    result_df = scan_licenses(documents(spark, texts), templates, min_dice=min_dice)
    licenses_by_text = dict(to_sorted_tuples(result_df, "text", "licenses"))
    assert licenses_by_text == {
        text: brute_force_license_matches(text, templates, min_dice) for text in texts
    }
    assert any(licenses_by_text.values())


def test_detects_licenses_regardless_of_formatting(spark):
    # The copyright holder is made up for the test.
    mit = (
        "Copyright (c) 2031 Example Org\n"
        + wording.MIT_GRANT
        + "\n"
        + wording.MIT_CONDITIONS
    )
    apache_comment = wording.APACHE_HEADER.upper().replace("\n", "\r\n# ")
    bsd3_clauses = wording.BSD_TWO_CLAUSES + wording.BSD_THIRD_CLAUSE
    cases = {
        mit: ["MIT"],
        f"{apache_comment}\n{random_text(0, 500)}": ["Apache-2.0"],
        bsd3_clauses + wording.BSD_DISCLAIMER: ["BSD-3-Clause"],
        wording.BSD_TWO_CLAUSES + wording.BSD_DISCLAIMER: ["BSD-2-Clause"],
        f"{random_text(1, 100_000)}\nLicenced under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "By Example Org. All rights reserved. Released under the MIT license!": [
            "MIT",
            "LicenseRef-All-Rights-Reserved",
        ],
        "She studied at MIT and holds a license to drive under the bridge.": [],
    }
    result_df = scan_licenses(documents(spark, list(cases)))
    assert dict(to_sorted_tuples(result_df, "text", "licenses.license")) == cases


def test_detects_multi_paragraph_license_in_long_text(spark):
    clauses = regex.sub(r"\n(?=\d\.)", "\n\n", wording.BSD_TWO_CLAUSES)
    bsd2 = clauses + wording.BSD_DISCLAIMER
    bsd3 = clauses + wording.BSD_THIRD_CLAUSE + wording.BSD_DISCLAIMER
    cases = {
        bsd2: ["BSD-2-Clause"],
        bsd3: ["BSD-3-Clause"],
        bsd3.replace("\n", "\r\n# "): ["BSD-3-Clause"],
        bsd3.replace("\n", " "): ["BSD-3-Clause"],
        bsd3 + bsd3: ["BSD-3-Clause"],
        bsd2 + bsd3 + bsd2: ["BSD-2-Clause", "BSD-3-Clause"],
        gnu_header("General", "3").replace(" ", "\n\n"): ["GPL-3.0"],
        "again and again\n" * 5000 + bsd2: ["BSD-2-Clause"],
    }
    texts = [
        f"{random_text(0, 1000)}. {license_text} {random_text(1, 1000)}"
        for license_text in cases
    ]
    licenses_by_text = dict(
        to_sorted_tuples(scan_licenses(documents(spark, texts)), "text", "licenses")
    )
    assert [licenses_by_text[text] for text in texts] == [
        [{"license": name, "dice": 1.0} for name in names] for names in cases.values()
    ]


def test_distinguishes_similarly_worded_licenses(spark):
    notice = "This work is licensed under a Creative Commons {} License."
    body = random_text(0, 900)
    truncated_bsd = wording.BSD_TWO_CLAUSES + wording.BSD_DISCLAIMER[:-9]
    cases = {
        notice.format("Attribution 4.0 International"): "CC-BY-4.0",
        notice.format("Attribution-NoDerivatives 4.0 International"): "CC-BY-ND-4.0",
        notice.format(
            "Attribution-NonCommercial-ShareAlike 4.0 International"
        ): "CC-BY-NC-SA-4.0",
        notice.format(
            "Attribution-NonCommercial-NoDerivs 3.0 Unported"
        ): "CC-BY-NC-ND-3.0",
        gnu_header("General", "1"): "GPL-1.0",
        gnu_header("Affero General", "3"): "AGPL-3.0",
        gnu_header("Lesser General", "3", work="tool"): "LGPL-3.0",
        gnu_header("Lesser General", "2.1", work="library"): "LGPL-2.1",
        f"  GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n{body}": "LGPL-3.0",
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{body}": "CC0-1.0",
        "// SPDX-License-Identifier: MIT\nint main;": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "# SPDX-License-Identifier: Zlib": None,
        "All rights reserved." + truncated_bsd: "BSD-2-Clause",
        "All rights reserved." + wording.MIT_GRANT: "MIT",
        "All rights reserved.": wording.ALL_RIGHTS_RESERVED_ID,
    }
    assert (
        dict(
            to_sorted_tuples(
                scan_licenses(documents(spark, list(cases))), "text", "license"
            )
        )
        == cases
    )


def test_runtime_scales_linearly_with_notices_per_document(spark):
    def time_scan(n_texts: int, n_notices: int) -> float:
        text = "".join(
            f"Part {n}.\nReleased under the MIT License.\n" for n in range(n_notices)
        )
        result_df = scan_licenses(documents(spark, [text] * n_texts, partitions=1))
        start = time.perf_counter()
        assert to_sorted_tuples(result_df, "license") == [("MIT",)] * n_texts
        return time.perf_counter() - start

    baseline_seconds = time_scan(200, 40)
    assert time_scan(1, 8000) < 5 * baseline_seconds


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "Released under the ISC License."]
    result_df = scan_licenses(
        with_conflicting_columns(with_duplicate_and_null_ids(documents(spark, texts)))
    )
    expected = [("ISC", 1.0)] * 3 + [(None, None)] * 3 * len(EDGE_CASE_TEXTS)
    assert to_sorted_tuples(result_df, "license", "dice") == expected
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("Short", "word")])


def test_query_detects_notices_in_single_native_scan(spark, dirty_dir):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    findings_df = license_findings(spark, dirty_dir)
    assert_single_native_scan(findings_df)
    license_by_id = dict(to_sorted_tuples(findings_df, "doc_id", "license"))
    texts = {row["doc_id"]: row["text"] or "" for row in stored(dirty_dir, "documents")}
    for notice, name in notices.items():
        ids_with_notice = [
            doc_id for doc_id, text in texts.items() if notice in text.split("\n")
        ]
        assert {license_by_id[doc_id] for doc_id in ids_with_notice} == {name}
    ids_without_notice = [
        doc_id
        for doc_id, text in texts.items()
        if not regex.search("(?i)licen|rights", text)
    ]
    assert {license_by_id[doc_id] for doc_id in ids_without_notice} == {None}
