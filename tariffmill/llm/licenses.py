"""License detection using the Dice coefficient of word bigrams between passages and templates.

For sets A and B the coefficient is 2|A & B| / (|A| + |B|). It can reach a threshold t only if both
the smaller set and the intersection are at least t / (2 - t) times the size of the larger set. This
bound prunes templates with no false negatives. It is applied to the whole document, first per
family of similarly sized templates (which eliminates most documents) and then per template, and
finally to each passage. The templates are a literal in the query plan, so the job is a single scan
of built-in expressions with no join or shuffle.

Each text is split once and scanned in a single pass. The scan tracks running counts instead of
sets, so the size of its state depends only on the templates.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import groupby

import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.arrays import let
from tariffmill.llm.documents import sanitize_text
from tariffmill.llm.license_templates import (
    ALL_RIGHTS_RESERVED_ID,
    TEMPLATES,
    LicenseTemplate,
)

TERM_PATTERN = r"[\p{L}\p{N}]+"
# Maps spelling variants to the canonical form used for comparison.
SPELLING_REPLACEMENTS = {"licenc": "licens", "https:": "http:"}
# Delimiters for paragraphs (a line without a letter or digit), lines and sentences.
PASSAGE_BREAK_PATTERNS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s")
MATCHES_SCHEMA = "array<struct<license: string, dice: double>>"
# Positions are term offsets. A run's ``counts`` holds its distinct bigram counts: the total, the
# number found in any template, and then the number found in each candidate template.
RUNS_SCHEMA = "array<struct<start: int, counts: array<int>>>"
ALL, KNOWN, FIRST_CANDIDATE = range(3)
HITS_SCHEMA = "array<struct<loss: double, license: string>>"
RUN_HITS_SCHEMA = (
    "array<struct<loss: double, license: string, length: int, start: int>>"
)
# Runs with more terms per distinct bigram than this are too repetitive to count as a match.
MAX_TERMS_PER_BIGRAM = 3
# Approximate size of the hash buckets that speed up bigram lookups in a template.
BIGRAMS_PER_BUCKET = 8
# The seed used by Spark's ``xxhash64``.
HASH_SEED = 42
# Prevents rounding error in the size bound from pruning a match exactly at the threshold.
EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the ``licenses`` detected in each row's text, best first, and the top match's fields.

    ``licenses`` lists each ``license`` once, with its highest ``dice``. The passages compared are
    the whole text and each paragraph, line and sentence, ignoring case, punctuation and
    whitespace. A passage matches only its nearest template, and only if it reaches ``min_dice``.
    Ties are broken by identifier, and "all rights reserved" ranks below every license.

    Every run of consecutive lines or sentences (and therefore paragraphs) is also compared, to
    detect licenses embedded in longer texts. Part of one license can resemble another, so a run is
    suppressed if it is redundant with overlapping runs that score higher.

    Rows are scanned independently, so duplicate rows and null ids are preserved. If nothing
    matches, as with null or empty text, the list is empty and ``license`` and ``dice`` are null.
    Existing columns with the output names are replaced, and empty input returns no rows.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    matches = let(
        _normalize_text(sanitize_text()),
        lambda text: _match_licenses(text, templates, min_dice),
    )
    # ``explode`` ensures the scan is evaluated once, even if a later filter references the result.
    scanned_df = docs.drop("license", "dice", "licenses").select(
        "*", F.explode(F.array(matches)).alias("licenses")
    )
    best_match = F.get("licenses", 0)
    return scanned_df.withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


def _match_licenses(
    text: Column, templates: Sequence[LicenseTemplate], min_dice: float
) -> Column:
    families, vocabulary = _build_template_families(templates)
    min_ratio = min_dice / (2 - min_dice) - EPSILON

    def match_candidates(
        bigrams: Column, known_bigrams: Column, candidates: Column
    ) -> Column:
        def find_hits(boundaries: Column) -> Column:
            entries = _entries(bigrams, known_bigrams, candidates)
            run_hits = let(
                entries,
                lambda bound: _find_run_hits(
                    boundaries, bound, candidates, min_dice, min_ratio
                ),
            )
            return F.concat(
                _find_passage_hits(
                    boundaries, bigrams, candidates, min_dice, min_ratio
                ),
                run_hits,
            )

        matches = _rank_hits(
            _best_hit_per_license(let(_find_boundaries(text), find_hits))
        )
        return F.when(F.size(candidates) > 0, matches).otherwise(
            F.array().cast(MATCHES_SCHEMA)
        )

    def filter_and_match(bigrams: Column, known_bigrams: Column) -> Column:
        distinct_known = F.array_distinct(F.array_compact(known_bigrams))
        candidates = let(
            distinct_known,
            lambda bound: _filter_candidate_templates(bound, families, min_ratio),
        )
        return let(candidates, partial(match_candidates, bigrams, known_bigrams))

    def match_bigrams(bigrams: Column) -> Column:
        known_bigrams = F.transform(
            bigrams, lambda bigram: F.when(bigram.isin(vocabulary), bigram)
        )
        return let(known_bigrams, partial(filter_and_match, bigrams))

    return let(_hash_bigrams(text), match_bigrams)


def _filter_candidate_templates(
    known_bigrams: Column, families: Column, min_ratio: float
) -> Column:
    """Return the templates that overlap a text's ``known_bigrams`` enough to allow a match."""

    def filter_templates(templates: Column, shared_bigrams: Column) -> Column:
        def has_overlap(template: Column) -> Column:
            min_overlap = F.size(template["bigrams"]) * min_ratio
            overlap = F.size(F.array_intersect(template["bigrams"], shared_bigrams))
            return (F.size(shared_bigrams) >= min_overlap) & (overlap >= min_overlap)

        return F.filter(templates, has_overlap)

    def filter_family(family: Column) -> Column:
        return let(
            F.array_intersect(family["bigrams"], known_bigrams),
            partial(filter_templates, family["templates"]),
        )

    eligible_families = F.filter(
        families, lambda family: F.size(known_bigrams) >= family["least"] * min_ratio
    )
    return F.flatten(F.transform(eligible_families, filter_family))


def _find_passage_hits(
    boundaries: Column,
    bigrams: Column,
    candidates: Column,
    min_dice: float,
    min_ratio: float,
) -> Column:
    """Return the hits for the whole text and for each paragraph, line and sentence."""

    def split_passages(break_type: int) -> Column:
        return let(
            F.filter(boundaries, lambda boundary: boundary["breaks"][break_type])[
                "place"
            ],
            _boundaries_to_spans,
        )

    def match_span(span: Column) -> Column:
        span_bigrams = _slice_array(bigrams, span["start"], span["end"] - 1)
        return let(
            F.array_distinct(span_bigrams),
            lambda distinct: _match_nearest_template(distinct, candidates, min_ratio),
        )

    full_span = _boundaries_to_spans(F.array(F.lit(0), F.size(bigrams) + 1))
    passages = F.concat(
        full_span, *map(split_passages, range(len(PASSAGE_BREAK_PATTERNS)))
    )
    return F.filter(
        F.transform(passages, match_span), lambda hit: -hit["loss"] >= min_dice
    )


def _find_run_hits(
    boundaries: Column,
    entries: Column,
    candidates: Column,
    min_dice: float,
    min_ratio: float,
) -> Column:
    """Return the hits for runs of consecutive segments, extending all open runs in a single pass.

    Hits for runs ending at the current segment are compared with nearby hits in ``kept``. Once no
    later run can affect a kept hit, it moves to ``settled``, which holds the best hit per license.
    """

    def score_run(end: Column, min_template_size: Column, run: Column) -> Column:
        def score_template(template: Column, i: Column) -> Column:
            overlap = F.zeroifnull(F.get(run["counts"], i + FIRST_CANDIDATE))
            return F.struct(
                _loss(overlap, _run_size(run), template),
                template["license"].alias("license"),
                (end - run["start"]).alias("length"),
                run["start"].alias("start"),
            )

        is_diverse = end - run["start"] <= MAX_TERMS_PER_BIGRAM * _run_size(run)
        has_enough_known = (
            run["counts"][KNOWN]
            >= F.greatest(_run_size(run), min_template_size) * min_ratio
        )
        return F.when(
            has_enough_known & is_diverse,
            F.array_min(F.transform(candidates, score_template)),
        )

    def process_segment(size_bounds: Column, state: Column, segment: Column) -> Column:
        max_bigrams = size_bounds["largest"] / min_ratio
        max_terms = MAX_TERMS_PER_BIGRAM * max_bigrams

        def is_active(hit: Column) -> Column:
            return _hit_end(hit) >= segment["start"] - 2 * max_terms

        def update_state(runs: Column, hits: Column) -> Column:
            finalized_hits = F.transform(
                F.filter(state["kept"], lambda hit: ~is_active(hit)), _drop_position
            )
            kept_hits = let(
                F.filter(state["kept"], is_active),
                lambda active: _admit(active, hits, min_ratio),
            )
            state_with_hits = _make_scan_state(
                runs,
                kept_hits,
                _best_hit_per_license(F.concat(state["settled"], finalized_hits)),
            )
            state_without_hits = _make_scan_state(runs, state["kept"], state["settled"])
            return F.when(F.size(hits) > 0, state_with_hits).otherwise(
                state_without_hits
            )

        def score_and_update(runs: Column) -> Column:
            scores = F.transform(
                runs, lambda run: score_run(segment["end"], size_bounds["least"], run)
            )
            hits = F.filter(scores, lambda hit: -hit["loss"] >= min_dice)
            return let(hits, partial(update_state, runs))

        runs_in_window = F.filter(
            state["runs"], lambda run: segment["end"] - run["start"] <= max_terms
        )
        open_runs = F.concat(
            runs_in_window, F.array(_make_run(segment["start"], F.lit([0, 0])))
        )
        runs = let(open_runs, lambda bound: _extend_runs(bound, segment, entries))
        return let(
            let(runs, lambda runs: _prune_open_runs(runs, max_bigrams, min_ratio)),
            score_and_update,
        )

    def collect_hits(state: Column) -> Column:
        return F.concat(state["settled"], F.transform(state["kept"], _drop_position))

    def scan_segments(size_bounds: Column) -> Column:
        initial_state = _make_scan_state(
            *(
                F.array().cast(schema)
                for schema in (RUNS_SCHEMA, RUN_HITS_SCHEMA, HITS_SCHEMA)
            )
        )
        return F.aggregate(
            let(boundaries["place"], _boundaries_to_spans),
            initial_state,
            partial(process_segment, size_bounds),
            collect_hits,
        )

    template_sizes = F.transform(
        candidates, lambda template: F.size(template["bigrams"])
    )
    size_bounds = F.struct(
        F.array_min(template_sizes).alias("least"),
        F.array_max(template_sizes).alias("largest"),
    )
    return let(size_bounds, scan_segments)


def _extend_runs(runs: Column, segment: Column, entries: Column) -> Column:
    """Extend the runs (ordered longest first) with a segment and the bigram that crosses into it.

    A run counts only the first occurrence of each bigram. Most bigrams are new to every run, so
    their counts are summed once and reused.
    """

    def is_new_to_run(start: Column, entry: Column) -> Column:
        return (entry["prior"] < start) & (start <= entry["place"])

    def is_new_to_all_runs(entry: Column) -> Column:
        return (entry["prior"] < runs[0]["start"]) & (
            segment["start"] <= entry["place"]
        )

    def update_counts(shared_counts: Column, remaining_entries: Column) -> Column:
        def extend_run(run: Column) -> Column:
            new_entries = F.filter(
                remaining_entries, lambda entry: is_new_to_run(run["start"], entry)
            )
            return _make_run(
                run["start"],
                _sum_entry_counts(
                    new_entries, _add_counts(run["counts"], shared_counts)
                ),
            )

        return F.transform(runs, extend_run)

    def add_entries(unique_entries: Column) -> Column:
        shared_counts = _sum_entry_counts(
            F.filter(unique_entries, is_new_to_all_runs),
            F.lit([0, 0]).cast("array<int>"),
        )
        remaining_entries = F.filter(
            unique_entries, lambda entry: ~is_new_to_all_runs(entry)
        )
        return let(
            shared_counts,
            lambda bound: let(remaining_entries, partial(update_counts, bound)),
        )

    segment_entries = _slice_array(
        entries, F.greatest(segment["start"] - 1, F.lit(0)), segment["end"] - 1
    )
    return let(
        F.filter(segment_entries, lambda entry: entry["prior"] < segment["start"]),
        add_entries,
    )


def _sum_entry_counts(entries: Column, initial_counts: Column) -> Column:
    return F.aggregate(
        entries, initial_counts, lambda acc, entry: _add_counts(acc, entry["counts"])
    )


def _add_counts(left: Column, right: Column) -> Column:
    """Add two count arrays element-wise. Either may omit trailing zeros."""
    return F.zip_with(left, right, lambda x, y: F.zeroifnull(x) + F.zeroifnull(y))


def _make_scan_state(runs: Column, kept_hits: Column, settled_hits: Column) -> Column:
    return F.struct(
        runs.alias("runs"), kept_hits.alias("kept"), settled_hits.alias("settled")
    )


def _hit_end(hit: Column) -> Column:
    return hit["start"] + hit["length"]


def _drop_position(hit: Column) -> Column:
    return hit.dropFields("length", "start")


def _make_run(start: Column, counts: Column) -> Column:
    return F.struct(start.alias("start"), counts.alias("counts"))


def _run_size(run: Column) -> Column:
    return run["counts"][ALL]


def _prune_open_runs(runs: Column, max_bigrams: Column, min_ratio: float) -> Column:
    """Return the runs that can still match, given that a match has at most ``max_bigrams`` bigrams.

    Each run contains the next, so two runs of equal size have the same bigrams and only the shorter
    is kept. This bounds the number of open runs even in repetitive text.
    """

    def is_open(run: Column, i: Column) -> Column:
        n_unknown = _run_size(run) - run["counts"][KNOWN]
        is_within_bounds = (_run_size(run) <= max_bigrams) & (
            n_unknown <= max_bigrams * (1 - min_ratio)
        )
        return is_within_bounds & ~_run_size(run).eqNullSafe(
            _run_size(F.get(runs, i + 1))
        )

    return F.filter(runs, is_open)


def _admit(kept_hits: Column, new_hits: Column, min_ratio: float) -> Column:
    """Merge new hits into the kept hits using :func:`_suppress_overlapping_hits`.

    Only kept hits that overlap a new hit, and those that overlap them in turn, are re-evaluated.
    """

    def extend_window_start(position: Column) -> Column:
        overlapping = F.filter(kept_hits, lambda hit: _hit_end(hit) > position)
        return F.least(position, F.array_min(overlapping["start"]))

    def suppress_from(position: Column) -> Column:
        affected_hits = F.concat(
            F.filter(kept_hits, lambda hit: _hit_end(hit) > position), new_hits
        )
        unaffected_hits = F.filter(kept_hits, lambda hit: _hit_end(hit) <= position)
        return F.concat(
            unaffected_hits, _suppress_overlapping_hits(affected_hits, min_ratio)
        )

    return let(let(F.array_min(new_hits["start"]), extend_window_start), suppress_from)


def _suppress_overlapping_hits(hits: Column, min_ratio: float) -> Column:
    """Sort hits best first and drop those that are redundant with higher-ranked kept hits.

    A hit is redundant if it overlaps a kept hit for the same license, or if kept hits cover at
    least ``min_ratio`` of its terms, which is enough to explain its match. For example, two
    consecutive BSD-3-Clause texts contain all of BSD-2-Clause.
    """

    def append_unless_redundant(kept_hits: Column, hit: Column) -> Column:
        def overlap_length(kept_hit: Column) -> Column:
            end = F.least(_hit_end(hit), _hit_end(kept_hit))
            return F.greatest(
                end - F.greatest(hit["start"], kept_hit["start"]), F.lit(0)
            )

        overlaps_same_license = F.exists(
            kept_hits,
            lambda other: (other["license"] == hit["license"])
            & (overlap_length(other) > 0),
        )
        n_covered_terms = F.aggregate(
            kept_hits, F.lit(0), lambda acc, other: acc + overlap_length(other)
        )
        is_redundant = overlaps_same_license | (
            n_covered_terms >= hit["length"] * min_ratio
        )
        return F.when(is_redundant, kept_hits).otherwise(
            F.concat(kept_hits, F.array(hit))
        )

    return F.aggregate(
        F.sort_array(hits), F.array().cast(RUN_HITS_SCHEMA), append_unless_redundant
    )


def _find_boundaries(text: Column) -> Column:
    """Return each segment boundary's term offset (``place``) and per-delimiter flags (``breaks``)."""

    def extract_boundaries(separators: Column) -> Column:
        def to_boundary(separator: Column, position: Column) -> Column:
            is_edge = (position == 0) | (position == F.size(separators) - 1)
            breaks = F.array(
                *(
                    is_edge | separator.rlike(pattern)
                    for pattern in PASSAGE_BREAK_PATTERNS
                )
            )
            boundary = F.struct(position.alias("place"), breaks.alias("breaks"))
            return F.when(is_edge | (separator != " "), boundary)

        return F.filter(
            F.transform(separators, to_boundary),
            lambda boundary: F.array_contains(boundary["breaks"], True),
        )

    return let(F.split(text, TERM_PATTERN), extract_boundaries)


def _boundaries_to_spans(places: Column) -> Column:
    """Convert consecutive boundary offsets into ``(start, end)`` term spans."""

    def make_span(end: Column, i: Column) -> Column:
        return F.struct(places[i].alias("start"), end.alias("end"))

    return F.transform(F.slice(places, 2, F.size(places)), make_span)


def _slice_array(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``. Inside a lambda, ``slice`` would first copy the whole array."""
    return F.transform(
        F.array_repeat(start, end - start), lambda offset, i: items[offset + i]
    )


def _entries(bigrams: Column, known_bigrams: Column, candidates: Column) -> Column:
    """Return each bigram's offset (``place``), previous offset or -1 (``prior``) and ``counts`` delta."""

    def find_prior_positions(sorted_items: Column) -> Column:
        def link_to_prior(item: Column, i: Column) -> Column:
            previous = F.get(sorted_items, i - 1)
            prior = F.when(
                previous["bigram"] == item["bigram"], previous["place"]
            ).otherwise(-1)
            return F.struct(item["place"].alias("place"), prior.alias("prior"))

        return F.sort_array(F.transform(sorted_items, link_to_prior))

    def make_entry(item: Column, bigram: Column) -> Column:
        def contains_bigram(template: Column) -> Column:
            bucket_index = F.pmod(bigram, F.size(template["buckets"])).cast("int")
            return F.array_contains(template["buckets"][bucket_index], bigram).cast(
                "int"
            )

        counts = F.concat(F.lit([1, 1]), F.transform(candidates, contains_bigram))
        return item.withField(
            "counts", F.when(bigram.isNull(), F.lit([1, 0])).otherwise(counts)
        )

    def add_position(bigram: Column, position: Column) -> Column:
        return F.struct(bigram.alias("bigram"), position.alias("place"))

    return F.zip_with(
        let(F.sort_array(F.transform(bigrams, add_position)), find_prior_positions),
        known_bigrams,
        make_entry,
    )


def _match_nearest_template(
    bigrams: Column, candidates: Column, min_ratio: float
) -> Column:
    """Return the nearest template within the size bound, with its negated Dice score as ``loss``."""
    size = F.size(bigrams)

    def is_within_size_bound(template: Column) -> Column:
        return F.size(template["bigrams"]).between(size * min_ratio, size / min_ratio)

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
        return F.struct(
            _loss(overlap, size, template), template["license"].alias("license")
        )

    return F.array_min(
        F.transform(F.filter(candidates, is_within_size_bound), score_template)
    )


def _loss(overlap: Column, size: Column, template: Column) -> Column:
    return (-(2 * overlap / (size + F.size(template["bigrams"])))).alias("loss")


def _best_hit_per_license(hits: Column) -> Column:
    def deduplicate_by_license(sorted_hits: Column) -> Column:
        def get_first_hit(license_id: Column) -> Column:
            return F.get(
                sorted_hits,
                F.array_position(sorted_hits["license"], license_id).cast("int") - 1,
            )

        return F.transform(F.array_distinct(sorted_hits["license"]), get_first_hit)

    return let(F.sort_array(hits), deduplicate_by_license)


def _rank_hits(hits: Column) -> Column:
    def to_match(keyed_hit: Column) -> Column:
        hit = keyed_hit["hit"]
        return F.struct(hit["license"].alias("license"), (-hit["loss"]).alias("dice"))

    keyed_hits = F.transform(
        hits,
        lambda hit: F.struct(
            hit["license"] == ALL_RIGHTS_RESERVED_ID, hit.alias("hit")
        ),
    )
    return F.transform(F.sort_array(keyed_hits), to_match)


def _normalize_text(text: Column) -> Column:
    normalized = F.lower(text)
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return normalized


def _hash_bigrams(text: Column) -> Column:
    def hash_adjacent_terms(terms: Column) -> Column:
        next_terms = F.slice(terms, 2, F.size(terms))
        return F.transform(next_terms, lambda term, i: F.xxhash64(terms[i], term))

    return let(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), hash_adjacent_terms)


def _build_template_families(
    templates: Sequence[LicenseTemplate],
) -> tuple[Column, list[int]]:
    """Return a literal array of template families and the sorted hashes of all template bigrams.

    Each family holds ``templates`` smaller than twice its minimum size (``least``), along with the
    union of their ``bigrams``.
    """
    bigram_sets = [_hash_template_bigrams(template.text) for template in templates]
    if not bigram_sets or not all(bigram_sets):
        raise ValueError("There must be templates, each of two words or more")

    def array_to_sql(bigrams: Iterable[int]) -> str:
        return f"array({', '.join(f'{bigram}L' for bigram in sorted(bigrams))})"

    def template_to_sql(bigrams: set[int], template: LicenseTemplate) -> str:
        n_buckets = len(bigrams) // BIGRAMS_PER_BUCKET + 1
        buckets = (
            array_to_sql(bigram for bigram in bigrams if bigram % n_buckets == i)
            for i in range(n_buckets)
        )
        return (
            f"named_struct('license', string(X'{template.license.encode().hex()}'), "
            f"'bigrams', {array_to_sql(bigrams)}, 'buckets', array({', '.join(buckets)}))"
        )

    def family_to_sql(
        member_bigrams: Sequence[set[int]], members: Sequence[LicenseTemplate]
    ) -> str:
        family_fields = f"'least', {len(member_bigrams[0])}, 'bigrams', {array_to_sql(set().union(*member_bigrams))}"
        return f"named_struct({family_fields}, 'templates', array({', '.join(map(template_to_sql, member_bigrams, members))}))"

    sorted_by_size = sorted(zip(bigram_sets, templates), key=lambda pair: len(pair[0]))
    size_groups = groupby(sorted_by_size, lambda pair: len(pair[0]).bit_length())
    families = (family_to_sql(*zip(*pairs)) for _, pairs in size_groups)
    return F.expr(f"array({', '.join(families)})"), sorted(set().union(*bigram_sets))


def _hash_template_bigrams(text: str) -> set[int]:
    """Normalize a text and hash its bigrams on the driver, matching :func:`_hash_bigrams`."""

    def hash_bigram(first: str, second: str) -> int:
        seed = xxhash.xxh64_intdigest(first.encode(), HASH_SEED)
        return int.from_bytes(xxhash.xxh64_digest(second.encode(), seed), signed=True)

    normalized = text.lower()
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        normalized = normalized.replace(variant, canonical)
    terms = regex.findall(TERM_PATTERN, normalized)
    return set(map(hash_bigram, terms, terms[1:]))
