"""Toxicity scoring with a factorization machine over hashed terms.

A single task trains the model on a bounded sample of the labelled documents. The model size is
bounded too, so scoring takes one scan of the texts and no shuffle. Terms are lowercased
alphanumeric runs plus their prefixes, which approximate the stems of inflected words.

Each text is split into overlapping windows and gets the maximum window score, so surrounding a
toxic passage with harmless text does not dilute its score.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.llm.batches import (
    hash_strings,
    to_list_array,
    run_indices,
    concat_ranges,
    find_runs,
    split_batches,
    split_words,
    run_start_offsets,
    iter_text_slices,
)
from tariffmill.llm.documents import select_valid_texts, sanitize_text
from tariffmill.llm.factorization import (
    Bags,
    FactorizationMachine,
    TrainingConfig,
    WindowFeatures,
    fit,
)
from tariffmill.workspace import stage, staging_scope

DEFAULT_THRESHOLD = 0.7
STEM_LENGTHS = (4, 6)
TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
# Stride in words. Windows span two strides, so words within one stride always share a window.
WINDOW_STEP = 256
EXAMPLE_SCHEMA = "draw long, label int, n_terms int, sizes array<int>, terms array<int>, values array<float>"
MODEL_SCHEMA = (
    "vocabulary array<int>, bias double, weights array<double>, n_factors long, "
    "factors array<double>"
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_entries: int = 8_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Whole documents are sampled in seeded random order, up to ``max_examples`` documents or
    ``max_entries`` terms, counting each term once per window. The model is trained only on their
    texts and labels.

    Null labels are ignored, and a document with conflicting labels counts as toxic. If there are
    no labelled documents, the model scores every text 0.5.
    """
    sample_key = F.xxhash64(F.lit(training.seed), "doc_id")
    texts = select_valid_texts(docs)
    grouped_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    doc_labels = grouped_labels.agg(F.max(F.col("toxic").cast("int")).alias("label"))
    labelled = texts.select("doc_id").join(doc_labels, "doc_id")
    with staging_scope(docs.sparkSession):
        sample = stage(labelled.orderBy(sample_key, "doc_id").limit(max_examples))
        # Prefilter before the join: texts above the largest sampled key cannot match.
        candidates = texts.filter(
            sample_key <= F.lit(sample.agg(F.max(sample_key)).first()[0])
        )
        train_docs = candidates.join(sample, "doc_id").select(
            sample_key.alias("draw"), "label", "text"
        )
        examples = _limit_examples(
            stage(train_docs.mapInArrow(_featurize_examples, EXAMPLE_SCHEMA)),
            max_entries,
        )
        sorted_examples = examples.coalesce(1).sortWithinPartitions("draw")
        model_df = sorted_examples.mapInArrow(
            partial(_fit_partition, training=training), MODEL_SCHEMA
        )
        return _deserialize_model(model_df.toArrow())


def toxicity_score(model: FactorizationMachine, text: Column | str = "text") -> Column:
    """Return the probability that a text is toxic. A null text is scored as an empty string."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        windows = (
            extract_term_windows(texts[rows], model.vocabulary)
            for rows in iter_text_slices(texts)
        )
        return pa.array(
            np.concatenate([np.zeros(0), *map(model.probabilities, windows)])
        )

    return score_texts(sanitize_text(text))


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``, else 0.

    Rows are scored independently, so duplicates and null ids are preserved. A null or empty text
    is scored from the model's bias alone, and a long text gets its maximum window score. Empty
    input returns no rows. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", toxicity_score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_term_windows(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> WindowFeatures:
    """Extract each window's terms as 32-bit hashes, optionally restricted to ``vocabulary``.

    A term's value is the square root of its count, so that one repeated word does not outweigh
    several distinct ones.
    """
    words = split_words(texts)
    terms, term_counts = _hash_word_terms(words.vocabulary, vocabulary)
    n_windows = np.maximum((words.counts - 1) // WINDOW_STEP, 1)
    positions = np.flatnonzero(term_counts[words.codes])
    n_terms = term_counts[words.codes[positions]]
    term_hashes = terms[
        concat_ranges(run_start_offsets(term_counts)[words.codes[positions]], n_terms)
    ]

    text_indices = np.searchsorted(np.cumsum(words.counts), positions, side="right")
    step_indices = (
        positions - run_start_offsets(words.counts)[text_indices]
    ) // WINDOW_STEP
    entries = []
    for window in (step_indices - 1, step_indices):
        in_bounds = np.repeat(
            (window >= 0) & (window < n_windows[text_indices]), n_terms
        )
        window_ids = np.repeat(
            run_start_offsets(n_windows)[text_indices] + window, n_terms
        )
        entries.append((window_ids << 32 | term_hashes)[in_bounds])
    entries = np.sort(np.concatenate(entries))
    run_starts, run_lengths = find_runs(entries)
    sizes = np.bincount(entries[run_starts] >> 32, minlength=n_windows.sum())
    values = np.sqrt(run_lengths).astype(np.float32)
    return WindowFeatures(
        Bags(entries[run_starts].astype(np.int32), values, sizes), n_windows
    )


def _hash_word_terms(
    words: pa.Array, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated term hashes of all words and the term count per word."""
    tokens_by_word = pc.split_pattern_regex(
        pc.utf8_lower(words), TERM_SEPARATOR_PATTERN
    )
    tokens = tokens_by_word.flatten()
    hashes = [hash_strings(tokens)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens, 0, length).dictionary_encode()
        hashes.append(~hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    is_term = pc.utf8_length(tokens).to_numpy()[:, None] > (0, *STEM_LENGTHS)
    terms = (np.stack(hashes, axis=1) >> np.uint64(32)).astype(np.int64)
    if vocabulary is not None:
        is_term &= np.isin(terms.astype(np.int32), vocabulary)
    counts = np.bincount(
        pc.list_parent_indices(tokens_by_word).to_numpy(),
        is_term.sum(axis=1),
        len(words),
    )
    return terms[is_term], counts.astype(np.int64)


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        bags, n_windows = extract_term_windows(batch["text"])
        n_terms = np.add.reduceat(bags.sizes, run_start_offsets(n_windows))
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "n_terms": n_terms.astype(np.int32),
                "sizes": to_list_array(bags.sizes.astype(np.int32), n_windows),
                "terms": to_list_array(bags.terms, n_terms),
                "values": to_list_array(bags.values, n_terms),
            }
        )


def _limit_examples(examples: DataFrame, max_entries: int) -> DataFrame:
    """Keep examples in ``draw`` order while their cumulative term count fits ``max_entries``."""
    eligible = examples.filter(F.col("n_terms") <= max_entries)
    sizes = eligible.select("draw", "n_terms").toArrow().sort_by("draw")
    sample_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["n_terms"].to_numpy()) <= max_entries
    ]
    return eligible.filter(
        F.col("draw") <= F.lit(int(sample_keys[-1]) if len(sample_keys) else None)
    )


def _fit_partition(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Fit a model on the partition and yield it as one row. An empty partition yields nothing."""
    if buffered := list(batches):
        labels = np.concatenate([batch["label"].to_numpy() for batch in buffered])
        n_windows = np.concatenate(
            [pc.list_value_length(batch["sizes"]) for batch in buffered]
        )
        features = WindowFeatures(
            Bags.joined(map(_examples_to_bags, buffered)), n_windows
        )
        # Release the batches' memory before training allocates its own.
        buffered.clear()
        pa.default_memory_pool().release_unused()
        model = fit(features, labels, training).pruned()
        factor_fields = {
            "n_factors": len(model.factors),
            "factors": model.factors.ravel(),
        }
        fields = {
            name: getattr(model, name) for name in ("vocabulary", "bias", "weights")
        }
        yield pa.RecordBatch.from_pylist([fields | factor_fields])


def _examples_to_bags(examples: pa.RecordBatch) -> Bags:
    return Bags(*(examples[name].flatten().to_numpy() for name in Bags._fields))


def _deserialize_model(model_table: pa.Table) -> FactorizationMachine:
    vocabulary, weights, factors = (
        pc.list_flatten(model_table[name]).to_numpy()
        for name in ("vocabulary", "weights", "factors")
    )
    bias, n_factors = (
        sum(model_table[name].to_pylist()) for name in ("bias", "n_factors")
    )
    return FactorizationMachine(
        vocabulary, bias, weights, factors.reshape(n_factors, len(weights))
    )
