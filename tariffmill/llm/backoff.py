"""Stupid-backoff language model scores (Brants et al., 2007), computed as a join.

1. Documents are exploded into their n-grams of every order, as 64-bit hashes.
2. The n-grams are partitioned by hash range. Each partition aggregates its shard of the count table
   and joins it to its n-grams. The table is never pruned, broadcast or collected in one place.
3. The counts are joined back to the documents to compute per-word scores, which are then summed.

Each word produces several n-grams, so they are shuffled as packed arrays instead of one row each.
Documents are hashed into *blocks* by id, and a row holds a block's distinct n-grams for one order
and partition. This also pre-aggregates before the shuffle: even the most frequent n-gram has only
one entry per block.

The fan-out, or number of rows per block, is capped. If there are more partitions than that, n-grams
are routed through *relays*: intermediate shuffle groups that merge the rows of several blocks for a
span of partitions and forward the combined lookup. The row count therefore grows linearly with the
corpus, and every group holds about one block's worth of n-grams. See :mod:`ngram_tables` for the
variant with one row per n-gram.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tariffmill.llm.batches import (
    hash_ngrams,
    matrix_to_list_array,
    run_indices,
    concat_ranges,
    find_runs,
    split_batches,
    split_words,
    run_start_offsets,
    iter_text_slices,
)
from tariffmill.llm.documents import select_valid_texts, tokenize_words
from tariffmill.workspace import stage

COMPRESSED = "doc_id long, text binary"
EXPLODED = "block long, n long, partition long, grams binary, counts binary"
JOINED = "block long, n long, partition long, counts binary"
SUMMED = "doc_id long, n_words long, log_score double, n_matched array<long>"
# Hash partitioning is uneven, so use extra tasks to make it less likely that groups share one.
TASKS_PER_BLOCK = 2


class _ShuffleRouting(NamedTuple):
    """One shuffle level over ``n_partitions`` hash ranges, with ``span`` ranges per row."""

    n_partitions: int
    fan: int
    span: int = 1

    def rows(
        self, block: int, n: int, grams: np.ndarray, counts: np.ndarray
    ) -> Iterator[dict]:
        """Split sorted n-grams and their counts into one row per span."""
        range_width = np.uint64(np.iinfo(np.uint64).max // self.n_partitions)
        span_ids = grams // range_width // np.uint64(self.span)
        for start, size in zip(*find_runs(span_ids)):
            span_slice = slice(start, start + size)
            yield {
                "block": block,
                "n": n,
                "partition": int(span_ids[start]),
                "grams": _compress_ints(
                    np.diff(grams[span_slice], prepend=np.uint64(0))
                ),
                "counts": _compress_ints(counts[span_slice]),
            }


def compute_backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 12 << 20,
    fan: int = 256,
) -> DataFrame:
    """Score each document: ``doc_id``, ``n_words``, ``log_score``, ``perplexity``, ``n_matched``.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram's prefix, and multiplied by ``backoff`` for each longer n-gram that is unknown. A
    unigram scores (count + 1) / (total words + 1). Matching is case-insensitive. ``log_score`` is
    the sum of the natural logarithms, and ``n_matched[n]`` counts the words whose longest known
    n-gram has n words.

    Counts come from all of ``training``. If it is omitted, they come from all *other* documents
    (leave-one-out), since otherwise every n-gram would match itself.

    A text with no words, including a null one, has a ``log_score`` of 0 and a null ``perplexity``.
    Rows with a null id are dropped, rows that share an id are treated as one document, and empty
    input returns no rows. ``block_bytes`` and ``fan`` (the maximum number of rows per block and
    order) only affect partitioning, not the result.
    """
    if order < 1 or not 0 < backoff <= 1 or fan < 2:
        raise ValueError(
            "The order must be at least 1, the fan 2, and the backoff in (0, 1]"
        )
    leave_one_out = training is None
    blocks, n_blocks = _assign_blocks(docs, block_bytes)
    n_partitions = n_blocks
    if not leave_one_out:
        training_blocks, n_training_blocks = _assign_blocks(training, block_bytes)
        n_partitions += n_training_blocks
    routing = _ShuffleRouting(n_partitions, fan)
    while routing.span * fan < n_partitions:
        routing = routing._replace(span=routing.span * fan)

    def explode_ngrams(texts: DataFrame, is_training: bool) -> DataFrame:
        def explode_block(block: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                list(_emit_ngram_rows(block, order, routing, is_training))
            )

        return texts.groupBy("block").applyInArrow(explode_block, EXPLODED)

    grams = explode_ngrams(blocks, leave_one_out)
    if not leave_one_out:
        training_grams = explode_ngrams(training_blocks, True)
        grams = grams.unionByName(
            training_grams.withColumn("block", F.col("block") + n_blocks)
        )
    joined = _with_counts(grams, routing).filter(F.col("block") < n_blocks)

    def sum_scores(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _sum_scores(block, counts, order, backoff, leave_one_out)

    block_counts = joined.repartition(TASKS_PER_BLOCK * n_blocks, "block")
    cogrouped = blocks.groupBy("block").cogroup(block_counts.groupBy("block"))
    summed = stage(cogrouped.applyInArrow(sum_scores, SUMMED))
    if leave_one_out:
        corpus_size = F.lit(summed.agg(F.sum("n_words")).first()[0] or 0) - F.col(
            "n_words"
        )
    else:
        corpus_size = F.lit(_count_words(select_valid_texts(training)))
    n_unigrams = F.col("n_matched")[0] + F.col("n_matched")[1]
    scored = summed.withColumn(
        "log_score", F.col("log_score") - n_unigrams * F.log(corpus_size + 1)
    )
    perplexity = F.exp(-F.try_divide("log_score", "n_words")).alias("perplexity")
    return scored.select("doc_id", "n_words", "log_score", perplexity, "n_matched")


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the compressed texts with their ``block``, and the number of blocks.

    The assignment is deterministic, so it is stable across task retries.
    """
    texts = select_valid_texts(docs)
    # Add a fixed per-row overhead so that empty texts still count towards the size.
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    n_blocks = n_bytes // block_bytes + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    assigned = texts.mapInArrow(_compress_texts, COMPRESSED).withColumn("block", block)
    return assigned.repartition(TASKS_PER_BLOCK * n_blocks, "block"), n_blocks


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts with Zstandard, since they stay on disk until the counts are joined back."""
    compress = zstandard.ZstdCompressor().compress
    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": list(map(compress, texts))}
        )


def _count_words(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.size(tokenize_words(F.col("text"))))).first()[0] or 0


def _hash_block_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated word hashes and the word count of each document."""
    hashes, counts = [], []
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(
        (decompress(text.as_py()) for text in block["text"]), pa.large_string()
    )
    for row_slice in iter_text_slices(texts):
        words = split_words(texts[row_slice])
        hashes.append(words.hashes(lower=True))
        counts.append(words.counts)
    return np.concatenate(hashes), np.concatenate(counts)


def _ngram_start_offsets(n_words: np.ndarray, n: int) -> np.ndarray:
    return concat_ranges(run_start_offsets(n_words), np.maximum(n_words - n + 1, 0))


def _emit_ngram_rows(
    block: pa.Table, order: int, routing: _ShuffleRouting, is_training: bool
) -> Iterator[dict]:
    hashes, n_words = _hash_block_words(block)
    for n in range(1, order + 1):
        ngram_hashes = hash_ngrams(hashes, n)[_ngram_start_offsets(n_words, n)]
        grams, counts = np.unique(ngram_hashes, return_counts=True)
        yield from routing.rows(
            block["block"][0].as_py(), n, grams, counts * is_training
        )


def _with_counts(grams: DataFrame, routing: _ShuffleRouting) -> DataFrame:
    """Look up the total counts of each row's n-grams, preserving their order within the row."""

    def group_by_relay(df: DataFrame, relay: Column) -> GroupedData:
        keys = ("n", "partition", "relay")
        n_tasks = TASKS_PER_BLOCK * routing.n_partitions
        return df.withColumn("relay", relay).repartition(n_tasks, *keys).groupBy(*keys)

    def join_counts(requests: pa.Table) -> pa.Table:
        _, counts, row_indices = _merged(requests)
        return _build_lookup_responses(requests, counts, row_indices)

    relays = group_by_relay(grams, F.col("block") % routing.span)
    if routing.span == 1:
        return relays.applyInArrow(join_counts, JOINED)
    next_routing = routing._replace(span=routing.span // routing.fan)

    def forward_requests(requests: pa.Table) -> pa.Table:
        relay, n = (requests[key][0].as_py() for key in ("relay", "n"))
        return pa.Table.from_pylist(
            list(next_routing.rows(relay, n, *_merged(requests)[:2]))
        )

    def route_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
        counts = np.concatenate(
            list(map(_decompress_ints, answers.sort_by("onward")["counts"]))
        )
        return _build_lookup_responses(requests, counts, _merged(requests)[2])

    answers = _with_counts(
        relays.applyInArrow(forward_requests, EXPLODED), next_routing
    )
    parent_partition = F.call_function("div", F.col("partition"), F.lit(routing.fan))
    rekeyed = answers.withColumns(
        {"onward": F.col("partition"), "partition": parent_partition}
    )
    return relays.cogroup(group_by_relay(rekeyed, F.col("block"))).applyInArrow(
        route_responses, JOINED
    )


def _merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct n-grams, their summed counts, and each row's indices into them."""
    row_grams = [np.cumsum(_decompress_ints(grams)) for grams in rows["grams"]]
    grams, inverse = np.unique(np.concatenate(row_grams), return_inverse=True)
    counts = np.bincount(
        inverse, np.concatenate(list(map(_decompress_ints, rows["counts"])))
    )
    return grams, counts, np.split(inverse, np.cumsum(list(map(len, row_grams)))[:-1])


def _build_lookup_responses(
    requests: pa.Table, counts: np.ndarray, row_indices: list[np.ndarray]
) -> pa.Table:
    answers = pa.array(
        (_compress_ints(counts[indices]) for indices in row_indices), pa.binary()
    )
    return requests.select(["block", "n", "partition"]).append_column("counts", answers)


def _sum_scores(
    block: pa.Table, answers: pa.Table, order: int, backoff: float, leave_one_out: bool
) -> pa.Table:
    """Sum the scores per document. Unigram scores are not yet normalized by the corpus size."""
    hashes, n_words = _hash_block_words(block)
    owners = run_indices(n_words).astype(np.int32)
    answers = answers.sort_by("partition")
    get_counts = partial(
        _ngram_counts_per_word,
        hashes,
        n_words,
        owners if leave_one_out else None,
        answers,
    )

    prefix_counts = get_counts(1)
    scores = np.log(prefix_counts + 1)
    matched_order = (prefix_counts > 0).astype(np.int8)
    for n in range(2, order + 1):
        counts = get_counts(n)
        scores[_ngram_start_offsets(n_words, n) + n - 1] += np.log(backoff)
        known = np.flatnonzero(counts)
        # An n-gram's count can only exceed its prefix's count after a hash collision.
        scores[known] = np.log(
            counts[known] / np.maximum(prefix_counts[known - 1], counts[known])
        )
        matched_order[known] = n
        prefix_counts = counts
    n_matched = [
        np.bincount(owners[matched_order == n], minlength=len(block))
        for n in range(order + 1)
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": n_words,
            "log_score": np.bincount(owners, scores, len(block)).astype(np.float64),
            "n_matched": matrix_to_list_array(np.stack(n_matched, axis=1)),
        }
    )


def _ngram_counts_per_word(
    hashes: np.ndarray,
    n_words: np.ndarray,
    owners: np.ndarray | None,
    answers: pa.Table,
    n: int,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word.

    If ``owners`` (each word's document index) is given, exclude occurrences in the same document.
    """
    starts = _ngram_start_offsets(n_words, n)
    grams = hash_ngrams(hashes, n)
    starts = starts[np.argsort(grams[starts], kind="stable")]
    grams = grams[starts]
    packed_counts = answers["counts"].filter(answers["n"].to_numpy() == n)
    totals = np.concatenate([np.zeros(0), *map(_decompress_ints, packed_counts)])
    ngram_counts = np.repeat(totals, find_runs(grams)[1])
    if owners is not None:
        same_doc_counts = find_runs(grams, owners[starts])[1]
        ngram_counts -= np.repeat(same_doc_counts, same_doc_counts)
    counts = np.zeros(len(hashes))
    counts[starts + n - 1] = ngram_counts
    return counts


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers by byte plane, so that high-order zero bytes take almost no space."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(planes.T).view("<u8").ravel()
