"""Top-k BM25 document search in integer arithmetic, using full texts as queries.

A score is the inner product of a query item's term weights and a document's term *impacts*. Items
are processed in blocks of bounded size. Documents are tokenized once per block, keeping only the
terms in that block's vocabulary. Each task then sorts its impact vectors by L2 norm and searches
them with :mod:`norm_buckets`.

The vectors are searched in *waves*, each many times larger than all previous waves combined. An
item's k-th best score so far is the initial pruning threshold for every task in the next wave. A
wave therefore emits about ``WAVE_GROWTH * k`` hits per item, plus ties, regardless of its number
of tasks. Only those hits, the counts and the vectors of the early waves are shuffled.

A *term* is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.llm.batches import to_list_array, run_indices, find_runs, split_batches
from tariffmill.llm.documents import (
    select_valid_texts,
    deduplicate_by_id,
    sanitize_text,
)
from tariffmill.llm.norm_buckets import Bucket, TopKResults, SparseVector
from tariffmill.llm.ranking import top_rows
from tariffmill.llm.terms import split_terms
from tariffmill.operators.groups import running_sums
from tariffmill.workspace import stage, stage_with_cleanup

BETWEEN_TERMS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# The first bucket is fully scored to set the initial thresholds, so buckets start small and double.
FIRST_BUCKET_ROWS = 128
MAX_BUCKET_ENTRIES = 1 << 20
# Factor by which each wave grows the total number of vectors searched.
WAVE_GROWTH = 16

_BAGS = "doc_id long, n_terms long, terms array<int>, times array<int>"
_HITS = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return IDF weights, in thousandths, for the given document frequencies."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def length_factor(self, n_terms: Column, n_docs: int, total_terms: int) -> Column:
        """Return the length normalization factor in percent (100 for an average document)."""
        numerator = n_terms.cast("decimal(19, 0)") * F.lit(self.b_percent * n_docs)
        return (
            100 - self.b_percent + F.call_function("div", numerator, F.lit(total_terms))
        )

    def impact(self, times: Column, length_factor: Column) -> Column:
        """Return a term's impact, in millionths of its weight, for term frequency ``times``."""
        times = times.cast("long")
        saturation = 1000 * times + self.k1_tenths * length_factor
        return F.call_function("div", 1_000_000_000 * times, saturation).cast("int")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    k: int = 20,
    scoring: BM25Params = BM25Params(),
    block_bytes: int = 8 << 20,
    first_wave_rows: int = 512,
) -> DataFrame:
    """Return the top ``k`` documents per item as ``item_id``, ``rank``, ``doc_id``, ``score``.

    The result is exact. Query terms count once per occurrence, only positive scores are ranked,
    and ties are broken by the smaller ``doc_id``. Texts are not truncated. A text that is null or
    has no terms never matches and is excluded from corpus statistics, and an empty table returns
    no rows. In both tables, rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.

    Each block of items is collected to the driver and is smaller than ``block_bytes``, excluding
    its last item. ``first_wave_rows`` is the minimum target size of the first wave. Both settings
    only control how the work is divided and do not affect the result.
    """
    spark = docs.sparkSession
    texts = select_valid_texts(docs)
    unique_items = deduplicate_by_id(
        items.select(F.col("item_id").cast("long"), "text"), "item_id"
    )
    queries = unique_items.select(
        "item_id", sanitize_text().alias("text"), F.lit(0).alias("line")
    )
    item_bytes = F.octet_length("text") + 8
    with_offsets = running_sums(queries, ["line"], ["item_id"], end=item_bytes)
    block = F.call_function("div", F.col("end") - item_bytes, F.lit(block_bytes))
    blocks = stage(with_offsets.withColumn("block", block))

    def search_block(block_id: int) -> DataFrame:
        block_items = (
            blocks.filter(F.col("block") == block_id)
            .select("item_id", "text")
            .toArrow()
        )
        return _search(
            texts, block_items.sort_by("item_id"), k, scoring, first_wave_rows
        )

    block_ids = blocks.select("block").distinct().toArrow()["block"].to_pylist()
    results = (
        stage_with_cleanup(spark, partial(search_block, block_id))
        for block_id in block_ids
    )
    empty_df = spark.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long"
    ).limit(0)
    return reduce(DataFrame.unionByName, results, empty_df)


def _search(
    texts: DataFrame, items: pa.Table, k: int, scoring: BM25Params, first_wave_rows: int
) -> DataFrame:
    """Return the ranked hits for one block of items, which must be sorted by ``item_id``."""
    item_texts = items["text"].combine_chunks()
    vocabulary = split_terms(item_texts, BETWEEN_TERMS)[0].vocabulary
    term_counts = stage(
        texts.mapInArrow(partial(_count_term_batches, vocabulary=vocabulary), _BAGS)
    )
    n_docs, total_terms = term_counts.agg(
        F.count_if(F.col("n_terms") > 0), F.sum("n_terms")
    ).first()
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf = np.zeros(len(vocabulary), np.int64)
    idf[doc_freqs["term"].to_numpy()] = scoring.weights(
        doc_freqs["count"].to_numpy(), n_docs
    )

    _, entries, sizes = _count_terms(item_texts, vocabulary)
    query_weights = SparseVector(
        entries.coordinates, entries.values * idf[entries.coordinates]
    )
    item_ids = items["item_id"].to_numpy()
    search = partial(
        _search_partition, item_ids=item_ids, entries=query_weights, sizes=sizes, k=k
    )
    top_hits = None
    for wave, n_before in _split_into_waves(term_counts, n_docs, first_wave_rows):
        vectors = _build_impact_vectors(wave, scoring, n_docs, total_terms or 1)
        search_wave = partial(
            search, floors=_floors(top_hits, item_ids, k), n_before=n_before
        )
        hits = vectors.sortWithinPartitions(F.desc("length")).mapInArrow(
            search_wave, _HITS
        )
        if top_hits is not None:
            hits = hits.unionByName(top_hits.drop("rank"))
        top_hits = stage(top_rows(hits, "item_id", [F.desc("score"), "doc_id"], k))
    return top_hits


def _split_into_waves(
    term_counts: DataFrame, n_docs: int, first_wave_rows: int
) -> Iterator[tuple[DataFrame, int]]:
    """Split rows into waves by ``doc_id`` hash, each with the estimated row count before it."""
    stride = 1
    while n_docs // (stride * WAVE_GROWTH) >= max(first_wave_rows, 1):
        stride *= WAVE_GROWTH
    is_searched, n_before = F.lit(False), 0
    while stride > 1:
        is_sampled = F.xxhash64("doc_id") % stride == 0
        # Early waves take only a few rows from each file, so rebalance to avoid tiny tasks.
        yield term_counts.filter(is_sampled & ~is_searched).hint(
            "rebalance", "doc_id"
        ), n_before
        is_searched = is_sampled
        n_before = n_docs // stride
        stride = stride // WAVE_GROWTH
    yield term_counts.filter(~is_searched), n_before


def _floors(top_hits: DataFrame | None, item_ids: np.ndarray, k: int) -> np.ndarray:
    """Return the minimum score a new document needs to enter each item's top ``k``."""
    floors = np.ones(len(item_ids), np.int64)
    if top_hits is not None:
        kth_hits = (
            top_hits.filter(F.col("rank") == k).select("item_id", "score").toArrow()
        )
        floors[np.searchsorted(item_ids, kth_hits["item_id"].to_numpy())] = kth_hits[
            "score"
        ].to_numpy()
    return floors


def _build_impact_vectors(
    term_counts: DataFrame, scoring: BM25Params, n_docs: int, total_terms: int
) -> DataFrame:
    length_factor = scoring.length_factor(F.col("n_terms"), n_docs, total_terms)
    impacts = F.zip_with(
        "times", F.array_repeat(length_factor, F.size("times")), scoring.impact
    )
    squared_norm = F.aggregate(
        "impacts", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors = term_counts.filter(F.size("terms") > 0).select(
        "doc_id", "terms", impacts.alias("impacts")
    )
    return vectors.withColumn("length", F.sqrt(squared_norm))


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, SparseVector, np.ndarray]:
    """Return each text's total term count, in-vocabulary term frequencies and number of entries."""
    terms, _ = split_terms(texts, BETWEEN_TERMS)
    term_ids = (
        pc.index_in(terms.vocabulary, vocabulary).fill_null(-1).to_numpy()[terms.codes]
    )
    text_term_keys = np.sort(
        (run_indices(terms.counts) << 32 | term_ids)[term_ids >= 0]
    )
    run_starts, term_freqs = find_runs(text_term_keys)
    sizes = np.bincount(text_term_keys[run_starts] >> 32, minlength=len(texts))
    return (
        terms.counts,
        SparseVector(text_term_keys[run_starts].astype(np.int32), term_freqs),
        sizes,
    )


def _count_term_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        n_terms, entries, sizes = _count_terms(batch["text"], vocabulary)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_terms": n_terms,
                "terms": to_list_array(entries.coordinates, sizes),
                "times": to_list_array(entries.values.astype(np.int32), sizes),
            }
        )


def _search_partition(
    batches: Iterable[pa.RecordBatch],
    item_ids: np.ndarray,
    entries: SparseVector,
    sizes: np.ndarray,
    k: int,
    floors: np.ndarray,
    n_before: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top ``k`` hits in a partition of vectors sorted by descending norm."""
    per_item = (np.split(column, np.cumsum(sizes)[:-1]) for column in entries)
    top_k = TopKResults(
        [SparseVector(terms[ws > 0], ws[ws > 0]) for terms, ws in zip(*per_item)],
        k,
        floors,
    )
    for bucket in _iter_buckets(batches, n_before):
        if not top_k.offer(bucket):
            break
    yield pa.record_batch(
        {
            "item_id": np.repeat(item_ids, [len(ids) for ids in top_k.ids]),
            "doc_id": np.concatenate(top_k.ids),
            "score": np.concatenate(top_k.scores),
        }
    )


def _iter_buckets(batches: Iterable[pa.RecordBatch], n_seen: int) -> Iterator[Bucket]:
    for batch in batches:
        while len(batch):
            sizes = pc.list_value_length(batch["terms"]).to_numpy()
            max_rows = np.searchsorted(np.cumsum(sizes), MAX_BUCKET_ENTRIES) + 1
            n_rows = min(max(n_seen, FIRST_BUCKET_ROWS), int(max_rows), len(batch))
            rows, batch = batch[:n_rows], batch[n_rows:]
            n_seen += n_rows
            entries = SparseVector(
                *(rows[name].flatten().to_numpy() for name in ("terms", "impacts"))
            )
            doc_ids = rows["doc_id"].to_numpy()
            norms = rows["length"].to_numpy()
            yield Bucket(doc_ids, norms, sizes[:n_rows], entries)
