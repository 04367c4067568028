"""Approximate nearest neighbour search by inner product, using one pruned graph per shard.

Vectors are clustered into *cells*, and an oversized cell is hash-partitioned into shards by id.
Each query is routed only to the shards of its nearest cells. The number of cells to probe and the
beam width are tuned against exact results for a sample of the queries. The cost is therefore
roughly linear for well-clustered vectors, and the recall target still holds otherwise. Each task
processes one shard and one block of queries.

Vectors that are null, empty or zero, or have a null or non-finite component, are dropped. Rows with
a null ``vec_id`` are dropped too, and the rest are deduplicated by ``vec_id``. Only vectors of the
same dimension are compared. Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tariffmill.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    run_indices,
    concat_ranges,
    find_runs,
)
from tariffmill.llm.cells import Cells, compute_centroid
from tariffmill.llm.documents import deduplicate_by_id, stage_without_broadcast
from tariffmill.llm.pruned_graph import (
    NO_NODE,
    POINTS_PER_BATCH,
    GraphConfig,
    Graph,
    build_graph,
)
from tariffmill.workspace import stage

INDEX_SCHEMA = (
    "width int, cell int, shard long, vec_id long, vector array<double>, "
    "node int, edges array<int>, is_entry boolean, centre array<double>"
)
HITS_SCHEMA = pa.schema(
    {
        "first_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)
# Minimum and maximum number of vectors sampled per cell.
SAMPLES_PER_CELL_RANGE = (8, 512)
MAX_TASKS = 1 << 20

_CELL_KEYS = ["width", "cell"]

CandidateGenerator = Callable[[Graph, np.ndarray], np.ndarray]


def build_index(
    embeddings: DataFrame,
    *,
    shard_rows: int = 8192,
    max_sampled_values: int = 1 << 24,
    graph_config: GraphConfig = GraphConfig(),
) -> DataFrame:
    """Build an index table from ``vec_id`` and ``embedding`` that can be saved and reused.

    The index has one row per vector, with its ``cell``, ``shard``, graph ``node`` and that node's
    ``edges``. One row per shard stores the shard's centroid in ``centre``. Identical vectors in a
    shard share a node, so duplicates cannot displace a node's other neighbours.

    The cells are fitted on the driver, using a sample of at most ``max_sampled_values`` components.
    """
    vectors = _select_valid_vectors(embeddings)
    n_vectors, max_dim = vectors.agg(F.count("*"), F.max("width")).first()
    max_samples = max_sampled_values // (max_dim or 1) + 1
    n_cells = (
        min(
            n_vectors // (shard_rows * 7 // 8), max_samples // SAMPLES_PER_CELL_RANGE[0]
        )
        + 1
    )
    sample = _sample_vectors(
        vectors, min(n_cells * SAMPLES_PER_CELL_RANGE[1], max_samples), n_vectors
    )
    nearest_cells = Cells.fit(sample.toArrow()["vector"], n_cells).nearest_to(
        "vector", 1
    )
    assigned = stage(
        vectors.withColumn("cell", F.coalesce(F.get(nearest_cells, 0), F.lit(0)))
    )
    shard_counts = stage(
        assigned.groupBy(_CELL_KEYS).agg(
            F.ceil(F.count("*") / shard_rows).alias("n_shards")
        )
    )

    def build_shard_index(shard: pa.Table) -> pa.Table:
        points, nodes = np.unique(
            list_array_to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        graph = build_graph(points, graph_config)
        nodes = nodes.ravel()
        columns = {
            name: shard[name] for name in (*_CELL_KEYS, "shard", "vec_id", "vector")
        } | {
            "node": nodes.astype(np.int32),
            "edges": matrix_to_list_array(graph.edges[nodes]),
            "is_entry": np.isin(nodes, graph.entries),
            "centre": pa.array([compute_centroid(points), *[None] * (len(nodes) - 1)]),
        }
        return pa.table(columns)

    sharded = assigned.join(shard_counts, _CELL_KEYS).withColumn(
        "shard", _hash_bucket("n_shards")
    )
    partitioned = sharded.repartition(
        _estimate_num_partitions(shard_counts, F.col("n_shards")), *_CELL_KEYS, "shard"
    )
    return stage(
        partitioned.groupBy(*_CELL_KEYS, "shard").applyInArrow(
            build_shard_index, INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    min_recall: float = 0.9,
    beam: int = 64,
    n_sampled: int = 200,
    block_rows: int = 8192,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours using beam search.

    ``queries`` must have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``, and excludes each query's own id. The score is the double-precision
    inner product, with ties broken by the smaller ``vec_id``.

    Exact results are computed for ``n_sampled`` queries. Every query then probes ``n_probes``
    cells, chosen so that the skipped cells account for a third of the allowed recall loss. The
    ``beam`` is doubled until ``sampled_recall`` is two standard errors above ``min_recall``. Both
    ``n_probes`` and ``sampled_recall`` are included as output columns.
    """
    searcher = _IndexSearcher(index, k, block_rows)
    valid_queries = _with_canonical_ids(_select_valid_vectors(queries))
    distinct_queries = valid_queries.filter(F.col("vec_id") == F.col("first_id"))
    sample = stage(
        _sample_vectors(distinct_queries, n_sampled, distinct_queries.count())
    )
    ground_truth = stage(searcher.scan(sample))
    n_probes = searcher.probes_needed(
        sample.toArrow(), ground_truth.toArrow(), (1 - min_recall) / 3
    )
    while True:
        results = stage(searcher.by_beam(valid_queries, n_probes, beam))
        mean_recall, std_error = _recall_and_standard_error(results, ground_truth)
        if mean_recall - 2 * std_error >= min_recall or beam >= searcher.most_nodes:
            break
        beam *= 2
    metrics = {"n_probes": F.lit(n_probes), "sampled_recall": F.lit(mean_recall)}
    return results.drop("cell").withColumns(metrics)


def scan_index(
    index: DataFrame, queries: DataFrame, *, k: int = 20, block_rows: int = 8192
) -> DataFrame:
    """Compute the exact results that :func:`search_index` approximates, by scanning all shards."""
    return (
        _IndexSearcher(index, k, block_rows)
        .scan(_with_canonical_ids(_select_valid_vectors(queries)))
        .drop("cell")
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the mean per-query recall, or 1 if ``ground_truth`` is empty."""
    return _recall_and_standard_error(results, ground_truth)[0]


class _IndexSearcher:
    """Runs top-k searches against an index.

    Queries must have a ``first_id`` column: the smallest id among queries with the same vector.
    """

    def __init__(self, index: DataFrame, k: int, block_rows: int):
        self._index = index.drop("centre")
        self._k = k
        self._block_rows = block_rows
        cell_stats = stage(
            index.groupBy(_CELL_KEYS).agg(
                F.min_by("centre", F.when(F.isnotnull("centre"), F.col("shard"))).alias(
                    "centre"
                ),
                (F.max("shard") + 1).alias("n_shards"),
                (F.max("node") + 1).alias("n_nodes"),
                F.count("*").alias("n_vectors"),
            )
        )
        self._sizes = cell_stats.select(*_CELL_KEYS, "n_shards")
        stats_table = cell_stats.toArrow().sort_by("cell")
        self._cells = Cells.of(stats_table["cell"].to_numpy(), stats_table["centre"])
        self._cell_sizes = np.sort(stats_table["n_vectors"].to_numpy())
        self.most_nodes = stats_table["n_nodes"].to_numpy().max(initial=0)

    def scan(self, queries: DataFrame) -> DataFrame:
        """Return the exact nearest neighbours using brute-force search."""
        max_hits = self._k + 1

        def get_exact_candidates(graph: Graph, query_vectors: np.ndarray) -> np.ndarray:
            scores = query_vectors @ graph.points.T
            threshold = np.sort(scores, axis=1)[
                :, -min(max_hits, len(graph.points)), None
            ]
            is_candidate = (scores >= threshold) | np.isclose(
                scores, threshold, rtol=1e-12, atol=0
            )
            return np.where(is_candidate, np.arange(len(graph.points)), NO_NODE)

        return self._answers(queries, len(self._cell_sizes), get_exact_candidates)

    def by_beam(self, queries: DataFrame, n_probes: int, beam: int) -> DataFrame:
        """Return approximate neighbours using beam search in each query's nearest cells."""
        beam_width = max(beam, self._k + 1)
        return self._answers(
            queries, n_probes, lambda graph, batch: graph.search(batch, beam_width)[0]
        )

    def probes_needed(
        self, queries: pa.Table, ground_truth: pa.Table, max_miss_rate: float
    ) -> int:
        """Return the number of cells to probe to meet ``max_miss_rate`` and cover k + 1 vectors."""
        ranked_cells = self._cells.nearest(queries["vector"], len(self._cell_sizes))
        cells_by_query = dict(zip(queries["vec_id"].to_pylist(), ranked_cells))
        hits = zip(
            ground_truth["query_id"].to_pylist(), ground_truth["cell"].to_pylist()
        )
        cell_ranks = [
            np.argmax(cells_by_query[query_id] == cell) for query_id, cell in hits
        ]
        rank_cutoff = np.quantile(cell_ranks or [0], 1 - max_miss_rate, method="higher")
        return (
            int(
                max(
                    rank_cutoff,
                    np.searchsorted(np.cumsum(self._cell_sizes), self._k + 1),
                )
            )
            + 1
        )

    def _answers(
        self, queries: DataFrame, n_probes: int, get_candidates: CandidateGenerator
    ) -> DataFrame:
        """Search each distinct query vector once, fetching an extra hit to allow for self-matches."""
        distinct_queries = queries.filter(F.col("vec_id") == F.col("first_id"))
        rank_window = Window.partitionBy("first_id").orderBy(F.desc("score"), "vec_id")
        hit_struct = F.struct("rank", "vec_id", "score", "cell")
        top_hits = (
            self._hits(distinct_queries, n_probes, get_candidates)
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= self._k + 1)
            .groupBy("first_id")
            .agg(F.sort_array(F.collect_list(hit_struct)).alias("hits"))
        )
        neighbours = F.slice(
            F.filter("hits", lambda hit: hit["vec_id"] != F.col("vec_id")), 1, self._k
        )
        return (
            queries.select("vec_id", "first_id")
            .join(stage_without_broadcast(top_hits), "first_id")
            .select(F.col("vec_id").alias("query_id"), F.posexplode(neighbours))
            .selectExpr(
                "query_id", "pos + 1 as rank", "col.vec_id", "col.score", "col.cell"
            )
        )

    def _hits(
        self, queries: DataFrame, n_probes: int, get_candidates: CandidateGenerator
    ) -> DataFrame:
        max_hits = self._k + 1
        group_keys = (*_CELL_KEYS, "shard", "block")
        query_cells = stage(
            queries.withColumn("cell", self._cells.nearest_to("vector", n_probes))
        )
        routed_queries = query_cells.withColumn("cell", F.explode("cell"))
        n_blocks = F.ceil(F.count("*") / self._block_rows).alias("n_blocks")
        bucket_counts = stage(
            routed_queries.groupBy(_CELL_KEYS)
            .agg(n_blocks)
            .join(self._sizes, _CELL_KEYS)
        )
        n_partitions = _estimate_num_partitions(
            bucket_counts, F.col("n_shards") * F.col("n_blocks")
        )

        def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
            is_empty = not len(shard) or not len(block)
            return (
                HITS_SCHEMA.empty_table()
                if is_empty
                else _search_shard(shard, block, get_candidates, max_hits)
            )

        def group_by_bucket(df: DataFrame, **bucket_cols: Column) -> GroupedData:
            bucketed = (
                df.join(bucket_counts, _CELL_KEYS)
                .withColumns(bucket_cols)
                .drop("n_shards", "n_blocks")
            )
            return bucketed.repartition(n_partitions, *group_keys).groupBy(*group_keys)

        shards = group_by_bucket(self._index, block=_explode_buckets("n_blocks"))
        blocks = group_by_bucket(
            routed_queries,
            block=_hash_bucket("n_blocks"),
            shard=_explode_buckets("n_shards"),
        )
        output_schema = "first_id long, vec_id long, score double, cell int"
        return shards.cogroup(blocks).applyInArrow(search_group, output_schema)


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_rows = embeddings.filter(
        is_finite & F.exists(vector, lambda value: value != 0)
    )
    vectors = valid_rows.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    return deduplicate_by_id(vectors, "vec_id", "vector").withColumn(
        "width", F.size("vector")
    )


def _with_canonical_ids(queries: DataFrame) -> DataFrame:
    canonical_ids = queries.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    return stage(queries.join(stage_without_broadcast(canonical_ids), "vector"))


def _sample_vectors(vectors: DataFrame, sample_size: int, n_vectors: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` of ``n_vectors`` rows, ordered by id hash."""
    uniform_hash = F.xxhash64("vec_id", F.lit("sample")) / 2.0**64 + 0.5
    return (
        vectors.filter(uniform_hash * n_vectors <= 2 * sample_size)
        .orderBy(uniform_hash)
        .limit(sample_size)
    )


def _recall_and_standard_error(
    results: DataFrame, ground_truth: DataFrame
) -> tuple[float, float]:
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(join_keys).join(
        results.select(*join_keys, "rank"), join_keys, "left"
    )
    recalls = joined.groupBy("query_id").agg(
        (F.count("rank") / F.count("*")).alias("share")
    )
    mean, stddev, n = recalls.agg(
        F.avg("share"), F.stddev_pop("share"), F.count("*")
    ).first()
    return (mean, stddev / n**0.5) if n else (1.0, 0.0)


def _hash_bucket(n_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_buckets_col)


def _explode_buckets(n_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_buckets_col) - 1))


def _estimate_num_partitions(cells: DataFrame, n_groups: Column) -> int:
    """Over-partition so that each group, small but compute-heavy, is likely to get its own task."""
    return min(4 * (cells.agg(F.sum(n_groups)).first()[0] or 1), MAX_TASKS)


def _search_shard(
    shard: pa.Table, block: pa.Table, get_candidates: CandidateGenerator, max_hits: int
) -> pa.Table:
    """Return the top ``max_hits`` vectors in a shard for each query in a block."""
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    node_starts, n_copies = find_runs(shard["node"].to_numpy())
    nodes = shard.take(node_starts)
    entries = np.flatnonzero(nodes["is_entry"].to_numpy())
    graph = Graph(
        list_array_to_matrix(nodes["vector"]),
        list_array_to_matrix(nodes["edges"]),
        entries,
    )
    all_ids = shard["vec_id"].to_numpy()
    hits = []
    for batch in block.combine_chunks().to_batches(POINTS_PER_BATCH):
        query_vectors = list_array_to_matrix(batch["vector"])
        candidates = get_candidates(graph, query_vectors)
        rows, cols = np.nonzero(candidates != NO_NODE)
        candidate_nodes = candidates[rows, cols]
        # Duplicate vectors tie on score, so only a node's first ``max_hits`` ids can be returned.
        n_eligible = np.minimum(n_copies[candidate_nodes], max_hits)
        candidate_idx = run_indices(n_eligible)
        scores = (query_vectors[rows] * graph.points[candidate_nodes]).sum(axis=1)[
            candidate_idx
        ]
        query_ids = batch["vec_id"].to_numpy()[rows[candidate_idx]]
        vec_ids = all_ids[concat_ranges(node_starts[candidate_nodes], n_eligible)]
        order = np.lexsort((vec_ids, -scores, query_ids))
        top_idx = order[concat_ranges(0, find_runs(query_ids[order])[1]) < max_hits]
        cells = pa.repeat(shard["cell"][0], len(top_idx))
        hits.append(
            pa.table(
                [query_ids[top_idx], vec_ids[top_idx], scores[top_idx], cells],
                schema=HITS_SCHEMA,
            )
        )
    return pa.concat_tables(hits)
