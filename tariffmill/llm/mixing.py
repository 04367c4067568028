"""Mix data sources to target weights using hierarchical token budgets.

The budget tree has one level per grouping, such as domain, language and source, and each node is
identified by its ``path`` of values. The budget is allocated from the root down to the leaves. Each
leaf then samples its documents in seeded random order, one epoch at a time, until its budget is
exhausted. All steps are built-in DataFrame operations on ids and counts; no text is shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmill.llm.documents import deduplicate_by_id, sanitize_text, tokenize_words
from tariffmill.workspace import stage


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the budget tree: a grouping expression and the weight of each of its values.

    Weights are normalized across non-empty siblings. Each unlisted value, including null, is a
    separate node with ``default_weight``. A weight of 0 excludes the node.
    """

    value: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights must not be negative")

    def weight_of(self, value: Column) -> Column:
        """Return the weight of the node with the given value."""
        weight_cases = (
            F.when(value == name, float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(float(self.default_weight)))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    budget_tokens: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    n_tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``n_tokens``, ``epoch`` and ``draw`` for each sampled document use.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of all tokens. Each document
    is sampled at most ``max_epochs`` times. A node's shortfall is redistributed to its siblings by
    weight, and moves to its parent's siblings only once they are all exhausted. Each leaf takes
    whole documents ordered by ``epoch`` and ``draw``, so it exceeds its budget by less than one
    document. Increasing the budget only adds rows. Tokens are words unless ``n_tokens`` is given.

    Documents with no tokens, such as those with null text, are never sampled. Rows with a null id
    are dropped, and rows with the same id count as one document. Ties on ``draw`` are broken by
    ``doc_id``. Long texts are not truncated, other columns are ignored, and empty input returns no
    rows.
    """
    if not levels or max_epochs < 1 or budget_share < 0 or (budget_tokens or 0) < 0:
        raise ValueError(
            "Mixing needs a level, an epoch and a budget that is not negative"
        )
    token_count = (
        F.size(tokenize_words(sanitize_text())) if n_tokens is None else n_tokens
    )
    path = F.array(*(level.value.cast("string") for level in levels))
    token_counts_df = deduplicate_by_id(docs).select(
        "doc_id", path.alias("path"), token_count.cast("long").alias("n_tokens")
    )
    token_counts_df = stage(token_counts_df).filter(F.col("n_tokens") > 0)
    leaves_df = token_counts_df.groupBy("path").agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("n_documents")
    )
    total_budget = (
        F.sum("supply") * budget_share
        if budget_tokens is None
        else F.lit(budget_tokens)
    )
    budgets_df = stage(
        _allocate_leaf_budgets(stage(leaves_df), levels, total_budget, max_epochs)
    )
    return _sample_to_budget(token_counts_df, budgets_df, seed)


def _allocate_leaf_budgets(
    leaves_df: DataFrame,
    levels: Sequence[MixtureLevel],
    total_budget: Column,
    max_epochs: int,
) -> DataFrame:
    """Allocate the total budget top-down, capping each node at the capacity of its leaves."""
    weights = F.array(
        *(level.weight_of(F.col("path")[i]) for i, level in enumerate(levels))
    )
    leaf_capacity = F.when(
        F.array_min(weights) > 0, F.col("supply") * max_epochs
    ).otherwise(0)

    def aggregate_nodes(depth: int, *extra_aggs: Column) -> DataFrame:
        grouped = leaves_df.groupBy(F.slice("path", 1, depth).alias("node"))
        return grouped.agg(F.sum(leaf_capacity).alias("capacity"), *extra_aggs).filter(
            F.col("capacity") > 0
        )

    budgets_df = aggregate_nodes(0, total_budget.cast("double").alias("budget"))
    for depth, level in enumerate(levels):
        children_df = aggregate_nodes(depth + 1).withColumns(
            {
                "parent": F.slice("node", 1, depth),
                "weight": level.weight_of(F.col("node")[depth]),
            }
        )
        parents_df = budgets_df.select(
            F.col("node").alias("parent"), F.col("budget").alias("shared")
        )
        budgets_df = _allocate_sibling_budgets(children_df.join(parents_df, "parent"))
    rounded_budget = F.round("budget").cast("long").alias("budget")
    return leaves_df.join(
        budgets_df.select(F.col("node").alias("path"), rounded_budget), "path"
    )


def _allocate_sibling_budgets(children_df: DataFrame) -> DataFrame:
    """Split a parent's budget by water-filling: each child gets ``min(capacity, rate * weight)``.

    Children saturate in order of capacity per unit weight. Each child yields a candidate rate by
    assuming that exactly the children before it are saturated. No candidate exceeds the rate that
    uses up the parent's budget, and one equals it, so the maximum is taken.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_order = (F.col("capacity") / F.col("weight"), F.col("node"))
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    ascending_window = sibling_window.orderBy(*saturation_order).rowsBetween(
        *cumulative_frame
    )
    descending_window = sibling_window.orderBy(
        *(key.desc() for key in saturation_order)
    ).rowsBetween(*cumulative_frame)
    remaining_budget = F.col("shared") - (
        F.sum("capacity").over(ascending_window) - F.col("capacity")
    )
    rates_df = children_df.withColumn(
        "rate", remaining_budget / F.sum("weight").over(descending_window)
    )
    budget = F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight"))
    return rates_df.select("node", budget.alias("budget"))


def _sample_to_budget(
    token_counts_df: DataFrame, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """Repeat each leaf's documents for every full epoch, then sample the final partial epoch.

    For a leaf with n documents, the cumulative sum is computed across sqrt(n) buckets of ``draw``
    and then within each bucket, so no task processes more than about sqrt(n) rows of a leaf.
    """

    def compute_draw(epoch_col: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(epoch_col), F.col("doc_id").cast("long"))

    normalized_draw = F.col("draw") / 2.0**64 + 0.5
    draws_df = stage(
        token_counts_df.join(budgets_df, "path")
        .withColumn("whole_epochs", F.expr("budget div supply").cast("int"))
        .withColumn("draw", compute_draw("whole_epochs"))
        .withColumn("range", F.floor(normalized_draw * F.ceil(F.sqrt("n_documents"))))
    )
    bucket_totals_df = draws_df.groupBy("path", "range").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    bucket_offset = _cumulative_tokens_before(["path"], ["range"]).alias("range_start")
    offsets_df = draws_df.join(
        bucket_totals_df.select("path", "range", bucket_offset), ["path", "range"]
    )
    token_offset = F.col("range_start") + _cumulative_tokens_before(
        ["path", "range"], ["draw", "doc_id"]
    )
    in_partial_epoch = token_offset < F.col("budget") % F.col("supply")
    use_counts_df = offsets_df.withColumn(
        "uses", F.col("whole_epochs") + in_partial_epoch.cast("int")
    )
    epoch = F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch")
    samples_df = use_counts_df.filter(F.col("uses") > 0).select(
        "doc_id", "path", "n_tokens", epoch
    )
    return samples_df.withColumn("draw", compute_draw("epoch"))


def _cumulative_tokens_before(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_tokens").over(window) - F.col("n_tokens")
