"""Build trees from outlines: a row's parent is the nearest preceding row with a smaller depth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.functions.text import indent_depth, strip_indent
from tariffmill.operators.groups import Groups
from tariffmill.operators.hierarchy import INHERITED_LEVELS, label_levels
from tariffmill.operators.outline import drop_captions, is_product
from tariffmill.schemas import LEVELS


def with_lineage(rows: DataFrame, outlines: Groups) -> DataFrame:
    """Add ``lineage``: the ``depth``, ``row_no`` and ``name`` of each ancestor, then of the row.

    There is no recursion or depth limit. For each depth up to a row's own, a forward fill finds the
    most recent row at that depth. That candidate is an ancestor unless a shallower one follows it.
    Each row is exploded once per indent mark, so the cost is linear in the size of the text.
    """
    keys = (*outlines.columns, "row_no")
    is_own_depth = F.col("_asked") == F.col("depth")
    depth_lookups = rows.withColumn(
        "_asked", F.explode(F.sequence(F.lit(0), "depth"))
    ).select(
        *keys,
        "_asked",
        F.when(is_own_depth, F.struct("depth", "row_no", "name")).alias("_candidate"),
        F.when(is_own_depth, F.struct(*rows.drop(*keys).columns)).alias("_row"),
    )
    with_candidates = (
        outlines.forward_fill(depth_lookups, "_candidate", within=["_asked"])
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("_candidate")).alias("_candidates"),
            F.any_value("_row", ignoreNulls=True).alias("_row"),
        )
    )

    def append_if_later(acc: Column, candidate: Column) -> Column:
        is_later = candidate["row_no"] > F.element_at(acc, -1)["row_no"]
        return F.when(is_later, F.array_append(acc, candidate)).otherwise(acc)

    lineage = F.aggregate("_candidates", F.slice("_candidates", 1, 1), append_if_later)
    return with_candidates.select(*keys, "_row.*", lineage.alias("lineage"))


def indentation_tree(outline: DataFrame, outlines: Groups) -> DataFrame:
    """Return each named row, unrepaired, with its parent, path and subtree product count."""
    rows = drop_captions(outline.filter(F.col("name") != "")).select(
        *outlines.columns,
        "row_no",
        indent_depth(F.col("name")).alias("depth"),
        strip_indent(F.col("name")).alias("name"),
        is_product().alias("is_product"),
    )
    node = F.struct(
        "depth",
        F.try_element_at("lineage.row_no", F.lit(-2)).alias("parent_row_no"),
        F.col("lineage.name").alias("path"),
    )
    # Explode to one row per lineage member. Only the self-referencing row supplies the node fields.
    exploded = with_lineage(rows, outlines).withColumn(
        "member", F.explode("lineage.row_no")
    )
    own_node = F.when(F.col("member") == F.col("row_no"), node)
    nodes = exploded.groupBy(*outlines.keys, "member").agg(
        F.any_value(own_node, ignoreNulls=True).alias("node"),
        F.count_if("is_product").alias("n_products"),
    )
    return nodes.select(
        *outlines.keys, F.col("member").alias("row_no"), "node.*", "n_products"
    )


def disagreements(repaired: DataFrame, outlines: Groups) -> DataFrame:
    """Return one row per product and level where the code-prefix and indentation labels differ."""
    # The ancestor at depth k is the most recent row with depth <= k, if its depth is exactly k.
    depth = F.col("depth")
    ancestor_columns = {
        f"above{k}": F.when(
            depth <= k, F.struct(F.when(depth == k, F.col("name")).alias("name"))
        )
        for k in INHERITED_LEVELS
    }
    rows = outlines.forward_fill(
        label_levels(repaired, outlines).withColumns(ancestor_columns),
        *ancestor_columns,
    )
    levels = (
        F.struct(
            F.lit(k).alias("level_no"),
            F.col("code").alias("hs_code"),
            F.col(LEVELS[k]).alias("by_prefix"),
            F.col(f"above{k}.name").alias("by_position"),
        )
        for k in INHERITED_LEVELS
    )
    by_prefix = F.col("by_prefix")
    by_position = F.col("by_position")
    kind = F.when(by_prefix.isNull(), "missing").when(by_position.isNull(), "extra")
    return (
        rows.filter("is_leaf")
        .select(*outlines.keys, "row_no", F.inline(F.array(*levels)))
        .filter(~by_prefix.eqNullSafe(by_position))
        .withColumn("kind", kind.otherwise("different"))
    )
