"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmill.workspace import stage


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each linked ``node`` with its ``component``, the smallest node reachable from it.

    Each iteration rewires the edges towards smaller nodes while preserving connectivity, until
    the graph is a star forest. Even a long chain needs only a logarithmic number of iterations,
    and a node's neighbours are never collected in one task.
    """
    endpoints = (
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = stage(_contract_local_components(links.select(*endpoints)).distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return leaves.unionByName(roots)


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Contract each Arrow batch of edges into stars, which often avoids iterating at all."""

    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            src_indices, nodes = pd.factorize(
                pd.concat([batch["high"], batch["low"]]), sort=True
            )
            dst_indices = np.roll(src_indices, len(batch))
            parents = np.arange(len(nodes))
            while (parents[src_indices] != parents[dst_indices]).any():
                np.minimum.at(parents, parents[src_indices], parents[dst_indices])
                parents = parents[parents]
            star_edges = pd.DataFrame({"high": nodes, "low": nodes[parents]})
            yield star_edges[star_edges["high"] != star_edges["low"]]

    return edges.mapInPandas(contract_batches, edges.schema)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = edges.join(stage(min_neighbours), "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(stage(_min_neighbours(edges)), "high")
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
