"""Connected components of a graph of document ids."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.llm.corpus import staged


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for a two-column edge list.

    The smallest id in each component has no row. Large-star and small-star steps alternate (Kiveris
    et al., 2014), so even long chains converge in few iterations. A node's neighbours are only
    aggregated to their minimum, never collected, and every iteration is staged.
    """
    edges = _build_edges(id_pairs, *map(F.col, id_pairs.columns))
    while not _is_star_forest(edges):
        grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
        large_star = edges.join(grandparents, "parent", "left").select(
            "child", F.coalesce("lowest", "parent").alias("parent")
        )
        relinked = F.when(F.col("parent") == F.col("lowest"), F.col("child"))
        edges = _build_edges(
            large_star.join(_get_min_parents(large_star), "child"),
            relinked.otherwise(F.col("parent")),
            F.col("lowest"),
        )
    return edges.toDF("doc_id", "component_id")


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``n_nodes - 1`` of an in-memory graph."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edge_cols = F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    return staged(df.filter(src != dst).select(*edge_cols).distinct(), "edges")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return staged(
        edges.groupBy("child").agg(F.min("parent").alias("lowest")), "lowest-parents"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()
