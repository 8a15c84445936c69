"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from meterworks.llm.tiles import salted_join
from meterworks.plans.workspace import materialize


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each ``a[i]`` with ``b[i]`` in place. A row's label is its component's lowest index."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), label each ``node`` with its lowest reachable id, ``component``.

    Root nodes (the lowest id in each component) are omitted. Edges point from the higher id to
    the lower. Each iteration hooks a node's other parents to its lowest parent, then applies
    pointer jumping to halve all path lengths. This converges to one star per component.
    """
    edges_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    while True:
        edges_df = materialize(
            edges_df.filter(col("node") != col("parent")).distinct(), "edges"
        )
        unconverged_df = materialize(_find_unconverged_nodes(edges_df), "unsettled")
        if unconverged_df.isEmpty():
            return edges_df.withColumnRenamed("parent", "component")

        child_lookup_df = unconverged_df.select(
            "node", "lowest", col("n_parents").alias("n_rows")
        )
        needs_hook = col("parent") > col("lowest")
        hooked_df = salted_join(
            edges_df, child_lookup_df, "node", "parent", "left"
        ).select(
            when(needs_hook, col("parent")).otherwise(col("node")).alias("node"),
            coalesce("lowest", "parent").alias("parent"),
        )
        parent_lookup_df = unconverged_df.selectExpr(
            "node AS parent", "lowest", "n_children AS n_rows"
        )
        edges_df = salted_join(
            hooked_df, parent_lookup_df, "parent", "node", "left"
        ).select("node", coalesce("lowest", "parent").alias("parent"))


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes that are neither the root nor a leaf of a star."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            count("parent").alias("n_parents"),
            count_if(col("parent").isNull()).alias("n_children"),
        )
        .filter("n_parents > 1 OR n_parents * n_children > 0")
    )
