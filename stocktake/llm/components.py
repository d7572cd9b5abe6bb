"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from stocktake.cluster.skew import join_lookup
from stocktake.llm.corpus import saved

EDGE_SCHEMA = "node bigint, root bigint"


def find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node in ``range(n_nodes)``, computed in memory."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in the edge list to its component's ``root``, the smallest node. Roots are omitted.

    ``edges`` has the same two columns; direction and duplicates do not matter. Each iteration contracts a bounded
    number of edges per task, then applies pointer jumping to halve path lengths. Edges are never partitioned by
    root alone, which avoids skew from very large components.
    """
    edges = saved(edges.select("node", "root").filter("node != root"), "links")
    n_partitions = edges.count() // links_per_task + 1
    partition_keys = ["node", "root"]
    while True:
        contracted = saved(
            edges.repartition(n_partitions, *partition_keys).mapInArrow(
                _contract_edges, EDGE_SCHEMA
            ),
            "components",
        )
        parents = contracted.groupBy("node").agg(
            F.min("root").alias("parent"), F.max("root").alias("rival")
        )
        with_parents = join_lookup(
            contracted,
            parents.select(col("node").alias("root"), "parent"),
            ["root"],
            "left",
        )
        unconverged = with_parents.filter("parent is not null").select("node")
        if not unconverged.union(
            parents.filter("parent != rival").select("node")
        ).count():
            return contracted.distinct()
        edges = with_parents.select("node", coalesce("parent", "root").alias("root"))
        partition_keys = ["node"]


def with_component_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node`` from the result of :func:`find_connected_components`."""
    return join_lookup(df, components, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        roots = nodes[find_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )
