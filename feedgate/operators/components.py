"""Connected components for graphs that may have long chains and high-degree nodes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from feedgate.operators.skew import left_join_salted
from feedgate.storage import materialize
from feedgate.workers import prepare_workers

EDGES_PER_TASK = 1_000_000


def union_components(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Union the components in ``roots`` along the 2 x N ``endpoints`` and return each node's smallest connected node."""
    endpoints = roots[endpoints]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        roots = roots.copy()
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        endpoints = roots[endpoints]
    return roots


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each ``node`` in a partition to the smallest node reachable through that partition's edges."""
    if frames := list(batches):
        edges = pd.concat(frames)
        codes, nodes = pd.factorize(
            pd.concat([edges["one"], edges["other"]]), sort=True
        )
        yield pd.DataFrame(
            {
                "node": nodes,
                "root": nodes[
                    union_components(np.arange(len(nodes)), codes.reshape(2, -1))
                ],
            }
        )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    prepare_workers(edges.sparkSession)
    node_type = edges.schema["one"].dataType.simpleString()
    return edges.mapInPandas(_find_local_roots, f"node {node_type}, root {node_type}")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the string or integer columns ``one`` and ``other`` with its ``component``'s smallest node.

    Each iteration range-partitions the edges evenly and finds the components within each partition.
    A node that spans partitions links its local components, and those links form the next iteration's
    smaller graph. Edges are co-located by a randomly chosen endpoint, so a chain shrinks by a constant
    factor per iteration, while a high-degree node's edges are spread over as many partitions as needed.
    """
    src, dst, root, label = (col(name) for name in ("one", "other", "root", "label"))
    edges = materialize(edges.select(src, dst).distinct(), "edges")
    labels_by_iteration = []
    while edge_count := edges.count():
        iteration = lit(len(labels_by_iteration))
        endpoint_hashes = xxhash64(iteration, src), xxhash64(iteration, dst)
        partitioned_edges = edges.repartitionByRange(
            math.ceil(edge_count / edges_per_task),
            least(*endpoint_hashes),
            greatest(*endpoint_hashes),
        )
        local_components = _merge_within_partitions(partitioned_edges).withColumn(
            "label", F.min(root).over(Window.partitionBy("node"))
        )
        local_components = materialize(local_components.distinct(), "pieces")
        labels_by_iteration.append(
            local_components.where(root == label).select(
                "node", label.alias("component")
            )
        )
        edges = (
            local_components.where(root != label)
            .select(root.alias("one"), label.alias("other"))
            .distinct()
        )
    if not labels_by_iteration:
        return edges.toDF("node", "component")
    components = labels_by_iteration.pop()
    for labels in reversed(labels_by_iteration):
        merged = left_join_salted(
            labels, components.toDF("component", "merged_into"), ["component"], "node"
        )
        final_component = coalesce("merged_into", "component").alias("component")
        components = materialize(merged.select("node", final_component), "components")
    return components
