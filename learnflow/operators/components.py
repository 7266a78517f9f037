"""Connected components of a graph with integer node ids.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration ranks the nodes in a
new random order, labels each node with the lowest-ranked node known to be connected to it, and
merges nodes with the same label. The graph shrinks by a constant factor each time, so even a long
chain needs only O(log n) iterations. Here labels propagate beyond direct neighbours to all nodes
connected within a batch of edges, which saves iterations once the graph is small.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, greatest, least, min_by

from learnflow.session import pickle_module_by_value
from learnflow.storage.workspace import materialise_with_metrics, release

pickle_module_by_value(__name__)

_EDGES_PER_TASK = 1_000_000
_MAX_BROADCAST_NODES = 500_000
_CANDIDATE_LABEL_SCHEMA = "node long, name long, rank long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` with an edge (``a``, ``b``) to another node."""
    a, b = col("a"), col("b")
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    prev_edges = edges.select(a, b)
    label_maps = []
    n_partitions = None
    for seed in count():
        ordered = edges.filter(a != b).select(
            least(a, b).alias("a"), greatest(a, b).alias("b")
        )
        distinct = (
            ordered.distinct().coalesce(n_partitions)
            if n_partitions
            else ordered.distinct()
        )
        edges, (n_edges,) = materialise_with_metrics(distinct, "count(*)")
        release(prev_edges)
        if n_edges == 0:
            break
        # Coalesce, as the graph soon becomes too small for the session's shuffle partition count.
        prev_edges = edges
        n_partitions = max(parallelism, n_edges // _EDGES_PER_TASK)
        candidates = edges.coalesce(n_partitions).mapInArrow(
            partial(_find_candidate_labels, seed), _CANDIDATE_LABEL_SCHEMA
        )
        label_map = candidates.groupBy("node").agg(min_by("name", "rank").alias("name"))
        label_map, (n_nodes,) = materialise_with_metrics(
            label_map.coalesce(n_partitions), "count(*)"
        )
        label_maps.append(label_map)
        if n_nodes <= _MAX_BROADCAST_NODES:
            label_map = broadcast(label_map)
        for endpoint in ("a", "b"):
            relabelled = edges.join(
                label_map.withColumnRenamed("node", endpoint), endpoint
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("name", endpoint)

    labels = edges.toDF("node", "component")
    for label_map in reversed(label_maps):
        joined = label_map.join(
            labels.withColumnRenamed("node", "name"), "name", "left"
        )
        labels = joined.select("node", coalesce("component", "name").alias("component"))
    return labels


def _find_candidate_labels(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node connected to it within its batch of edges."""
    for edges in batches:
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        # Multiplying by an odd number permutes the 64-bit integers, so ranks cannot collide.
        permuted = endpoints * (random.Random(seed).getrandbits(63) | 1)
        ranks, first_indices, dense_ids = np.unique(
            permuted, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = find_component_roots(len(ranks), *np.split(dense_ids, 2))
        yield pa.record_batch(
            {"node": nodes, "name": nodes[roots], "rank": ranks[roots]}
        )


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's component, given zero-based edges (``a``, ``b``).

    Vectorised union-find: link each edge's higher root to its lower root, then compress paths.
    """
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
