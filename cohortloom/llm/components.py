"""Distributed connected components for graphs that need not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode

from cohortloom.llm.batches import Batches, Columns, to_numpy_arrays, map_batches
from cohortloom.llm.tables import prepare_skew_join, checkpoint_step

LINKS_PER_TASK = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for every vertex except each component's minimum.

    ``input_edges`` must have two non-null integer columns. In each iteration, every task first contracts up to
    ``LINKS_PER_TASK`` edges locally. Each vertex then reconnects its other neighbours to its minimum neighbour, and
    points to that neighbour's parent (pointer jumping). High-degree vertices only pass through partial aggregates and
    joins that Spark can split for skew. Each iteration is checkpointed, and the edge count never grows.
    """
    edges = checkpoint_step(input_edges.toDF("id", "component"), "links")
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    while True:
        edges = checkpoint_step(
            map_batches(
                edges.repartition(num_partitions),
                _contract_edges,
                "id long, component long",
            ),
            "components",
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        parents = prepare_skew_join(
            edges.groupBy("id").agg(F.min("component").alias("least"))
        )
        rewired_edges = (
            edges.join(parents, "id")
            .filter("component != least")
            .select("component", "least")
        )
        grandparents = parents.toDF("least", "further")
        shortcut_edges = parents.join(grandparents, "least", "left").select(
            "id", coalesce("further", "least").alias("component")
        )
        edges = shortcut_edges.union(rewired_edges)


def local_connected_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum vertex reachable from each vertex of an in-memory graph with edges ``left[i], right[i]``."""
    roots = np.arange(num_vertices)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    if edge_batches := list(batches):
        endpoints = np.concatenate(
            to_numpy_arrays(pa.concat_batches(edge_batches), "id", "component")
        )
        ids, vertex_indices = np.unique(endpoints, return_inverse=True)
        component_ids = ids[
            local_connected_components(len(ids), *np.split(vertex_indices, 2))
        ]
        yield [ids[component_ids != ids], component_ids[component_ids != ids]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no vertex has multiple outgoing edges, or both incoming and outgoing edges."""
    endpoints = edges.select(
        posexplode(array("id", "component")).alias("is_target", "vertex")
    )
    role_count = count_if(col("is_target") == 0) + F.max("is_target")
    return (
        endpoints.groupBy("vertex")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
