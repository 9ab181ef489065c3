"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to whichever of itself and its neighbors has the smallest hash. This
shrinks the graph by a constant factor regardless of topology, so long chains take a logarithmic
number of iterations, and a high-degree node only costs an aggregation and a join with a hot key.
"""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfline.operators.frames import write_with_counts
from shelfline.operators.joins import Dimension, join_dimension
from shelfline.storage.scratch import materialize

# At or below this edge count, union-find in a single task is faster than further contraction.
MAX_EDGES_IN_ONE_TASK = 100_000


def connected_components(
    edges: DataFrame, max_edges_in_one_task: int = MAX_EDGES_IN_ONE_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by one member node."""
    mappings: list[DataFrame] = []
    for iteration in itertools.count():
        mapping = Dimension(_assign_components(edges, iteration), ["node"])
        mappings.append(mapping.rows)
        edges, counts = write_with_counts(_contract_edges(edges, mapping), materialize)
        if counts["rows"] <= max_edges_in_one_task:
            break

    schema = mappings[0].schema
    components = (
        edges.repartition(1).mapInArrow(_union_find, schema)
        if counts["rows"]
        else mappings.pop()
    )
    for previous_mapping in reversed(mappings):
        final_labels = components.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined = join_dimension(previous_mapping, final_labels, ["component"], "left")
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _assign_components(edges: DataFrame, iteration: int) -> DataFrame:
    incident_edges = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    candidates = [
        struct(
            xxhash64(lit(iteration), endpoint).alias("hash"),
            col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return incident_edges.groupBy("node").agg(
        F.min(least(*candidates))["node"].alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: Dimension) -> DataFrame:
    """Relabel both endpoints of each edge with their components, dropping self-loops and duplicate edges."""
    partly_relabeled = mapping.join_to(edges.select(col("a").alias("node"), "b"))
    relabeled = mapping.join_to(
        partly_relabeled.select(col("component").alias("a"), col("b").alias("node"))
    )
    relabeled = relabeled.filter(col("a") != col("component"))
    return relabeled.select(
        least("a", "component").alias("a"), greatest("a", "component").alias("b")
    ).distinct()


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents, node_type = {}, None

    def find_root(node: object) -> object:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        node_type = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, node_type),
            "component": pa.array(map(find_root, nodes), node_type),
        }
    )
