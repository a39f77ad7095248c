"""Connected components by randomised contraction.

This follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020):
each node is contracted into its first neighbour in a random order, which shrinks any graph, even a
long chain, by a constant factor per iteration. Here each node considers every node reachable within
its edge partition, not just its neighbours, so few iterations are needed. Edges are partitioned by
both endpoints, so high-degree nodes do not cause partition skew.
"""

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from blotter.operators.skew import salted_join, shuffle_partitions
from blotter.storage.scratch import materialize, materialize_with_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Find the connected components of an undirected graph.

    `edges` has two columns of the same atomic type. Returns `node` and `component`, an arbitrary
    representative node of the component. Nodes with no edge to another node are omitted.
    """
    remaining_edges = edges.toDF("a", "b")
    mappings = []
    for iteration in itertools.count():
        non_loop_edges = remaining_edges.filter(col("a") != col("b"))
        canonical_edges = non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        remaining_edges, n_edges = materialize_with_count(
            canonical_edges.distinct(), "edges"
        )
        if n_edges <= edges_per_task:
            break
        n_partitions = max(
            math.ceil(n_edges / edges_per_task), shuffle_partitions(edges.sparkSession)
        )
        mapping = materialize(
            _moves(
                remaining_edges.repartitionByRange(n_partitions, "a", "b"), iteration
            ),
            "moves",
        )
        mappings.append(mapping.drop("firsts"))
        # Links between partition-local representatives preserve connectivity with far fewer edges.
        links = mapping.select(
            explode("firsts").alias("a"), col("component").alias("b")
        )
        remaining_edges = _remap_nodes(links, "a", mappings[-1])

    labels = materialize(
        _moves(remaining_edges.coalesce(1), iteration).drop("firsts"), "components"
    )
    for mapping in reversed(mappings):
        labels = materialize(_remap_nodes(mapping, "component", labels), "components")
    return labels


def _moves(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to its representative for one contraction step.

    `firsts` holds the node's local representative from each partition. `component` is the earliest
    of these in this iteration's random order.
    """
    order_columns = {f"order_{end}": xxhash64(end, lit(iteration)) for end in "ab"}
    node_type = edges.schema["a"].dataType.simpleString()
    local_components = edges.withColumns(order_columns).mapInArrow(
        _find_local_components, f"node {node_type}, first {node_type}, order long"
    )
    return local_components.groupBy("node").agg(
        min_by("first", "order").alias("component"),
        collect_set("first").alias("firsts"),
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their representatives, leaving unmapped nodes as is."""
    lookup = mapping.select(col("node").alias(column), col("component").alias("_moved"))
    joined = salted_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_moved", column)).select(*df.columns)


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[end] for end in "ab" for batch in batches]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    sort_keys = np.empty(len(endpoints.dictionary), np.int64)
    sort_keys[codes] = np.concatenate(
        [b[f"order_{end}"].to_numpy() for end in "ab" for b in batches]
    )

    sorted_codes = np.argsort(sort_keys)
    a, b = np.split(np.argsort(sorted_codes)[codes], 2)
    roots = sorted_codes[label_components(len(sort_keys), a, b)]
    nodes = endpoints.dictionary
    columns = [nodes.take(sorted_codes), nodes.take(roots), pa.array(sort_keys[roots])]
    yield pa.record_batch(columns, ["node", "first", "order"])


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with their component's smallest node, given edges (a, b)."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a][roots_differ]
        b = parent[b][roots_differ]
    return parent
