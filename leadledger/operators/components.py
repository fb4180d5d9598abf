"""Compute the connected components of each tenant's graph.

Most tenants' graphs are small and are labelled in a single task after a size check. Larger graphs
are first reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020), which uses only aggregations and joins, and removes a constant
fraction of the nodes per iteration regardless of path length or node degree.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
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

from leadledger.operators.joins import filter_to_tenants, skew_join
from leadledger.storage.scratch import materialize

MAX_EDGES_PER_TASK = 1_000_000

_NODE_KEY = ("tenant_id", "node")

# Pickle by value so executors can run this module's UDF without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, iteration: int = 0
) -> DataFrame:
    """Label each `node` with its `component`, given edges between string IDs `left` and `right`.

    Each component is identified by the ID of one of its nodes.
    """
    edges = materialize(edges.select("tenant_id", "left", "right").distinct())
    large_tenants = (
        edges.groupBy("tenant_id").count().where(col("count") > max_edges_per_task)
    )
    if large_tenants.isEmpty():
        return _label_components_per_tenant(edges)

    small_edges = skew_join(edges, large_tenants, ["tenant_id"], "left_anti")
    large_edges = filter_to_tenants(edges, large_tenants)
    merges = materialize(_merges(large_edges, iteration))
    labels = connected_components(
        _contract_edges(large_edges, merges), max_edges_per_task, iteration + 1
    )
    # A contracted node with no remaining edges is its own component.
    large_labels = skew_join(
        merges,
        labels.withColumnRenamed("node", "target"),
        ["tenant_id", "target"],
        "left",
    ).select(*_NODE_KEY, coalesce("component", "target").alias("component"))
    return materialize(
        _label_components_per_tenant(small_edges).unionByName(large_labels)
    )


def _merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to a `target`: itself or the neighbour with this iteration's lowest hash."""

    def hash_rank(node_col: str) -> Column:
        return struct(
            xxhash64(lit(iteration), node_col).alias("rank"),
            col(node_col).alias("name"),
        )

    endpoints = edges.select(
        "tenant_id",
        explode(array("left", "right")).alias("node"),
        least(hash_rank("left"), hash_rank("right")).alias("first"),
    )
    return endpoints.groupBy(*_NODE_KEY).agg(F.min("first")["name"].alias("target"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target and drop the resulting self-loops."""
    for endpoint in ("left", "right"):
        joined = skew_join(
            edges, merges.withColumnRenamed("node", endpoint), ["tenant_id", endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return edges.where(col("left") != col("right")).withColumns(
        {"left": least("left", "right"), "right": greatest("left", "right")}
    )


def _label_components_per_tenant(edges: DataFrame) -> DataFrame:
    schema = "tenant_id bigint, node string, component string"
    return edges.groupBy("tenant_id").applyInArrow(_label_graph, schema)


def _label_graph(edges: pa.Table) -> pa.Table:
    """Label one tenant's graph using vectorised union-find with path compression."""
    endpoints = pa.chunked_array([*edges["left"].chunks, *edges["right"].chunks])
    encoded = endpoints.combine_chunks().dictionary_encode()
    node_ids = encoded.dictionary
    edge_index = encoded.indices.to_numpy().reshape(2, -1)

    parent = np.arange(len(node_ids))
    while edge_index.size:
        np.minimum.at(parent, edge_index.max(axis=0), edge_index.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edge_index = parent[edge_index]
        edge_index = edge_index[:, edge_index[0] != edge_index[1]]

    tenant_ids = pa.repeat(edges["tenant_id"][0], len(node_ids))
    return pa.table(
        {"tenant_id": tenant_ids, "node": node_ids, "component": node_ids.take(parent)}
    )
