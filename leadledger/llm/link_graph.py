"""Connected components of the document link graph, using only integer joins and aggregations.

Each iteration assigns the nodes new random labels and merges each node into the minimum label
within two hops (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions", 2018). Any number of near-duplicates linked to one central document therefore
contract to one node in a single iteration, and a path of length n takes O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, xxhash64

from leadledger.operators.joins import skew_join
from leadledger.storage.scratch import release_materialized, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked `doc_id` with `label`, the minimum id in its connected component.

    Links are undirected edges between the bigint ids `left` and `right`, and may be duplicated.
    Self-loops and edges with a null endpoint are dropped. Other columns are ignored, and empty
    input produces no rows.
    """
    edges, mappings = _materialize_edges(links), []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_merges(edges, len(mappings))))
        previous_edges = edges
        edges = _materialize_edges(_relabel_edges(edges, mappings[-1]))
        release_materialized(previous_edges)

    nodes = _resolve_final_labels(mappings)
    min_ids = nodes.groupBy("step", "name").agg(F.min("node").alias("label"))
    labelled = skew_join(nodes, min_ids, ["step", "name"]).selectExpr(
        "node AS doc_id", "label"
    )
    labels = materialize(labelled)
    release_materialized(edges, *mappings)
    return labels


def _materialize_edges(links: DataFrame) -> DataFrame:
    endpoints = ("least(left, right) AS left", "greatest(left, right) AS right")
    return materialize(links.where("left != right").selectExpr(*endpoints).distinct())


def _merges(edges: DataFrame, step: int) -> DataFrame:
    """Map each `node` to its merge `target`.

    The hash is a bijection on bigints, so the new labels never collide.
    """
    directed = edges.selectExpr(
        "stack(2, left, right, right, left) AS (node, neighbour)"
    )
    min_hash = least(*(xxhash64(lit(step), endpoint) for endpoint in directed.columns))
    one_hop_min = directed.groupBy("neighbour").agg(F.min(min_hash).alias("target"))
    return (
        skew_join(directed, one_hop_min, ["neighbour"])
        .groupBy("node")
        .agg(F.min("target").alias("target"))
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        joined = skew_join(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return edges


def _resolve_final_labels(mappings: list[DataFrame]) -> DataFrame:
    """Map each original `node` to the `step` that fully contracted its component.

    `name` is the component's label at that step.
    """
    resolved = mappings[-1].selectExpr(
        "node", f"{len(mappings) - 1} AS step", "target AS name"
    )
    for step in reversed(range(len(mappings) - 1)):
        target_labels = resolved.withColumnRenamed("node", "target")
        resolved = skew_join(
            mappings[step], target_labels, ["target"], "left"
        ).selectExpr(
            "node", f"coalesce(step, {step}) AS step", "coalesce(name, target) AS name"
        )
    return resolved
