"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its
neighbours. The graph shrinks by a constant factor regardless of its shape, so even a long
chain takes a logarithmic number of iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.operators.per_group import register_pickle_by_value
from evenbooks.operators.skew import skew_aware_join
from evenbooks.sources.scratch import materialize, materialize_with_cleanup

# Contraction stops at this many edges; union-find in a single task is then faster than further iterations.
MAX_FINAL_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_final_edges: int = MAX_FINAL_EDGES, seed: int = 0
) -> DataFrame:
    """Label each ``node`` of the edges ``(node, other)`` with its ``component``, identified by one of its nodes.

    Nodes are strings or bigints. Nodes that have only self-loops are omitted.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _contract_graph(edges, max_final_edges, seed)
    )


def _contract_graph(edges: DataFrame, max_final_edges: int, seed: int) -> DataFrame:
    endpoints = (
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    edges = materialize(edges.filter("node <> other").select(*endpoints).distinct())
    if edges.count() <= max_final_edges:
        register_pickle_by_value()
        return edges.repartition(1).mapInArrow(
            _union_find, edges.toDF("node", "component").schema
        )

    def hash_rank(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("name")
        )

    leader_candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.least(hash_rank("node"), hash_rank("other")).alias("offer"),
    )
    leaders = materialize(
        leader_candidates.groupBy("node").agg(F.min("offer")["name"].alias("leader"))
    )
    half_contracted = materialize(
        skew_aware_join(edges, leaders, ["node"]).selectExpr(
            "other AS node", "leader AS other"
        )
    )
    contracted = skew_aware_join(half_contracted, leaders, ["node"]).selectExpr(
        "leader AS node", "other"
    )
    labels = connected_components(
        contracted, max_final_edges, seed + 1
    ).withColumnRenamed("node", "leader")
    labelled = skew_aware_join(leaders, labels, ["leader"])
    return labelled.selectExpr("node", "coalesce(component, leader) AS component")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[str | int, str | int] = {}

    def find_root(node: str | int) -> str | int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": [find_root(node) for node in parents]}
        )
