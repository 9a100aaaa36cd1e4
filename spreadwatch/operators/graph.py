"""Path and cycle search over a graph of conversion rates.

An edge ``(source, target, label, rate)`` converts one ``source`` into ``rate`` units of ``target``.
The two directions of a conversion share a label, which may be of any orderable type.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    desc,
    expr,
    lit,
    size,
    struct,
)

from spreadwatch.operators.dedup import first_per_key, top_n_per_key
from spreadwatch.sources.scratch import materialize


def find_shortest_paths(edges: DataFrame, destination: str) -> DataFrame:
    """Find the shortest path to ``destination`` from each connected node by breadth-first search.

    Each ``node`` gets its ``hops``, first ``label`` and ``worth`` in units of the destination.
    Ties are broken by the lowest first label. Edges must exist in both directions, so that each
    iteration reads only the last two frontiers and writes only the next.
    """
    frontier = (
        edges.filter(col("source") == destination)
        .limit(1)
        .select(
            col("source").alias("node"),
            lit(0).alias("hops"),
            lit(None).cast(edges.schema["label"].dataType).alias("label"),
            lit(1.0).alias("worth"),
        )
    )
    frontiers = [frontier]
    while not frontier.isEmpty():
        targets = frontier.select(col("node").alias("target"), "worth")
        candidates = edges.join(targets, "target").select(
            col("source").alias("node"),
            lit(len(frontiers)).alias("hops"),
            "label",
            (col("rate") * col("worth")).alias("worth"),
        )
        visited = reduce(DataFrame.union, frontiers[-2:]).select("node")
        unvisited = first_per_key(candidates, ["node"], ["label"]).join(
            visited, "node", "left_anti"
        )
        frontiers.append(frontier := materialize(unvisited, "frontier"))
    return reduce(DataFrame.union, frontiers)


def find_profitable_cycles(edges: DataFrame, beam_width: int = 3) -> DataFrame:
    """Return the ``nodes``, ``labels`` and ``rate`` of simple cycles whose total rate exceeds 1.

    ``nodes`` starts and ends at the cycle's highest-degree node, and paths extend only through
    lower-ranked nodes. This finds each cycle once and avoids enumerating a hub's neighbour pairs.

    All cycles of two or three edges are returned. There can be exponentially many longer ones, so
    a path of two or more edges is extended only if it is among the ``beam_width`` best so far
    between its endpoints. Length is unbounded, and a profitable cycle is found if any exists.
    """
    degrees = edges.groupBy("source").agg(struct(F.count("*"), "source").alias("rank"))
    for endpoint in ("source", "target"):
        edges = edges.join(degrees.toDF(endpoint, f"{endpoint}_rank"), endpoint)
    edges = materialize(edges, "edges")
    paths = best_paths = edges.filter("target_rank < source_rank").select(
        col("source_rank").alias("start"),
        col("target").alias("end"),
        array("source", "target").alias("nodes"),
        array("label").alias("labels"),
        col("rate").alias("so_far"),
    )
    explored = [paths]
    order_by = [desc("so_far"), size("labels"), "labels"]
    for length in count(2):
        explored.append(materialize(_extend_paths(paths, edges), "paths"))
        if explored[-1].isEmpty():
            return _close_cycles(reduce(DataFrame.union, explored), edges)
        ranked = top_n_per_key(
            best_paths.union(explored[-1]),
            ["start", "end"],
            order_by,
            beam_width,
            "_place",
        )
        best_paths = materialize(ranked.drop("_place"), "best-paths")
        paths = best_paths.filter(size("labels") == length)


def _join_next_edge(paths: DataFrame, edges: DataFrame, condition: str) -> DataFrame:
    return paths.join(edges, expr(f"end = source AND {condition}")).select(
        "start",
        col("target").alias("end"),
        array_append("nodes", col("target")).alias("nodes"),
        array_append("labels", col("label")).alias("labels"),
        (col("so_far") * col("rate")).alias("so_far"),
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    return _join_next_edge(
        paths, edges, "target_rank < start AND NOT array_contains(nodes, target)"
    )


def _close_cycles(paths: DataFrame, edges: DataFrame) -> DataFrame:
    cycles = _join_next_edge(paths, edges, "target = nodes[0] AND label != labels[0]")
    return cycles.select("nodes", "labels", col("so_far").alias("rate")).filter(
        "rate > 1"
    )


def find_best_rates(edges: DataFrame, destination: str, max_hops: int) -> DataFrame:
    """Return each node's highest rate to ``destination``: one-hop (``direct``) and overall (``best``).

    A walk has at most ``max_hops`` edges and ends when it first reaches the destination. Only
    each node's best rate is propagated, so walks are never enumerated.
    """
    outgoing = edges.filter(col("source") != destination).withColumnRenamed(
        "source", "node"
    )
    direct_rates = outgoing.filter(col("target") == destination).select(
        "node", col("rate").alias("best"), col("rate").alias("direct")
    )

    def get_max_rates(rates: DataFrame) -> DataFrame:
        return rates.groupBy("node").agg(
            *(F.max(c).alias(c) for c in ("best", "direct"))
        )

    best_rates = get_max_rates(direct_rates)
    for _ in range(max_hops - 1):
        target_rates = best_rates.select(col("node").alias("target"), "best")
        indirect_rates = outgoing.join(target_rates, "target").select(
            "node", (col("rate") * col("best")).alias("best")
        )
        best_rates = get_max_rates(
            direct_rates.unionByName(indirect_rates, allowMissingColumns=True)
        )
    return best_rates
