"""Graph algorithms over a DataFrame of distinct ``src``, ``dst`` edges without self-loops.

Each iteration consists of joins and aggregations. Intermediate results are checkpointed to the shared folder, which
keeps query plans short and executor loss cheap to recover from. A node's neighbours are never collected into a list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from querytrail.operators.lookup import join_lookup
from querytrail.scratch import materialize, create_scratch_folder

_ITERATIONS_PER_CHECKPOINT = 4


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for every pair of distinct nodes with a path from ``src`` to ``dst``.

    Runs a breadth-first search from all nodes at once. Only the frontier is extended, one edge at a time, so the
    joins produce about one row per pair and outgoing edge, and no stored pair is rewritten.
    Previously visited pairs are filtered out every fourth hop. If the edges are small enough to broadcast,
    the iterations in between need no shuffle.
    """
    spark = edges.sparkSession
    folder = create_scratch_folder(spark, "paths")
    edges = materialize(edges.select("src", "dst"), folder)
    frontier = edges.withColumn("hops", lit(1))
    pending = [frontier]
    depth = 1
    visited = frontier.limit(0)
    while True:
        frontier = frontier.repartition("src")
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            frontier = _extend_paths(frontier, edges).distinct()
            pending.append(frontier)
        depth += _ITERATIONS_PER_CHECKPOINT
        shortest_paths = (
            reduce(DataFrame.union, pending)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        new_paths = materialize(
            shortest_paths.join(visited, ["src", "dst"], "left_anti"), folder / "known"
        )
        visited = spark.read.schema(new_paths.schema).parquet(
            (folder / "known").path, recursiveFileLookup=True
        )
        pending = []
        frontier = new_paths.filter(col("hops") == depth)
        if frontier.isEmpty():
            return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with the smallest node of its ``component``, ignoring edge direction.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). It takes a polylogarithmic number of iterations even on a long chain, and the number
    of edges never grows. Edges point from the ``larger`` to the ``smaller`` node until they form stars.
    """
    folder = create_scratch_folder(edges.sparkSession, "components")
    oriented_edges = edges.select(
        greatest("src", "dst").alias("larger"), least("src", "dst").alias("smaller")
    )
    current_edges = materialize(oriented_edges, folder)
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), folder)
    roots = current_edges.select(col("smaller").alias("larger"), "smaller").distinct()
    return current_edges.unionByName(roots).select(
        col("larger").alias("node"), col("smaller").alias("component")
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` in ``edges`` after ``iterations``, starting from uniform scores.

    In each iteration, the mass that does not follow an edge is teleported uniformly: the undamped fraction plus the
    scores of dangling nodes. A final score is therefore the sum over k of the teleport mass from k iterations before
    the end, times the node's ``reach`` via walks of length k. Reach needs no global sum between iterations and gets
    sparser as walks terminate. The teleport masses are then derived from one total per step, as scores always sum to 1.
    """
    folder = create_scratch_folder(edges.sparkSession, "ranks")
    edges = materialize(edges, folder)
    edge_weights = edges.groupBy("src").agg((damping / count("*")).alias("share"))
    weighted_edges = materialize(
        join_lookup(edges, edge_weights, ["src"], "inner").withColumnRenamed(
            "src", "node"
        ),
        folder,
    )
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()

    reach = nodes.withColumns({"reach": lit(1.0), "step": lit(0)})
    checkpoints, pending = [], [reach]
    for step in range(1, iterations + 1):
        contributions = join_lookup(weighted_edges, reach, ["node"], "inner").groupBy(
            col("dst").alias("node")
        )
        reach = contributions.agg(
            F.sum(col("reach") * col("share")).alias("reach"), lit(step).alias("step")
        )
        pending.append(reach)
        if step % _ITERATIONS_PER_CHECKPOINT == 0:
            checkpoints.append(materialize(reduce(DataFrame.union, pending), folder))
            reach = checkpoints[-1].filter(col("step") == step)
            pending = []
    reach_by_step = reduce(DataFrame.union, checkpoints + pending)

    step_totals = dict(reach_by_step.groupBy("step").sum("reach").collect())
    teleport_masses: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            mass * step_totals.get(hops, 0.0)
            for hops, mass in enumerate(teleport_masses, start=1)
        )
        teleport_masses.insert(0, (1 - propagated_mass) / step_totals.get(0, 1.0))
    return reach_by_step.groupBy("node").agg(
        F.sum(lit(teleport_masses)[col("step")] * col("reach")).alias("score")
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    joined = paths.withColumnRenamed("dst", "via").join(
        edges.withColumnRenamed("src", "via"), "via"
    )
    return joined.filter(col("src") != col("dst")).select(
        "src", "dst", (col("hops") + 1).alias("hops")
    )


def _min_neighbour(edges: DataFrame, node_as: str) -> DataFrame:
    return edges.groupBy(col("larger").alias(node_as)).agg(
        F.min("smaller").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _min_neighbour(edges, node_as="smaller"), ["smaller"])
    return joined.select("larger", coalesce("smallest", "smaller").alias("smaller"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("smaller") == col("smallest"), col("larger")).otherwise(
        col("smaller")
    )
    joined = join_lookup(
        edges, _min_neighbour(edges, node_as="larger"), ["larger"], "inner"
    )
    return joined.select(
        node.alias("larger"), col("smallest").alias("smaller")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("smaller", "larger")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("degree")
    )
    return degrees.filter((col("is_larger") == 1) & (col("degree") > 1)).isEmpty()
