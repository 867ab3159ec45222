"""Linked list traversal by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, least, lit

from querytrail.folders import Folder
from querytrail.functions.fields import all_not_null
from querytrail.operators.lookup import join_lookup
from querytrail.scratch import materialize, create_scratch_folder


def follow_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``successor`` from every ``node`` until it is null or has already been visited.

    Returns, for each node, the ``last`` node of its path, the path's ``length`` and total ``weight`` (counting each
    node once), and whether it reaches a cycle (``loops``). Each iteration doubles the distance covered with one join
    on the active paths, so long chains and many converging chains both stay cheap.
    """
    folder = create_scratch_folder(nodes.sparkSession, "chains")
    initial_paths = materialize(
        nodes.select(
            "node",
            "successor",
            col("node").alias("last"),
            col("node").alias("lowest"),
            "weight",
        ).withColumn("length", lit(1).cast("long")),
        folder,
    )
    paths, cyclic_count = _run_pointer_doubling(initial_paths, folder)
    completed = paths.filter(isnull("successor")).withColumn("loops", lit(False))
    if cyclic_count:
        cyclic_paths, _ = _run_pointer_doubling(
            materialize(
                _break_cycles(initial_paths, paths.filter(all_not_null("successor"))),
                folder,
            ),
            folder,
        )
        completed = completed.unionByName(cyclic_paths.withColumn("loops", lit(True)))
    return completed.select("node", "last", "length", "weight", "loops")


def _run_pointer_doubling(paths: DataFrame, folder: Folder) -> tuple[DataFrame, int]:
    """Extend paths until each has terminated or is provably cyclic. Return the paths and the number of cyclic ones.

    If no path terminates in an iteration, none ever will. Once the distance also reaches the number of active paths,
    each has entered its cycle, and any that started on a cycle has traversed all of it.
    """
    distance, previous_count = 1, None
    while True:
        active_paths = paths.filter(all_not_null("successor"))
        active_count = active_paths.count()
        if active_count == 0 or (
            active_count == previous_count and distance >= active_count
        ):
            return paths, active_count
        extended = (
            active_paths.alias("here")
            .join(paths.alias("there"), col("here.successor") == col("there.node"))
            .select(
                "here.node",
                "there.successor",
                "there.last",
                least("here.lowest", "there.lowest").alias("lowest"),
                (col("here.weight") + col("there.weight")).alias("weight"),
                (col("here.length") + col("there.length")).alias("length"),
            )
        )
        paths = materialize(
            paths.filter(isnull("successor")).unionByName(extended), folder
        )
        distance = distance * 2
        previous_count = active_count


def _break_cycles(initial_paths: DataFrame, cyclic_paths: DataFrame) -> DataFrame:
    """Reset cyclic paths to one step, making each cycle node terminal with its whole cycle's weight and length."""
    cycle_nodes = cyclic_paths.join(
        cyclic_paths.select(col("successor").alias("node")).distinct(),
        "node",
        "left_semi",
    )
    cycle_edges = initial_paths.drop("lowest").join(
        cycle_nodes.select("node", "lowest"), "node"
    )
    cycle_totals = cycle_edges.groupBy("lowest").agg(
        F.sum("weight").alias("weight"), count("*").alias("length")
    )
    terminal_nodes = join_lookup(
        cycle_edges.select(col("successor").alias("node"), "last", "lowest"),
        cycle_totals,
        ["lowest"],
        "inner",
    )
    upstream_nodes = initial_paths.join(cyclic_paths, "node", "left_semi").join(
        cycle_nodes, "node", "left_anti"
    )
    return upstream_nodes.unionByName(terminal_nodes, allowMissingColumns=True)
