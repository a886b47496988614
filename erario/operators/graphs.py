"""Graph algorithms built from joins and aggregations. Each needs only a logarithmic number of passes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.execution import (
    broadcast_if_small,
    materialize,
    materialize_and_measure,
    store,
)
from erario.operators.ordering import aggregate_preceding, running_max


def connected_components(nodes: DataFrame, undirected_edges: DataFrame) -> DataFrame:
    """Add ``component``, the minimum id reachable from each ``node`` via undirected edges between ``a`` and ``b``.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star around its
    minimum node. Each step is a min aggregation and a join, so no task collects a high-degree node's neighbours.
    """
    edges = undirected_edges.select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    while True:
        edges = store(
            edges.filter(F.col("child") != F.col("parent")).distinct(), "links"
        )
        endpoints = edges.select(
            F.explode(F.array("child", "parent")).alias("node"), "parent"
        )
        node_stats, metrics = materialize_and_measure(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("least"), F.count("*").alias("degree")
            ),
            inner_nodes=F.count_if(
                (F.col("least") < F.col("node")) & (F.col("degree") > 1)
            ),
        )
        if not metrics["inner_nodes"]:
            labelled = nodes.join(
                node_stats.select("node", F.col("least").alias("component")),
                "node",
                "left",
            )
            return labelled.withColumn("component", F.coalesce("component", "node"))
        large_star = edges.join(
            node_stats.withColumnRenamed("node", "parent"), "parent"
        )
        edges = _small_star(large_star.select("child", F.col("least").alias("parent")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and all of its parents to its minimum parent."""
    joined = edges.join(
        materialize(edges.groupBy("child").agg(F.min("parent").alias("least"))), "child"
    )
    return joined.select(
        F.explode(F.array("child", "parent")).alias("child"),
        F.col("least").alias("parent"),
    )


def roll_up(
    values: DataFrame, parents: DataFrame, group_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` over each ``node`` and all of its descendants, grouped by ``group_col``.

    ``parents`` maps each ``node`` to at most one ``parent`` and may contain cycles; every node is counted
    once. ``depth`` is the maximum number of hops from a contributing node. Subtotals propagate by pointer
    jumping (1, 2, 4, ... hops), so the transitive closure is never built and long chains stay cheap.
    ``values`` is read twice, so materialize it first if it is expensive to compute.
    """
    jump_tables, cycle_nodes = _build_jump_tables(
        parents.filter(F.col("node") != F.col("parent"))
    )

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node", group_col).agg(
            *_sums(sum_cols), F.max("depth").alias("depth")
        )

    totals = base_values = values.select(
        "node", group_col, *sum_cols, F.lit(0).alias("depth")
    )
    for power, jump in enumerate(jump_tables):
        ancestor = F.struct(
            F.col("target").alias("node"), (F.col("depth") + 2**power).alias("depth")
        )
        destinations = F.inline(F.array(F.struct("node", "depth"), ancestor))
        totals = aggregate_by_node(
            totals.join(jump, "node", "left")
            .select(group_col, *sum_cols, destinations)
            .dropna(subset="node")
        )
    if cycle_nodes is None:
        return totals

    # Jumps wrap around cycles and double-count, so recompute cycle nodes from their own values and attached subtrees.
    tree_totals = materialize(totals.join(cycle_nodes, "node", "left_anti"))
    child_totals = tree_totals.join(jump_tables[0], "node").select(
        F.col("target").alias("node"),
        group_col,
        *sum_cols,
        (F.col("depth") + 1).alias("depth")
    )
    subtotals = aggregate_by_node(
        base_values.unionByName(child_totals).join(cycle_nodes, "node", "left_semi")
    )
    return tree_totals.unionByName(
        _roll_up_cycles(
            materialize(subtotals.join(cycle_nodes, "node")),
            cycle_nodes,
            group_col,
            sum_cols,
        )
    )


def _build_jump_tables(parents: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Return tables of the ``target`` 1, 2, 4, ... hops above each node, and the cycle nodes (``None`` if acyclic).

    Each jump also tracks the minimum node on its path (``leader``) and the ``steps`` to it. The set of
    targets shrinks until only cycle nodes remain, by which point all nodes in a cycle have the same leader.
    """
    initial_state = {"leader": F.col("node"), "steps": F.lit(0), "changed": F.lit(True)}
    jump = materialize(
        parents.withColumnRenamed("parent", "target").withColumns(initial_state)
    )
    jump_tables, prev_num_targets = [], None
    while True:
        num_targets, leader_changed = jump.agg(
            F.count_distinct("target"), F.bool_or("changed")
        ).first()
        if not num_targets:
            return jump_tables, None
        if num_targets == prev_num_targets and not leader_changed:
            cycle_nodes = jump.join(
                jump.select(F.col("target").alias("node")).distinct(),
                "node",
                "left_semi",
            )
            # The last jump table also targets only cycle nodes, so it is not needed for tree nodes.
            return jump_tables[:-1] or jump_tables, materialize(
                cycle_nodes.select("node", "leader", "steps")
            )
        next_jump = jump.select(
            F.col("node").alias("target"),
            F.struct("target", "leader", "steps").alias("onward"),
        )
        has_smaller_leader = F.col("onward.leader") < F.col("leader")
        doubled = jump.join(next_jump, "target").select(
            "node",
            F.col("onward.target").alias("target"),
            F.least("leader", "onward.leader").alias("leader"),
            F.when(has_smaller_leader, F.col("onward.steps") + 2 ** len(jump_tables))
            .otherwise(F.col("steps"))
            .alias("steps"),
            has_smaller_leader.alias("changed"),
        )
        jump_tables.append(jump.select("node", "target"))
        jump = materialize(doubled)
        prev_num_targets = num_targets


def _roll_up_cycles(
    subtotals: DataFrame,
    cycle_nodes: DataFrame,
    group_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Assign each cycle node the total for its whole cycle, and compute its ``depth``.

    Values entering upstream of a node reach it on the path to the leader; the rest must wrap around the cycle.
    """
    group_key = ["leader", group_col]
    subtotals = subtotals.withColumn("to_leader", F.col("depth") + F.col("steps"))
    cycle_lengths = cycle_nodes.groupBy("leader").agg(F.count("*").alias("length"))
    totals = (
        subtotals.groupBy(*group_key)
        .agg(*_sums(sum_cols), F.max("to_leader").alias("farthest"))
        .join(cycle_lengths, "leader")
    )
    node_totals = (
        cycle_nodes.join(broadcast_if_small(totals), "leader")
        .join(
            subtotals.select("node", group_col, "to_leader"),
            ["node", group_col],
            "left",
        )
        .transform(
            aggregate_preceding,
            group_key,
            ["steps"],
            downstream=running_max(F.col("to_leader")),
        )
    )
    depth = F.greatest("farthest", F.col("downstream") + F.col("length")) - F.col(
        "steps"
    )
    return node_totals.select(
        "node", group_col, *sum_cols, depth.cast("int").alias("depth")
    )


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
