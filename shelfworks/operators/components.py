"""Connected components by iterative graph contraction.

Each iteration assigns pseudo-random priorities and merges every node into the lowest-priority node
among itself and its neighbours. This shrinks any graph, including long chains, by a constant factor
on average, giving O(log n) iterations over progressively fewer edges. See Łącki, Mirrokni and
Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.sources.scratch import materialize


def build_star_edges(
    memberships: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Return edges ``(a, b)`` connecting each group's nodes: one per node, not one per pair."""
    groups_df = aggregate_by(
        memberships, group_cols, b=F.min(node_col), _last=F.max(node_col)
    )
    hubs_df = groups_df.filter("b < _last").drop("_last")
    edges = lookup(
        memberships.select(*group_cols, node_col),
        hubs_df,
        spread_by=node_col,
        how="inner",
    )
    return edges.select(F.col(node_col).alias("a"), "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by the component's smallest node.

    Only nodes that share an edge ``(a, b)`` with a different node are included.
    """
    edges = _deduplicate_edges(edges)
    merge_history = []
    while not merge_history or not edges.isEmpty():
        merge_history.append(_choose_merge_targets(edges, seed=len(merge_history)))
        edges = _deduplicate_edges(_contract_edges(edges, merge_history[-1]))

    labels = merge_history.pop()
    while merge_history:
        labels = materialize(_compose_labels(merge_history.pop(), labels))
    components_df = aggregate_by(labels, ["label"], component=F.min("node"))
    return lookup(labels, components_df, spread_by="node").select("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_df.distinct())


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` and the ``label`` that it merges into."""
    priority_template = f"struct(xxhash64({seed}, {{0}}) AS priority, {{0}} AS label)"
    min_priority_expr = f"least({priority_template.format('a')}, {priority_template.format('b')}) AS winner"
    candidates_df = edges.selectExpr("explode(array(a, b)) AS node", min_priority_expr)
    return materialize(
        aggregate_by(candidates_df, ["node"], label=F.min("winner")["label"])
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    endpoint_labels = labels.toDF("a", "label_a"), labels.toDF("b", "label_b")
    labelled_df = lookup(edges, *endpoint_labels, spread_by=F.struct("a", "b"))
    return labelled_df.selectExpr("label_a AS a", "label_b AS b")


def _compose_labels(labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Remap one iteration's labels to their merge targets from later iterations."""
    joined_df = lookup(labels, later_labels.toDF("label", "later"), spread_by="node")
    return joined_df.selectExpr("node", "coalesce(later, label) AS label")
