"""Cluster duplicate rows that match on any of several alternate keys, directly or transitively.

Each shared value is represented by its *anchor*, the minimum ID of the rows containing it. A row
with several shared values adds edges between their anchors. Most rows have at most one, so the
graph is far smaller than the table and avoids an edge for every pair of matching rows.

Clusters are the connected components of this graph, found by alternating the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). These
steps never increase the edge count, and the number of iterations is logarithmic in path length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tablevet.functions.fields import resolve_fields, resolve_field
from tablevet.functions.sql import array, to_aliased_columns, over, named_struct
from tablevet.operators.lookup import join_lookup
from tablevet.sources.workspace import materialise_parquet


def duplicate_clusters(
    df: DataFrame, id_column: str, link_columns: Sequence[str], hub_degree: int = 10_000
) -> DataFrame:
    """Return ``row_id``, ``cluster_id`` and ``cluster_size`` for each row linked to another.

    Two rows are linked if they have the same non-empty value in any of ``link_columns``. The
    cluster ID is the minimum row ID in the cluster.

    Args:
        id_column: a unique, non-null column.
        hub_degree: the maximum number of edges of one node to process in a single task.
    """
    members_df = materialise_parquet(_find_linked_rows(df, id_column, link_columns))
    edges_df = members_df.selectExpr("explode(anchors) AS high", "anchor AS low").where(
        "high != low"
    )
    roots_df = _connected_components(edges_df, hub_degree).toDF("anchor", "root")

    anchor_counts_df = members_df.groupBy("anchor").agg(
        *to_aliased_columns(followers="count(1)")
    )
    member_roots_df = join_lookup(
        members_df,
        anchor_counts_df.join(roots_df, "anchor"),
        ["anchor"],
        "followers",
        "left",
    )
    labelled_df = member_roots_df.selectExpr(
        "row_id", "coalesce(root, anchor) AS cluster_id"
    )
    cluster_sizes_df = labelled_df.groupBy("cluster_id").agg(
        *to_aliased_columns(cluster_size="count(1)")
    )
    return join_lookup(labelled_df, cluster_sizes_df, ["cluster_id"], "cluster_size")


def _find_linked_rows(
    df: DataFrame, id_column: str, link_columns: Sequence[str]
) -> DataFrame:
    """Return linked rows with their ``anchors`` (at most one per column) and minimum ``anchor``."""
    values_expr = array(field.as_text for field in resolve_fields(df, link_columns))
    row_values_df = df.selectExpr(
        f"{resolve_field(df, id_column).sql} AS row_id",
        f"posexplode({values_expr}) AS (column_no, value)",
    ).where("value != ''")
    shared_values_df = (
        row_values_df.groupBy("column_no", "value")
        .agg(*to_aliased_columns(smallest="min(row_id)", holders="count(1)"))
        .where("holders > 1")
    )
    return (
        join_lookup(row_values_df, shared_values_df, ["column_no", "value"], "holders")
        .groupBy("row_id")
        .agg(
            *to_aliased_columns(anchors="collect_set(smallest)", anchor="min(smallest)")
        )
    )


def _connected_components(edges_df: DataFrame, hub_degree: int) -> DataFrame:
    """Rewire ``high``-to-``low`` edges until each points to the minimum node of its component."""
    while (stats := _get_convergence_stats(edges_df)).unsettled_nodes:
        edges_df = _large_star(
            edges_df, hub_degree if stats.most_neighbours > hub_degree else None
        )
        edges_df = _small_star(
            edges_df, hub_degree if stats.most_smaller > hub_degree else None
        )
        edges_df = materialise_parquet(edges_df)
    return edges_df


def _get_convergence_stats(edges_df: DataFrame) -> Row:
    """Return the number of unconverged nodes and the maximum neighbour counts.

    A node has converged if it is the centre of a star or a leaf with a single edge.
    """
    edges_by_node = _symmetrise_edges(edges_df).groupBy("node")
    degrees_df = edges_by_node.agg(
        *to_aliased_columns(neighbours="count(1)", smaller="count_if(neighbour < node)")
    )
    return degrees_df.selectExpr(
        "count_if(smaller > 0 AND neighbours > 1) AS unsettled_nodes",
        "max(neighbours) AS most_neighbours",
        "max(smaller) AS most_smaller",
    ).first()


def _large_star(edges_df: DataFrame, hub_degree: int | None) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    pairs_df = _with_min_neighbour(_symmetrise_edges(edges_df), hub_degree).where(
        "neighbour > node"
    )
    return pairs_df.selectExpr("neighbour AS high", "least(node, smallest) AS low")


def _small_star(edges_df: DataFrame, hub_degree: int | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    pairs_df = _with_min_neighbour(edges_df.toDF("node", "neighbour"), hub_degree)
    source_node_expr = "IF(neighbour = smallest, node, neighbour)"
    return pairs_df.selectExpr(
        f"{source_node_expr} AS high", "smallest AS low"
    ).distinct()


def _with_min_neighbour(pairs_df: DataFrame, hub_degree: int | None) -> DataFrame:
    """Add each node's minimum neighbour as ``smallest``. ``hub_degree`` is None if no hubs exist.

    A window partitioned by node would send all pairs of a hub (a high-degree node) to one task.
    To avoid this skew, hubs get their minimum from a lookup join, and each of their pairs is
    placed in its own window partition.
    """
    if hub_degree is None:
        return pairs_df.selectExpr("*", f"min(neighbour) {over(['node'])} AS smallest")
    node_stats_df = pairs_df.groupBy("node").agg(
        *to_aliased_columns(of_hub="min(neighbour)", degree="count(1)")
    )
    return (
        join_lookup(
            pairs_df,
            node_stats_df.where(f"degree > {hub_degree}"),
            ["node"],
            "degree",
            "left",
        )
        .selectExpr("*", "IF(of_hub IS NULL, NULL, neighbour) AS apart")
        .selectExpr(
            "*",
            f"coalesce(of_hub, min(neighbour) {over(['node', 'apart'])}) AS smallest",
        )
    )


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    pairs_expr = array(
        [
            named_struct(node="high", neighbour="low"),
            named_struct(node="low", neighbour="high"),
        ]
    )
    return edges_df.selectExpr(f"inline({pairs_expr})")
