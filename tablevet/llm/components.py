"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). An edge always points
from a ``node`` to a smaller ``parent``. Both steps preserve connectivity and never increase the
edge count, and together they turn each component into a star around its smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablevet.llm.groups import with_group_aggregates
from tablevet.sources.workspace import materialise_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node except the smallest in each component.

    ``input_edges`` has two integer columns and is treated as undirected. ``component`` is the
    smallest node in the component. Self-loops and edges with a null endpoint are ignored. Every
    step is materialized to the shared directory.
    """
    valid_edges = input_edges.toDF("one", "other").where("one <> other")
    edges = materialise_parquet(
        valid_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
    while True:
        edge_count, converged = _check_convergence(edges)
        if converged:
            return edges.withColumnRenamed("parent", "component")
        edges = materialise_parquet(
            _small_star(materialise_parquet(_large_star(edges, edge_count)), edge_count)
        )


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Link the larger neighbours of each node to the minimum of that node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    edges_with_min = with_group_aggregates(
        symmetric_edges, 2 * edge_count, "centre", "neighbour", least=F.min("neighbour")
    )
    larger_neighbours = edges_with_min.where("neighbour > centre")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(centre, least) AS parent"
    ).distinct()


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, edge_count, "node", "parent", least=F.min("parent")
    )
    relinked_edges = edges_with_min.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )
    return relinked_edges.distinct()


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("centre")
    node_stats = edges_by_node.agg(
        count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return node_stats.selectExpr(
        "sum(degree) div 2", "count_if(least < centre AND degree > 1) = 0"
    ).first()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )
