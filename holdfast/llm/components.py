"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from holdfast.llm.scratch import Store


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Redirect each edge to its parent's minimum neighbour."""
    grandparents = store(_min_parents(edges)).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min_parent = edges.join(store(_min_parents(edges)), "node")
    return with_min_parent.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    return (
        roles.groupBy("id")
        .agg(expr("max(is_child) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to ``parent``, the minimum node ID in its component. Root nodes have no row of their own.

    ``pairs`` has two columns of node IDs. Adjacency lists are never collected: each step is a partial aggregation and
    a join of two materialized tables, so Spark can split a skewed node that has a large share of the edges.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    ).filter("node != parent")
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges, store)), store))
    return edges
