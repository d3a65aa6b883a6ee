"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014).

Each step is a per-node min aggregation and a lookup join, so adjacency lists are never collected. The number
of rounds grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, greatest, least, posexplode

from tillmark.operators.joins import join_lookup
from tillmark.runtime import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("child").agg(F.min("parent").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    nodes = edges.select(posexplode(array("parent", "child")).alias("is_child", "node"))
    return (
        nodes.groupBy("node")
        .agg(expr("max(is_child) = 1 AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in the integer ``pairs`` with the minimum ID of its ``component``. Roots are omitted."""
    directed = pairs.select(
        greatest(*pairs.columns).alias("child"), least(*pairs.columns).alias("parent")
    )
    edges = materialize(directed.filter("child > parent").distinct())
    while not _is_star_forest(edges):
        grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
        large_star_edges = join_lookup(
            edges, grandparents, "parent", "child", how="left"
        ).select("child", coalesce("lowest", "parent").alias("parent"))
        joined = join_lookup(
            large_star_edges, _get_min_parents(large_star_edges), "child", "parent"
        )
        small_star_edges = joined.selectExpr(
            "if(parent = lowest, child, parent) AS child", "lowest AS parent"
        )
        edges = materialize(small_star_edges.distinct())
    return edges.toDF("node", "component")
