"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Neither step adds
edges, each is an aggregation and a join, and long chains shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tallyweek.operators.frames import look_up
from tallyweek.workspace import checkpoint_to_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` to ``root``, the minimum node of its component. Root nodes have no row of their own.

    ``edges`` has the same two columns, with ``node`` greater than ``root`` in every row.
    """
    edges = checkpoint_to_table(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_to_table(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    parents = edges.groupBy(col("node").alias("via")).agg(F.min("root").alias("parent"))
    with_parent = look_up(edges.withColumnRenamed("root", "via"), parents, ["via"])
    return with_parent.select("node", coalesce("parent", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    child = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
    return (
        look_up(edges, parents, ["node"])
        .select(child.alias("node"), col("parent").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_child", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()
