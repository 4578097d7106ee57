"""Connected components for skewed graphs, where one component may hold a third of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from aqcast.llm.sharing import materialize_lookup_table, stored


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (id, component) for each non-root vertex, where component is the root (minimum) id.

    ``edges_df`` has two id columns. In each iteration, every vertex takes its smallest neighbour as
    its parent. Edges to a parent are redirected to the grandparent, and all other edges to the
    parents of their endpoints. The edge count never grows and path lengths halve, until each
    component is a star around its root. Neighbours are only aggregated and joined, so no task has
    to hold a vertex's full adjacency list.
    """
    src, dst = (col(name) for name in edges_df.columns)
    edges = edges_df.select(greatest(src, dst), least(src, dst)).toDF("high", "low")
    edges = edges.where(col("high") != col("low"))
    while True:
        parents = materialize_lookup_table(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        low_parent = coalesce("low_parent", "low")
        new_high = when(col("parent") == col("low"), col("high")).otherwise(
            col("parent")
        )
        has_changed = (new_high != col("high")) | (low_parent != col("low"))
        edges = stored(
            edges.join(parents, "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .where(new_high != low_parent)
            .select(
                greatest(new_high, low_parent), least(new_high, low_parent), has_changed
            )
            .toDF("high", "low", "moved")
        )
        if edges.where("moved").isEmpty():
            return edges.select("high", "low").distinct().toDF("id", "component")
