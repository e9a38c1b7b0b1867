"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic rather than linear in the length of the longest path.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.session import new_scratch_path


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node of an undirected edge list (columns ``node`` and ``parent``) to its component's minimum node.

    Returns ``node`` and ``parent`` for every connected node except those minimum nodes. Neighbours are reduced by
    partial aggregation and never collected, so nodes of any degree are supported.
    """
    spark = edges_df.sparkSession
    scratch_dir = new_scratch_path(spark, "components")
    edges_df = edges_df.filter(col("node") != col("parent")).select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    for iteration in count():
        # Write to Parquet instead of checkpointing so that each iteration is planned with accurate size statistics.
        edges_df.distinct().write.parquet(f"{scratch_dir}/{iteration}")
        edges_df = spark.read.schema(edges_df.schema).parquet(
            f"{scratch_dir}/{iteration}"
        )
        if _is_star_forest(edges_df):
            break
        edges_df = _small_star(_large_star(edges_df))
    return edges_df


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _min_parents(edges_df), {"parent": "node"})
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _min_parents(edges_df), ["node"])
    child_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    return joined_df.select(child_node.alias("node"), col("least").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = union_all(
        [
            edges_df.select("node", lit(True).alias("has_parent")),
            edges_df.select(
                col("parent").alias("node"), lit(False).alias("has_parent")
            ),
        ]
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (bool_or("has_parent") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
