"""Exact co-occurrence counts for items in baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint

_MARK_BITS = 63


def frequent_pairs(
    items_df: DataFrame, min_support: int, tile_size: int = 256
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` baskets, given one row per ``basket`` and ``item``.

    Returns ``item_a`` (the smaller item), ``item_b``, ``baskets_a``, ``baskets_b`` and ``shared``. Three optimisations
    limit the cost of pair generation without changing the result:

    * Items below the minimum support are pruned, as they cannot be part of a frequent pair.
    * The ``min_support - 1`` largest baskets are skipped, since a frequent pair must also occur elsewhere. A bitmask
      per item records its membership in those baskets, and the bits two items share are added to their pair's count.
    * Other large baskets are split into tiles of about ``tile_size`` squared pairs, distributed across the cluster.
    """
    sizes_df = checkpoint(items_df.groupBy("basket").agg(count("*").alias("size")))
    largest_baskets = sizes_df.orderBy(desc("size"), "basket").take(
        min(min_support - 1, _MARK_BITS)
    )
    basket_masks = [
        when(col("basket") == row["basket"], 1 << bit)
        for bit, row in enumerate(largest_baskets)
    ]
    flagged_df = items_df.withColumn("mark", coalesce(*basket_masks, lit(0)))

    # Pairs far outnumber items, so count them by compact surrogate IDs. The checkpoint keeps those IDs stable.
    item_stats_df = flagged_df.groupBy("item").agg(
        count("*").alias("baskets"), bit_or("mark").alias("marks")
    )
    frequent_df = item_stats_df.filter(col("baskets") >= min_support)
    frequent_df = checkpoint(
        frequent_df.withColumn("id", monotonically_increasing_id())
    )
    basket_items_df = lookup_join(
        flagged_df.filter("mark = 0"), frequent_df, ["item"], "inner"
    )
    pairs_df = (
        _pairs_within_baskets(basket_items_df, sizes_df, tile_size)
        .groupBy("id_a", "id_b")
        .agg(expr("count(*) + bit_count(first(marks_a & marks_b))").alias("shared"))
        .filter(col("shared") >= min_support)
    )
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df,
            frequent_df.select("id", struct("item", "baskets").alias(side)),
            {f"id_{side}": "id"},
        )
    return pairs_df.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "shared"
    ).selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        "shared",
    )


def _pairs_within_baskets(
    basket_items_df: DataFrame, sizes_df: DataFrame, tile_size: int
) -> DataFrame:
    """Generate each item pair once per basket. Large baskets are hashed into buckets, with one tile per bucket pair."""
    num_buckets = ceil(col("size") / tile_size).cast("int").alias("strips")
    large_baskets_df = sizes_df.filter(col("size") > tile_size).select(
        "basket", num_buckets
    )
    joined_df = lookup_join(basket_items_df, large_baskets_df, ["basket"]).fillna(
        {"strips": 1}
    )
    item_bucket = pmod(F.hash("id"), col("strips"))
    all_buckets = explode(sequence(lit(0), col("strips") - 1))

    def assign_tiles(side: str, tile_row: Column, tile_column: Column) -> DataFrame:
        tiles_df = joined_df.select("basket", tile_row, tile_column, "id", "marks")
        return tiles_df.toDF(
            "basket", "tile_row", "tile_column", f"id_{side}", f"marks_{side}"
        )

    # Force a sort-merge join: a broadcast join would leave all tiles of a basket in the task that holds it.
    a_df = assign_tiles("a", item_bucket, all_buckets)
    b_df = assign_tiles("b", all_buckets, item_bucket).hint("merge")
    return a_df.join(b_df, ["basket", "tile_row", "tile_column"]).filter("id_a < id_b")
