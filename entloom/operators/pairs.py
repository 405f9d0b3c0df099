"""Exact item co-occurrence counts over baskets, without enumerating every pair in every basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from entloom.frames import skew_aware_join
from entloom.operators.ordering import top_k_per_group
from entloom.runtime import materialize

BLOCK_SIZE = 256


def with_basket_sizes(memberships_df: DataFrame) -> DataFrame:
    """Materialize distinct, non-null (basket, item) input rows as ``basket``, ``item`` and the basket's ``size``."""
    df = memberships_df.toDF("basket", "item")
    return materialize(
        skew_aware_join(
            df, df.groupBy("basket").agg(count("*").alias("size")), ["basket"]
        )
    )


def join_in_blocks(
    left_df: DataFrame, right_df: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Join two subsets of :func:`with_basket_sizes` output on ``basket``, adding the right item as ``partner``.

    This is a salted join: a large basket's right rows are hashed into blocks, each with its own join key,
    so that the basket's work is spread across many tasks.
    """
    num_blocks = ceil(col("size") / block_size)
    replicated_df = left_df.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    salted_df = right_df.select(
        "basket",
        pmod(xxhash64("item"), num_blocks).alias("block"),
        col("item").alias("partner"),
    )
    return replicated_df.join(salted_df, ["basket", "block"]).drop("block")


def find_frequent_pairs(
    memberships_df: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    ``memberships_df`` has the schema returned by :func:`with_basket_sizes`. ``together`` counts the shared
    baskets; ``support_a`` and ``support_b`` count each item's own baskets.

    This is a prefix-filtered overlap join (Chaudhuri et al., 2006). Each item's ``min_support - 1`` largest
    baskets form its suffix and the rest form its prefix; a frequent pair must share a prefix basket. Rare
    items are therefore never paired, and the largest baskets generate no candidates. Suffix baskets are
    then checked for the candidate pairs only, which makes the counts exact.
    """
    sort_key = struct("size", "basket")
    largest_baskets_df = top_k_per_group(
        memberships_df, ["item"], [sort_key.desc()], min_support
    )
    # ``edge`` is an item's prefix boundary: the largest basket it uses to generate candidates.
    is_boundary = col("position") == min_support
    boundary = F.max(when(is_boundary, sort_key))
    suffix = collect_list(when(~is_boundary, col("basket")))
    items_df = materialize(
        largest_baskets_df.groupBy("item")
        .agg(boundary.alias("edge"), suffix.alias("aside"))
        .dropna(subset="edge")
        .join(memberships_df.groupBy("item").agg(count("*").alias("support")), "item")
    )

    prefix_df = (
        memberships_df.where(col("size") > 1)
        .join(items_df.select("item", "edge"), "item")
        .where(sort_key <= col("edge"))
    )
    prefix_pairs_df = join_in_blocks(prefix_df, prefix_df, block_size).where(
        col("item") < col("partner")
    )
    candidates_df = (
        prefix_pairs_df.groupBy(
            col("item").alias("item_a"), col("partner").alias("item_b")
        )
        .agg(count("*").alias("met"))
        .join(items_df.toDF("item_a", "edge_a", "aside_a", "support_a"), "item_a")
        .join(items_df.toDF("item_b", "edge_b", "aside_b", "support_b"), "item_b")
    )

    # Any shared baskets not yet counted are in the suffix of the item with the lower prefix boundary.
    a_has_lower_boundary = col("edge_a") <= col("edge_b")
    pair_cols = ["item_a", "item_b", "support_a", "support_b"]
    probes_df = candidates_df.select(
        *pair_cols,
        "met",
        when(a_has_lower_boundary, col("item_b"))
        .otherwise(col("item_a"))
        .alias("item"),
        explode_outer(
            when(a_has_lower_boundary, col("aside_a")).otherwise(col("aside_b"))
        ).alias("basket"),
    )
    pair_groups = probes_df.join(memberships_df, ["basket", "item"], "left").groupBy(
        *pair_cols
    )
    return pair_groups.agg((F.max("met") + count("size")).alias("together")).where(
        col("together") >= min_support
    )


def count_cooccurring_items(
    memberships_df: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """For each ``item`` in :func:`with_basket_sizes` output, count the other items that share a basket with it.

    An item's largest basket is counted from its size alone. Only the items in its other baskets are
    enumerated, and they are counted if they are not also in the largest one.
    """
    largest_df = memberships_df.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("home")
    )
    multi_item_df = memberships_df.where(col("size") > 1)
    other_baskets_df = skew_aware_join(
        multi_item_df, largest_df, ["item"], "inner"
    ).where(col("basket") != col("home.basket"))
    other_pairs_df = (
        join_in_blocks(other_baskets_df, multi_item_df, block_size)
        .select("item", "partner", "home.basket")
        .distinct()
    )
    extra_pairs_df = other_pairs_df.join(
        multi_item_df.withColumnRenamed("item", "partner"),
        ["basket", "partner"],
        "left_anti",
    )
    counts_df = largest_df.join(extra_pairs_df.groupBy("item").count(), "item", "left")
    return counts_df.select(
        "item", (col("home.size") - 1 + coalesce("count", lit(0))).alias("partners")
    )
