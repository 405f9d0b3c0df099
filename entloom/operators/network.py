"""Co-mention graph analytics for the people and organisations named in payment messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    monotonically_increasing_id,
)

from entloom.frames import skew_aware_join, with_column_evaluated_once
from entloom.functions import spans
from entloom.functions.arrays import sorted_set
from entloom.operators.entities import PARTY_LABELS
from entloom.operators.graphs import connected_components
from entloom.operators.pairs import find_frequent_pairs, count_cooccurring_items
from entloom.runtime import materialize, materialize_with_metrics

MAX_BROADCAST_NODES = 2_000_000
_ITERATIONS_PER_PASS = 5


def _with_entities(records_df: DataFrame, *labels: str) -> DataFrame:
    """Add ``entities``, the sorted, deduplicated entities of each record that have one of ``labels``."""
    matching_spans = F.filter("output", lambda span: span["label"].isin(*labels))
    return with_column_evaluated_once(
        records_df,
        "entities",
        sorted_set(spans.select_span_fields(matching_spans, "label", "text")),
    )


def _party_mentions(records_df: DataFrame) -> DataFrame:
    """Return (``basket``, ``item``, ``size``) rows, with records as baskets and the parties they mention as items."""
    baskets_df = _with_entities(records_df, *PARTY_LABELS).select(
        "prediction_id", "entities", array_size("entities").alias("size")
    )
    return materialize(
        baskets_df.select("prediction_id", explode("entities"), "size").toDF(
            "basket", "item", "size"
        )
    )


def count_comentions(records_df: DataFrame, min_records: int = 2) -> DataFrame:
    """Return the pairs of parties co-mentioned in at least ``min_records`` records, with their Jaccard index."""
    pair_count = col("together")
    return find_frequent_pairs(_party_mentions(records_df), min_records).select(
        *[
            col(f"item_{side}.{field}").alias(f"{field}_{side}")
            for side in "ab"
            for field in ("label", "text")
        ],
        pair_count.alias("records"),
        (pair_count / (col("support_a") + col("support_b") - pair_count)).alias(
            "jaccard"
        ),
    )


def find_person_components(records_df: DataFrame) -> DataFrame:
    """Assign each person to a connected component of the co-mention graph, named after its smallest member.

    Linking each person in a record to the record's first person yields the same components as linking all pairs.
    """
    people = col("entities.text")
    edges_df = _with_entities(records_df, "PERSON").select(
        get(people, 0).alias("first"), explode(people).alias("person")
    )
    components_df = connected_components(edges_df).toDF("person", "group_name")
    sizes_df = components_df.groupBy("group_name").agg(count("*").alias("group_size"))
    return skew_aware_join(components_df, sizes_df, ["group_name"]).select(
        "person", "group_name", "group_size"
    )


def compute_party_pagerank(
    records_df: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Compute each party's neighbour count and PageRank, weighting edges by the number of shared records.

    Scores propagate through records rather than pairwise edges. A party contributes the same amount to every
    co-mentioned party, so from each record it receives the sum of all contributions minus its own. Each
    iteration is therefore linear in the number of mentions.
    """
    memberships_df = _party_mentions(records_df)
    weights_df = memberships_df.groupBy("item").agg(
        F.sum(col("size") - 1).alias("weight")
    )
    indexed_df = weights_df.withColumn("node", monotonically_increasing_id())
    nodes_df, node_count, isolated_count = materialize_with_metrics(
        indexed_df, count("*"), count_if(col("weight") == 0)
    )
    mentions_df = materialize(
        memberships_df.where(col("size") > 1)
        .join(nodes_df, "item")
        .select("basket", "node", "weight")
    )
    use_broadcast = node_count - isolated_count <= max_broadcast_nodes

    # Isolated nodes all have the same score, so it is tracked as a scalar on the driver.
    isolated_score = uniform_score = 1 / max(node_count, 1)
    scores_df = nodes_df.where(col("weight") > 0).select(
        "node", lit(uniform_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        isolated_score = (
            1 - damping + damping * isolated_count * isolated_score
        ) * uniform_score
        contributions_df = _propagate_scores(mentions_df, scores_df, use_broadcast)
        scores_df = contributions_df.select(
            "node", (isolated_score + damping * col("received")).alias("score")
        )
        if iteration % _ITERATIONS_PER_PASS == 0:
            scores_df = materialize(scores_df)

    ranked_df = nodes_df.join(scores_df, "node", "left").join(
        count_cooccurring_items(memberships_df), "item"
    )
    score = coalesce("score", lit(isolated_score))
    return ranked_df.select(
        "item.*", col("partners").alias("neighbours"), score.alias("score")
    )


def _propagate_scores(
    mentions_df: DataFrame, scores_df: DataFrame, use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        # All iterations between two materializations reuse this shuffle, so the mentions are not reshuffled.
        scored_df = mentions_df.repartition("basket").join(broadcast(scores_df), "node")
    else:
        scored_df = skew_aware_join(mentions_df, scores_df, ["node"], "inner")
    contribution = col("score") / col("weight")
    incoming_score = (
        F.sum(contribution).over(Window.partitionBy("basket")) - contribution
    )
    return (
        scored_df.select("node", incoming_score.alias("part"))
        .groupBy("node")
        .agg(F.sum("part").alias("received"))
    )
