"""Mix overlapping sources to target weights while minimising repetition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    inline,
    lit,
    log2,
    shiftright,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from entloom.frames import literal_table
from entloom.functions.text import fingerprint
from entloom.llm.flow import SourcePattern, allocate_quotas
from entloom.llm.sharding import prefix_sums
from entloom.llm.texts import encode_utf8, word_count
from entloom.runtime import materialize

Weights = Mapping[str | None, float]

_SIZE_BUCKETS_PER_DOUBLING = 16


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[Fraction]:
    """Split ``total`` by weight, capping each target at ``max_epochs`` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("A weight cannot be negative.")
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_total = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            Fraction(max_epochs * sizes[source]),
            remaining_total * positive_weights[source] / remaining_weight,
        )
        remaining_total = remaining_total - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def plan_mix(
    documents: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> DataFrame:
    """Compute how many copies of each document to sample so that each ``source`` meets its target word count.

    ``weights`` maps each source to its weight (0 if absent), or is a function that builds that mapping from
    the sources sorted in code-point order, nulls last. The mix totals ``share`` of the corpus's words. Returns
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the document's
    ``copies`` (0 to ``max_epochs``), the resulting word count ``taken``, and a ``content`` fingerprint.

    Sources overlap when they contain the same text. Texts are pooled by source membership pattern, and a
    minimum-cost flow fills the quotas from the pools, charging more for each additional pass over a pool by
    any source. Each pool's texts are then arranged in a ring in seeded random order, from which its sources
    read consecutive ranges. Documents are never split, so each range is off by less than one document. To
    reduce that error, a few of each source's unshared documents then gain or lose one copy.

    Only per-pattern totals are collected to the driver. The ``max_patterns`` largest overlaps are pooled;
    documents in smaller overlaps are treated as unshared, which meets the same targets. Raises
    ``ValueError`` if there are more than ``max_patterns`` sources.

    A null source is treated as its own source. Null and empty texts have size 0 and no copies. Additional
    copies of a text within one source, and documents with a null id, are treated as unshared. Duplicate rows
    count once, other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    text_stat_cols = word_count("text").alias("size"), fingerprint(
        encode_utf8("text")
    ).alias("content")
    sized_df = materialize(
        documents.select("doc_id", "source", *text_stat_cols).distinct()
    )

    size_by_source = dict(
        sized_df.groupBy("source").agg(F.sum("size")).limit(max_patterns + 1).collect()
    )
    if len(size_by_source) > max_patterns:
        raise ValueError(
            f"There are more than {max_patterns} sources; group them or raise max_patterns."
        )
    source_names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes, weights = [size_by_source[name] for name in source_names], (
        weights(source_names) if callable(weights) else weights
    )
    targets = compute_capped_targets(
        sizes,
        [weights.get(name, 0) for name in source_names],
        share * sum(sizes),
        max_epochs,
    )
    sources_df = literal_table(
        spark,
        list(
            zip(
                source_names,
                range(len(source_names)),
                sizes,
                map(float, targets),
                strict=True,
            )
        ),
        "name string, member int, source_size bigint, target double",
    )
    members_df = sized_df.join(
        broadcast(sources_df), col("source").eqNullSafe(col("name"))
    ).drop("name")

    # Rows of a shared text sort adjacently, and only the last one advances the ring offset.
    pooled_df = materialize(_with_source_patterns(members_df, seed, max_patterns))
    offset_increment = when(
        col("member") == array_max("pattern"), col("size")
    ).otherwise(0)
    pools = {
        tuple(pattern): num_words
        for pattern, num_words in pooled_df.groupBy("pattern")
        .agg(F.sum(offset_increment))
        .collect()
    }
    offsets_df, _ = prefix_sums(
        pooled_df, offset_increment, ["pattern", "draw", "content", "member", "doc_id"]
    )

    read_ranges_df = literal_table(
        spark,
        _compute_read_ranges(
            pools, allocate_quotas(pools, list(map(round, targets)), max_epochs)
        ),
        "pattern array<int>, member int, ring bigint, begin bigint, end bigint",
    )
    plan_df = offsets_df.select("row.*", "offset", "number").join(
        broadcast(read_ranges_df), ["pattern", "member"], "left"
    )
    num_passes = when(
        col("size") > 0, _count_passes(col("end")) - _count_passes(col("begin"))
    )
    plan_df = _adjust_copies_to_targets(
        plan_df.withColumn("copies", coalesce(num_passes, lit(0)).cast("int"))
    )
    sampled_words = col("copies") * col("size")
    return plan_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words.alias("taken"),
        "content",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its ``copies`` from :func:`plan_mix`. Copies retain all columns, including the id."""

    def build_join_key(content: Column) -> Column:
        return struct("doc_id", "source", content.alias("content")).alias("key")

    copies_df = plan.where(col("copies") > 0).select(
        build_join_key(col("content")), "copies"
    )
    keyed_df = documents.select(
        build_join_key(fingerprint(encode_utf8("text"))), struct("*").alias("row")
    )
    return (
        keyed_df.dropDuplicates(["key"])
        .join(copies_df, "key")
        .select(inline(array_repeat("row", col("copies"))))
    )


def _with_source_patterns(
    members_df: DataFrame, seed: int, max_patterns: int
) -> DataFrame:
    """Add the source ``pattern`` and the seeded sort key ``draw``, both identical across the rows of a shared text."""
    deduplicated_df = (
        members_df.dropna(subset="doc_id")
        .groupBy("content", "size", "member")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    member_docs = sort_array(collect_list(struct("member", "doc_id")))
    shared_df = (
        deduplicated_df.groupBy("content", "size")
        .agg(member_docs.alias("holders"))
        .where(F.size("holders") > 1)
    )
    shared_df = materialize(shared_df.withColumn("pattern", col("holders.member")))
    ranked_patterns_df = (
        shared_df.groupBy("pattern")
        .agg(F.sum("size").alias("words"))
        .orderBy(desc("words"), "pattern")
    )
    overlaps_df = shared_df.join(
        broadcast(ranked_patterns_df.limit(max_patterns)), "pattern", "left_semi"
    )

    join_keys = ["content", "member", "doc_id"]
    joined_df = members_df.join(
        overlaps_df.select("content", "pattern", inline("holders")), join_keys, "left"
    )
    sort_key = xxhash64(
        lit(seed), "content", when(col("pattern").isNull(), col("doc_id"))
    )
    return joined_df.withColumns(
        {"draw": sort_key, "pattern": coalesce("pattern", array("member"))}
    )


def _compute_read_ranges(
    pools: Mapping[SourcePattern, int], flow: Mapping[tuple[SourcePattern, int], int]
) -> list[tuple]:
    """Return the word range each source reads from each pool, as offsets from the start of the first pool."""
    read_ranges, pool_offset = [], 0
    for pattern, pool_size in sorted(pools.items()):
        begin = pool_offset
        for member in pattern:
            if num_words := flow.get((pattern, member)):
                read_ranges.append(
                    (pattern, member, pool_size, begin, begin + num_words)
                )
                begin += num_words
        pool_offset += pool_size
    return read_ranges


def _count_passes(position: Column) -> Column:
    """Count how many times a cyclic scan of the pool up to ``position`` crosses the document's midpoint."""
    midpoint = col("offset") + shiftright("size", 1)
    return call_function("div", position - midpoint + col("ring") - 1, col("ring"))


def _adjust_copies_to_targets(plan_df: DataFrame) -> DataFrame:
    """Adjust ``copies`` by one for a few unshared documents to bring each source closer to its target.

    Copies only move towards the source's mean epoch count, so repetition stays as even as in the flow
    solution. Only the first document in seeded order per size bucket and direction is a candidate, which
    caps the candidates at about a thousand per source regardless of its size.
    """
    size = col("size")
    is_unshared = F.size("pattern") == 1
    step = signum(col("target") - col("copies") * col("source_size")).cast("int")
    size_bucket = floor(_SIZE_BUCKETS_PER_DOUBLING * log2(size))
    adjustable_df = plan_df.withColumn("step", step).where(
        is_unshared & (size > 0) & (col("step") != 0)
    )
    candidates_df = adjustable_df.groupBy("member", "step", size_bucket).agg(
        F.min(struct("number", "size")).alias("first")
    )
    gaps_df = plan_df.groupBy("member").agg(
        (F.max("target") - F.sum(col("copies") * size)).alias("gap")
    )

    candidates_df = candidates_df.select("member", "step", "first.*").join(
        gaps_df, "member"
    )
    adjustments_df = materialize(
        candidates_df.groupBy("member").applyInArrow(
            _select_adjustments, "number bigint, step int"
        )
    )
    return plan_df.join(adjustments_df, "number", "left").withColumn(
        "copies", col("copies") + coalesce("step", lit(0))
    )


def _select_adjustments(offers: pa.Table) -> pa.Table:
    """Greedily select one source's candidate adjustments, largest first, accepting each that reduces the target gap.

    Starting with a large adjustment that overshoots can give a better result, so each candidate is also tried first.
    """
    offers = offers.sort_by([("size", "descending"), ("number", "ascending")])
    deltas = offers["step"].to_numpy() * offers["size"].to_numpy()
    is_selected = np.eye(len(deltas) + 1, len(deltas), -1, bool)
    gaps = offers["gap"][0].as_py() - is_selected @ deltas
    for index, delta in enumerate(deltas):
        reduces_gap = ~is_selected[:, index] & (abs(gaps - delta) < abs(gaps))
        is_selected[reduces_gap, index] = True
        gaps[reduces_gap] -= delta
    return offers.filter(is_selected[np.argmin(abs(gaps))]).select(["number", "step"])
