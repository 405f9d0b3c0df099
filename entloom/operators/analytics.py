"""Catalog analytics: creature strength, exclusive abilities and versatility scores.

Duplicate child rows are counted, and null ids never match in a join. Each child table is aggregated
to one row per creature before it is joined to another, which prevents join fan-out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    rint,
    transform,
    translate,
    when,
)

from entloom.frames import skew_aware_join, union_all
from entloom.functions.text import title_case
from entloom.operators.catalog import KEY, Catalog
from entloom.operators.ordering import top_k, top_k_per_group
from entloom.operators.pairs import find_frequent_pairs, with_basket_sizes

STAT_NAMES = ("vigor", "might", "guard", "arcane-might", "arcane-guard", "pace")


@dataclass(frozen=True)
class ScoreWeights:
    """Versatility score weights: points per type, points per ability and strength required per point."""

    per_type: float = 2
    per_ability: float = 1.0
    strength_per_point: float = 100

    def terms(self) -> dict[str, Column]:
        """Return the three score terms as expressions over the profile columns."""
        return {
            "type_points": col("num_types") * self.per_type,
            "ability_points": col("num_abilities") * self.per_ability,
            "strength_points": col("total_strength") / self.strength_per_point,
        }

    def score(self) -> Column:
        """Return the sum of the score terms."""
        type_points, ability_points, strength_points = self.terms().values()
        return type_points + ability_points + strength_points


DEFAULT_WEIGHTS = ScoreWeights()


def total_strength(stats: DataFrame) -> DataFrame:
    """Sum the stats per id. The total is null if all of its stats are null."""
    return stats.groupBy(KEY).agg(F.sum("base_stat").alias("total_strength"))


def mean_strength(stats: DataFrame) -> DataFrame:
    """Return a single row with the unweighted mean of the per-id strength totals."""
    return total_strength(stats).agg(avg("total_strength").alias("avg_strength"))


def type_counts(types: DataFrame) -> DataFrame:
    """Count the rows with a non-null type name per id."""
    return types.groupBy(KEY).agg(count("type_name").alias("num_types"))


def ability_counts(abilities: DataFrame) -> DataFrame:
    """Count the rows with a non-null ability name per id, including hidden abilities."""
    return abilities.groupBy(KEY).agg(count("ability_name").alias("num_abilities"))


def multi_type_flags(types: DataFrame) -> DataFrame:
    """Return the type count per id, with an ``is_multi_type`` flag for counts above one."""
    return type_counts(types).withColumn("is_multi_type", col("num_types") > 1)


def strong_multi_types(stats: DataFrame, types: DataFrame) -> DataFrame:
    """Return the multi-type ids whose total strength exceeds the mean across all ids."""
    # The join drops null ids, but the mean needs them. Aggregating them separately lets both reuse one large shuffle.
    totals, null_id_total = (
        total_strength(stats.where(condition))
        for condition in (isnotnull(KEY), isnull(KEY))
    )
    mean = totals.union(null_id_total).agg(avg("total_strength")).scalar()
    above_mean = totals.where(col("total_strength") > mean)
    return above_mean.join(type_counts(types).where(col("num_types") > 1), KEY)


def with_names(per_creature: DataFrame, creatures: DataFrame) -> DataFrame:
    """Add ``name`` to a per-id result, producing one row for each matching creature row."""
    return skew_aware_join(creatures.select(KEY, "name"), per_creature, [KEY], "inner")


def top_strong_multi_types(catalog: Catalog, k: int = 15) -> DataFrame:
    """Return the top ``k`` rows of :func:`strong_multi_types` by strength, with creature names."""
    named = with_names(
        strong_multi_types(catalog.stats, catalog.types), catalog.creatures
    )
    sort_order = [desc("total_strength"), KEY, asc_nulls_last("name")]
    return top_k(
        named.select(KEY, "name", "num_types", "total_strength"), sort_order, k
    )


def _with_multi_type_flag(
    abilities: DataFrame, types: DataFrame, how: str
) -> DataFrame:
    return skew_aware_join(
        abilities, multi_type_flags(types).select(KEY, "is_multi_type"), [KEY], how
    )


def single_type_abilities(abilities: DataFrame, types: DataFrame) -> DataFrame:
    """Return the distinct abilities of ids that have type rows but are not multi-type."""
    return (
        _with_multi_type_flag(abilities, types, "inner")
        .where(~col("is_multi_type"))
        .select("ability_name")
        .distinct()
    )


def label_abilities(abilities: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``is_multi_type`` and ``in_single_type`` flags to the ability rows of ids that have type rows.

    ``in_single_type`` is true if any single-type creature has the ability.
    """
    single_type = single_type_abilities(abilities, types).withColumn(
        "in_single_type", lit(True)
    )
    labelled = skew_aware_join(
        _with_multi_type_flag(abilities, types, "inner"), single_type, ["ability_name"]
    )
    return labelled.select(
        *abilities.columns, "is_multi_type", "in_single_type"
    ).fillna({"in_single_type": False})


def exclusive_abilities(abilities: DataFrame, types: DataFrame) -> DataFrame:
    """Return the abilities that only multi-type creatures have, ignoring ids without type rows.

    A null ability name never matches another name, so it is always exclusive.
    """
    flagged = _with_multi_type_flag(abilities, types, "inner")
    per_ability = flagged.groupBy("ability_name").agg(
        bool_and("is_multi_type").alias("exclusive")
    )
    return per_ability.where(col("exclusive") | col("ability_name").isNull()).select(
        "ability_name"
    )


def exclusive_ability_counts(abilities: DataFrame, types: DataFrame) -> DataFrame:
    """Count the creatures per non-null exclusive ability, including creatures without type rows."""
    flagged = _with_multi_type_flag(
        _distinct_creature_abilities(abilities), types, "left"
    )
    per_ability = flagged.groupBy("ability_name").agg(
        count("*").alias("creature_count"), bool_and("is_multi_type").alias("exclusive")
    )
    return per_ability.where("exclusive").drop("exclusive")


def _distinct_creature_abilities(abilities: DataFrame) -> DataFrame:
    return abilities.select(KEY, "ability_name").dropna().distinct()


def ability_pairs(abilities: DataFrame, min_support: int = 3) -> DataFrame:
    """Return the ability pairs that co-occur in at least ``min_support`` creatures, with their lift."""
    basket_items = with_basket_sizes(_distinct_creature_abilities(abilities))
    num_baskets = basket_items.agg(count_distinct("basket")).scalar()
    support_product = col("support_a").cast("double") * col("support_b")
    return find_frequent_pairs(basket_items, min_support).select(
        col("item_a").alias("ability_a"),
        col("item_b").alias("ability_b"),
        col("together").alias("creatures"),
        (col("together").cast("double") * num_baskets / support_product).alias("lift"),
    )


def child_totals(catalog: Catalog) -> DataFrame:
    """Compute per-id type and ability counts (all rows and non-null names) and total strength in one shuffle."""
    child_rows = union_all(
        [
            catalog.types.select(KEY, col("type_name").isNotNull().alias("named_type")),
            catalog.abilities.select(
                KEY, col("ability_name").isNotNull().alias("named_ability")
            ),
            catalog.stats.select(KEY, "base_stat"),
        ]
    )
    return child_rows.groupBy(KEY).agg(
        count("named_type").alias("type_rows"),
        count("named_ability").alias("ability_rows"),
        count_if("named_type").alias("num_types"),
        count_if("named_ability").alias("num_abilities"),
        F.sum("base_stat").alias("total_strength"),
    )


def with_child_totals(catalog: Catalog, *measures: str) -> DataFrame:
    """Left join the requested :func:`child_totals` measures to the creature rows, filling nulls with 0."""
    totals = child_totals(catalog).select(KEY, *measures)
    return skew_aware_join(catalog.creatures, totals, [KEY]).fillna(0, list(measures))


def build_profiles(catalog: Catalog) -> DataFrame:
    """Return the id, name, type count, ability count and total strength of each creature row."""
    projected = catalog._replace(creatures=catalog.creatures.select(KEY, "name"))
    return with_child_totals(projected, "num_types", "num_abilities", "total_strength")


def score_versatility(
    catalog: Catalog, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the creature profiles with a ``versatility_score`` column."""
    return build_profiles(catalog).withColumn("versatility_score", weights.score())


def _score_sort_order() -> list[Column]:
    # Round before sorting: floating-point error can make equal scores differ when their terms differ.
    return [
        rint(col("versatility_score") * 1e6).desc(),
        asc_nulls_last(KEY),
        asc_nulls_last("name"),
    ]


def most_versatile(
    catalog: Catalog, k: int = 5, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the top ``k`` creatures by versatility score, with a column for each score term."""
    return top_k(
        score_versatility(catalog, weights), _score_sort_order(), k
    ).withColumns(weights.terms())


def most_versatile_per_type(
    catalog: Catalog, k: int = 5, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the top ``k`` creatures per type by score, deduplicated by id using the minimum name."""
    deduplicated = catalog._replace(
        creatures=catalog.creatures.groupBy(KEY).agg(F.min("name").alias("name"))
    )
    creature_types = catalog.types.select(KEY, "type_name").dropna().distinct()
    candidates = skew_aware_join(
        creature_types, score_versatility(deduplicated, weights), [KEY], "inner"
    )
    ranked = top_k_per_group(candidates, ["type_name"], _score_sort_order(), k)
    return ranked.select("type_name", "position", KEY, "name", "versatility_score")


def summary_metrics(catalog: Catalog) -> DataFrame:
    """Return mean strength and the strong multi-type and exclusive ability counts as ``answer``/``value`` rows."""
    metrics = {
        "mean_strength": mean_strength(catalog.stats),
        "multi_type_above_avg": strong_multi_types(catalog.stats, catalog.types).agg(
            count("*")
        ),
        "exclusive_abilities": exclusive_abilities(
            catalog.abilities, catalog.types
        ).agg(count("*")),
    }
    return union_all(
        metric_df.select(
            lit(metric_name).alias("answer"), metric_df[0].cast("double").alias("value")
        )
        for metric_name, metric_df in metrics.items()
    )


def build_analysis_report(catalog: Catalog) -> DataFrame:
    """Combine the summary metrics and the most versatile creatures into one small report table."""
    ranking = most_versatile(catalog).select(
        lit("top_versatile").alias("answer"),
        "position",
        "name",
        col("versatility_score").alias("value"),
    )
    return union_all([ranking, summary_metrics(catalog).withColumn("position", lit(1))])


def stat_matrix(
    stats: DataFrame, stat_names: tuple[str, ...] = STAT_NAMES
) -> DataFrame:
    """Pivot the stats to one row per id and one column per stat, taking the maximum of duplicates."""
    stat_columns = [
        F.max(when(col("stat_name") == name, col("base_stat"))).alias(
            name.replace("-", "_")
        )
        for name in stat_names
    ]
    return stats.dropna(subset=KEY).groupBy(KEY).agg(*stat_columns)


def stat_vectors(
    stats: DataFrame, stat_names: tuple[str, ...] = STAT_NAMES
) -> DataFrame:
    """Return a stat ``vector`` for each id that has a value for every stat."""
    matrix = stat_matrix(stats, stat_names).dropna()
    return matrix.select(
        KEY, array(*matrix.columns[1:]).cast("array<double>").alias("vector")
    )


def stat_shares(
    stats: DataFrame, stat_names: tuple[str, ...] = STAT_NAMES
) -> DataFrame:
    """Normalize each stat vector to sum to 1, dropping vectors whose sum is not positive."""
    summed = stat_vectors(stats, stat_names).withColumn(
        "sum", aggregate("vector", lit(0.0), lambda acc, x: acc + x)
    )
    shares = transform("vector", lambda stat: stat / col("sum"))
    return summed.where(col("sum") > 0).select(KEY, shares.alias("vector"))


def display_labels(creatures: DataFrame, abilities: DataFrame) -> DataFrame:
    """Return a title-cased ``label`` for each distinct name, replacing hyphens in ability names with spaces."""
    names = union_all(
        [
            creatures.select(lit("creature").alias("kind"), "name"),
            abilities.select(
                lit("ability").alias("kind"), col("ability_name").alias("name")
            ),
        ]
    )
    label_text = when(col("kind") == "ability", translate("name", "-", " ")).otherwise(
        col("name")
    )
    return names.dropna().distinct().withColumn("label", title_case(label_text))
