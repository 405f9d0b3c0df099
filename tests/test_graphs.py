"""Test link traversal, connected components, co-occurrence and PageRank against brute force. All names are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit

from entloom.frames import literal_table
from entloom.operators import network
from entloom.operators.graphs import connected_components, follow_links
from entloom.operators.pairs import (
    find_frequent_pairs,
    count_cooccurring_items,
    with_basket_sizes,
)
from entloom.plans import entities, entities_sql
from entloom.sources.tables import read_table
from tests.support import assert_matches_sql, rows_of, fetch_sql_rows


def reference_connected_components(edges) -> dict:
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = root
                frontier += neighbours[node]
    return labels


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 1 << 20], ids=["joined", "broadcast"]
)
def test_follow_links_handles_cycles_converging_paths_and_dead_ends(
    spark, as_if_large, max_broadcast_bytes
):
    rng = random.Random(3)
    links = {node: rng.randrange(120) for node in range(110)} | dict(
        pairwise(rng.sample(range(1000, 2000), 600))
    )
    start_nodes = [
        *range(0, 120, 7),
        *(set(links) - set(links.values()) - set(range(120))),
    ]
    expected = []
    for start in start_nodes:
        path = [start]
        while links.get(path[-1], start) not in path:
            path.append(links[path[-1]])
        expected += [(start, node, step) for step, node in enumerate(path, 1)]

    reachable_df = follow_links(
        literal_table(spark, [[start] for start in start_nodes], "start int"),
        literal_table(spark, list(links.items()), "node int, next int"),
        max_broadcast_bytes,
    )
    assert rows_of(reachable_df) == sorted(expected)


def test_connected_components_with_long_path_hub_and_random_edges(spark, as_if_large):
    rng = random.Random(5)
    edges = list(pairwise(rng.sample(range(1000, 1400), 400)))
    edges += [(2500, leaf) for leaf in range(2300, 2700)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [
        (9000, 9000)
    ]
    components_df = connected_components(
        literal_table(spark, edges * 2, "a int, b int").repartition(8)
    )
    assert rows_of(components_df) == sorted(
        reference_connected_components(edges).items()
    )


def test_person_groups_match_reference_components(spark, any_data):
    people_sql = "SELECT [s.text FOR s IN output IF s.label = 'PERSON' AND s.text IS NOT NULL] FROM prediction_history"
    components = reference_connected_components(
        (a, b)
        for (people,) in fetch_sql_rows(people_sql, any_data)
        for a in people or ()
        for b in people
    )
    sizes = Counter(components.values())
    expected = sorted(
        (person, component, sizes[component])
        for person, component in components.items()
    )
    assert rows_of(entities.person_groups(spark, any_data)) == expected


def generate_baskets():
    rng = random.Random(11)
    return [
        sorted({0, *rng.sample(range(40), rng.choice([0, 1, 2, 2, 3, 9, 30]))})
        for _ in range(50)
    ] + [[99]]


def create_memberships_df(spark, baskets):
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    return with_basket_sizes(literal_table(spark, rows, "basket bigint, item bigint"))


@pytest.mark.parametrize("min_support", [1, 2, 5])
def test_frequent_pairs_are_exact(spark, as_if_large, min_support):
    baskets = generate_baskets()
    support = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted(
        (a, b, support[a], support[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_support
    )
    assert (
        rows_of(
            find_frequent_pairs(
                create_memberships_df(spark, baskets), min_support, block_size=4
            )
        )
        == expected
    )


def test_cooccurring_item_counts_are_exact(spark, as_if_large):
    baskets = generate_baskets()
    cooccurring_items = defaultdict(set)
    for items in baskets:
        for item in items:
            cooccurring_items[item].update(items)
    counts_df = count_cooccurring_items(
        create_memberships_df(spark, baskets), block_size=4
    )
    assert rows_of(counts_df) == sorted(
        (item, len(others) - 1) for item, others in cooccurring_items.items()
    )


def test_large_basket_avoids_pair_explosion(spark):
    # Enumerating the large basket's pairs would produce 20 billion rows.
    basket_col = explode(array(lit(-1), floor(col("id") / 2)))
    memberships_df = with_basket_sizes(spark.range(200_000).select(basket_col, "id"))
    assert (
        find_frequent_pairs(memberships_df, 2)
        .where("item_b = item_a + 1 AND together = 2")
        .count()
        == 100_000
    )
    assert (
        count_cooccurring_items(memberships_df).where("partners = 199999").count()
        == 200_000
    )


def test_pagerank_without_broadcast_matches_reference_sql(spark, as_if_large, odd_data):
    ranks_df = network.compute_party_pagerank(
        read_table(spark, odd_data, "prediction_history"), max_broadcast_nodes=0
    )
    assert_matches_sql(ranks_df, entities_sql.PARTY_RANKS, odd_data)
    assert ranks_df.agg(F.sum("score")).first()[0] == pytest.approx(1)
