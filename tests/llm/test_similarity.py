"""Tests the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from entloom.llm import jobs
from entloom.llm.ragged import Ragged
from entloom.llm.rtree import Points, RTree, count_vectors
from entloom.llm.similarity import (
    JaccardJoin,
    SimilarityConfig,
    deduplicate_by_component,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document_rows,
    apply_random_edits,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import rows_of


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_components_and_links(texts, config):
    """Return a (doc_id, shingle count, connected component) row per document, and all similar pairs."""
    shingle_sets = [shingle_set(text, config.shingle_words) for text in texts]
    labels, links = np.arange(len(shingle_sets)), []
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        ):
            links.append(
                (left_id, right_id, overlap / (len(left) + len(right) - overlap))
            )
            labels[labels == labels[[left_id, right_id]].max()] = labels[
                [left_id, right_id]
            ].min()
    return [
        (doc_id, len(shingles), labels[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ], links


def test_rtree_returns_exactly_the_pairs_allowed_by_overlap_bound():
    rng = np.random.default_rng(4)
    universe = rng.integers(1 << 63, size=(3, 60), dtype=np.uint64)
    sets = [universe[n % 3][rng.random(60) < 0.9] for n in range(700)]
    sizes = np.array(list(map(len, sets)))
    counts = count_vectors(Ragged.of_lengths(np.concatenate(sets), sizes))
    tiles = rng.integers(2, size=700)
    components = rng.integers(5, size=700)
    points = Points(tiles, sizes, sizes, components, np.full(700, -1), counts)

    candidate_pairs = [
        pair
        for probe, point, _ in RTree(points).search(points, 85)
        for pair in zip(probe, point, strict=True)
    ]
    overlap_bound = np.array(
        [np.minimum(row, counts).sum(axis=1, dtype=int) for row in counts]
    )
    expected_mask = 100 * overlap_bound >= 85 * (sizes[:, None] + sizes - overlap_bound)
    expected_mask &= (tiles[:, None] == tiles) & (components[:, None] != components)
    assert candidate_pairs and sorted(candidate_pairs) == list(
        zip(*np.nonzero(expected_mask), strict=True)
    )


def test_sample_groups_match_brute_force(spark, sample_data):
    texts = [
        row["text"]
        for row in sorted(read_table_rows(sample_data), key=lambda row: row["doc_id"])
    ]
    assert (
        rows_of(jobs.near_duplicate_groups(spark, sample_data))
        == brute_force_components_and_links(texts, SimilarityConfig(4, 85))[0]
    )


@pytest.mark.parametrize(
    ("similarity", "tile_rows"),
    [(SimilarityConfig(4, 85), 50), (SimilarityConfig(1, 70), 4096)],
)
def test_handles_large_clusters_transitive_chains_and_boilerplate(
    spark, as_if_large, similarity, tile_rows
):
    rng = random.Random(6)
    base_text = generate_text(1, 120)
    footer = generate_text(2, 40)
    texts = [
        apply_random_edits(base_text, seed, rng.randrange(5))
        + f" {footer}" * (seed % 3 == 0)
        for seed in range(450)
    ]
    texts += [f"{generate_text(seed, rng.randrange(8))} {footer}" for seed in range(80)]
    texts += [
        " ".join(rng.sample(footer.split()[:14], rng.randint(1, 12)))
        for _ in range(120)
    ]
    chain_words = generate_text(3, 400).split()
    texts += [
        " ".join([*chain_words[7 * (n // 5) :][:100], f"tail{n}"]) for n in range(100)
    ]
    rng.shuffle(texts)

    expected_components, expected_links = brute_force_components_and_links(
        texts, similarity
    )
    join = JaccardJoin.of(create_documents_df(spark, texts), similarity, tile_rows)
    assert rows_of(join.components()) == expected_components
    representatives = {
        doc_id for (doc_id,) in rows_of(join.membership, "representative")
    }
    assert rows_of(join.links()) == [
        link for link in expected_links if set(link[:2]) <= representatives
    ]


def test_handles_edge_case_long_and_at_threshold_rows(spark):
    words = [f"w{n}" for n in range(24)]
    long_text = generate_text(8, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[" ".join(words[:count]) for count in (20, 23, 16)],
        long_text,
        apply_random_edits(long_text, 1, 900),
    ]
    rows = make_document_rows(texts)
    documents_df = table(
        spark, "documents", [*rows, rows[3], (None, "x", None, None, None)]
    )
    expected_components, expected_links = brute_force_components_and_links(
        texts, SimilarityConfig(4, 85)
    )
    assert 0.85 in [similarity for *_, similarity in expected_links]

    components_df = JaccardJoin.of(documents_df, SimilarityConfig(4, 85)).components()
    assert rows_of(components_df) == expected_components
    deduplicated_df = deduplicate_by_component(documents_df, components_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows_of(deduplicated_df, "doc_id") == [
        (None,),
        *sorted({(component,) for *_, component in expected_components}),
    ]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert JaccardJoin.of(create_documents_df(spark, [])).components().count() == 0
    with pytest.raises(ValueError):
        JaccardJoin.of(create_documents_df(spark, []), SimilarityConfig(percent=0))
