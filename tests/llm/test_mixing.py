"""Tests that source mixing meets its targets with minimal repetition."""

from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entloom.llm import jobs
from entloom.llm.flow import allocate_quotas
from entloom.llm.mixing import apply_mix, compute_capped_targets, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    make_document_rows,
    generate_text,
    read_table_rows,
    table,
    split_words,
)
from tests.support import rows_of

PATTERNS = st.sets(st.integers(0, 2), min_size=1, max_size=2).map(
    lambda members: tuple(sorted(members))
)


def compute_volume_and_cost(pools, flow):
    """Return the total words allocated and their cost, where the n-th epoch over a pool costs n per word."""
    words_by_pool = Counter()
    for (pattern, _), words in flow.items():
        words_by_pool[pattern] += words
    return words_by_pool.total(), sum(
        word // pools[pattern] + 1
        for pattern, words in words_by_pool.items()
        for word in range(words)
    )


def within(quotas, flow):
    return all(
        sum(words for arc, words in flow.items() if arc[1] == source) <= quota
        for source, quota in enumerate(quotas)
    )


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(PATTERNS, st.integers(0, 2), max_size=3),
    st.lists(st.integers(0, 5), min_size=3, max_size=3),
)
def test_allocation_is_min_cost_max_flow(pools, quotas):
    arcs = [(pattern, source) for pattern in pools for source in pattern]
    candidate_flows = (
        dict(zip(arcs, amounts, strict=True))
        for amounts in product(*[range(2 * pools[arc[0]] + 1) for arc in arcs])
    )
    outcomes = [
        compute_volume_and_cost(pools, flow)
        for flow in candidate_flows
        if within(quotas, flow)
    ]
    flow = allocate_quotas(pools, quotas, 2)
    assert within(quotas, flow) and all(
        0 < words <= 2 * pools[arc[0]] for arc, words in flow.items()
    )
    assert compute_volume_and_cost(pools, flow) == min(
        outcomes, key=lambda outcome: (-outcome[0], outcome[1])
    )


def test_reroutes_flow_to_avoid_second_epoch():
    assert allocate_quotas({(0, 1): 5, (0, 2): 5}, [5, 5, 0], 3) == {
        ((0, 1), 1): 5,
        ((0, 2), 0): 5,
    }


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert compute_capped_targets([1, 12, 87], [1, 1, 1], 100, 3) == [3, 36, 61]
    assert compute_capped_targets([10, 10, 0], [0, 2, 5], 100, 3) == [0, 30, 0]
    with pytest.raises(ValueError):
        compute_capped_targets([1], [-1], 1, 3)


@pytest.mark.parametrize("max_patterns", [100, 3])
def test_assigns_shared_texts_to_undersupplied_source(spark, max_patterns):
    shared_texts = [generate_text(n, 10) for n in range(4)]
    unique_texts = [generate_text(n, 10) for n in range(4, 8)]
    documents = create_documents_df(
        spark,
        unique_texts + shared_texts + shared_texts,
        sources=["large"] * 8 + ["small"] * 4,
    )
    plan = plan_mix(
        documents, {"large": 1, "small": 1}, share=2 / 3, max_patterns=max_patterns
    )
    assert [copies for _, copies in rows_of(plan, "doc_id", "copies")] == [1] * 4 + [
        0
    ] * 4 + [1] * 4


def test_meets_targets_when_overlaps_exceed_max_patterns(spark):
    source_patterns = ["ab", "ac", "bc", "abc"]
    texts = [
        generate_text(n, 10)
        for n, pattern in enumerate(source_patterns * 2)
        for _ in pattern
    ]
    documents = create_documents_df(
        spark, texts, sources=list("".join(source_patterns * 2))
    )
    plan = plan_mix(documents, {"a": 1, "b": 2, "c": 3}, max_patterns=3)
    assert rows_of(plan.groupBy("source", "target").sum("taken")) == [
        ("a", 30, 30),
        ("b", 60, 60),
        ("c", 90, 90),
    ]
    with pytest.raises(ValueError, match="sources"):
        plan_mix(documents, {}, max_patterns=2)


def test_sample_mix_approximates_targets_regardless_of_partitioning(
    spark, sample_data, request
):
    plan = collect_by_id(jobs.source_mix(spark, sample_data))
    rows_by_source = defaultdict(list)
    for document in read_table_rows(sample_data):
        assert plan[document["doc_id"]]["size"] == len(split_words(document["text"]))
        rows_by_source[document["source"]].append(plan[document["doc_id"]])
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted(rows_by_source))}
    words_per_weight = sum(row["size"] for row in plan.values()) / sum(weights.values())
    for source, rows in rows_by_source.items():
        assert {row["source_size"] for row in rows} == {
            sum(row["size"] for row in rows)
        }
        assert rows[0]["target"] == pytest.approx(weights[source] * words_per_weight)
        assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max(
            row["size"] for row in rows
        )
        assert sum(row["taken"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=0.01
        )
        assert all(
            0 <= row["copies"] <= 3 and row["taken"] == row["copies"] * row["size"]
            for row in rows
        )
    request.getfixturevalue("as_if_large")
    assert collect_by_id(jobs.source_mix(spark, sample_data)) == plan


@pytest.mark.parametrize("words", [44, 1013, 1063 + 21, 2 * 1063 + 1050])
def test_meets_target_with_even_repetition_for_skewed_document_sizes(spark, words):
    sizes = [1000, 32, 16, 8, 4, 2, 1]
    documents = create_documents_df(
        spark, [generate_text(n, size) for n, size in enumerate(sizes)]
    )
    plan = rows_of(
        plan_mix(documents, {"web": 1}, words / sum(sizes)), "copies", "taken"
    )
    assert sum(taken for _, taken in plan) == words
    assert {copies - words // sum(sizes) for copies, _ in plan} == {0, 1}


def test_different_seeds_select_different_documents(spark):
    documents = create_documents_df(spark, [generate_text(n, 5) for n in range(40)])
    first, second = (
        rows_of(plan_mix(documents, {"web": 1}, 0.5, seed=seed).where("copies = 1"))
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 20 and first != second


def test_handles_edge_case_rows(spark):
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, "long " * 200_000],
        sources=[None] * len(EDGE_CASE_TEXTS) + ["books"],
    )
    documents = table(
        spark,
        "documents",
        [*rows, rows[3], *[(None, text, None, None, None) for text in ("a", "b")]],
    )
    plan = plan_mix(documents, {None: 1})
    expected = [
        *[(None, 3)] * 2,
        *[
            (n, 3 * bool(split_words(text)))
            for n, text in enumerate([*EDGE_CASE_TEXTS, ""])
        ],
    ]
    assert rows_of(plan, "doc_id", "copies") == expected
    mixed_df = apply_mix(documents, plan)
    assert mixed_df.columns == documents.columns
    assert rows_of(mixed_df.groupBy("doc_id", "text").count(), "doc_id", "count") == [
        row for row in expected if row[1]
    ]


def test_empty_input_produces_empty_plan(spark):
    assert (
        plan_mix(create_documents_df(spark, []), jobs.alternating_weights).count() == 0
    )
