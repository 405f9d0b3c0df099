"""Tests that compare containment search with a brute-force reference implementation."""

import random
import re

import pytest

from entloom.llm import jobs
from entloom.llm.decontamination import LeakSearchConfig, find_leaks, remove_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document_rows,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import rows_of


def shingle_set(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_overlaps(documents, items):
    item_sets = [(item_id, shingle_set(text)) for item_id, text in items]
    return sorted(
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in (
            (doc_id, shingle_set(text)) for doc_id, text in documents
        )
        for item_id, item_shingles in item_sets
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    )


def test_sample_leaks_match_brute_force(spark, sample_data):
    documents = [(row["doc_id"], row["text"]) for row in read_table_rows(sample_data)]
    expected = brute_force_overlaps(
        documents,
        [tuple(row.values()) for row in read_table_rows(sample_data, "benchmark")],
    )
    assert expected and rows_of(jobs.benchmark_leaks(spark, sample_data)) == expected


@pytest.mark.parametrize(
    "options",
    [{}, {"max_index_bytes": 60_000}, {"search": LeakSearchConfig(max_hashes=600)}],
)
def test_finds_items_of_all_sizes_near_threshold(spark, options):
    rng = random.Random(2)
    items = list(
        enumerate(
            generate_text(n, num_words)
            for n, num_words in enumerate(
                [5, 6, 9, 14, 20, 21, 36, 37, 70, 300, 2000] * 2
            )
        )
    )
    texts = []
    for n in range(200):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.75, 1.05))])
        texts.append(
            f"{generate_text(100 + n, rng.randrange(900))} {excerpt.upper()}! {generate_text(500 + n, rng.randrange(3) * 40)}"
        )
    texts.append(f"{generate_text(99, 150_000)} {items[2][1]}")
    leaks = rows_of(
        find_leaks(
            create_documents_df(spark, texts),
            table(spark, "benchmark", items),
            **options,
        )
    )
    assert (
        leaks == brute_force_overlaps(enumerate(texts), items)
        and 100 < len(leaks) < 190
    )


def test_finds_items_split_into_distant_chunks(spark):
    items = list(enumerate(generate_text(n, 260) for n in range(40)))
    texts = []
    for n, item in items:
        words = item.split()
        chunks = [
            " ".join(words[start : start + 20]) for start in range(0, len(words), 20)
        ]
        texts.append(
            " ".join(
                f"{chunk} {generate_text(100 * (n + 1) + index, 700)}"
                for index, chunk in enumerate(chunks)
            )
        )
    leaks = rows_of(
        find_leaks(create_documents_df(spark, texts), table(spark, "benchmark", items))
    )
    assert len(leaks) == len(items) and leaks == brute_force_overlaps(
        enumerate(texts), items
    )


def test_higher_max_hashes_increases_band_size():
    assert (
        LeakSearchConfig().banding(9, 32)[1] == 1
        and LeakSearchConfig(max_hashes=600).banding(9, 32)[1] == 2
    )


def test_handles_edge_case_rows(spark):
    items = list(enumerate([*EDGE_CASE_TEXTS, "a b"]))
    leaks = find_leaks(
        create_documents_df(spark, EDGE_CASE_TEXTS), table(spark, "benchmark", items)
    )
    assert rows_of(leaks) == brute_force_overlaps(enumerate(EDGE_CASE_TEXTS), items)

    leaked_text = generate_text(1, 20)
    documents = table(
        spark,
        "documents",
        [
            *make_document_rows([leaked_text, "clean", None]) * 2,
            (None, leaked_text, None, None, None),
        ],
    )
    benchmark = table(
        spark, "benchmark", [(None, leaked_text), (1, generate_text(2, 20))]
    )
    assert rows_of(find_leaks(documents, benchmark), "doc_id", "item_id") == [
        (None, None),
        (0, None),
        (0, None),
    ]
    clean_df = remove_leaks(documents, benchmark, max_index_bytes=4000)
    assert clean_df.columns == documents.columns and rows_of(clean_df, "doc_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a"]), (["a"], []), (["a"], [None]), ([None, ""], ["a"])]
)
def test_empty_or_null_inputs_produce_no_leaks(spark, texts, items):
    assert (
        find_leaks(
            create_documents_df(spark, texts),
            table(spark, "benchmark", list(enumerate(items))),
        ).count()
        == 0
    )
