"""Tests vectorised tokenization and shingling against plain Python."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from entloom.llm import texts
from entloom.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_ragged,
    create_documents_df,
    split_words,
)
from tests.support import rows_of

TEXT_LISTS = st.lists(
    st.none() | st.text("ab\x00é😀 \n\u00a0", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 5))
def test_hashes_are_equal_iff_shingles_are_equal(input_texts, width):
    shingle_hashes = texts.hash_shingles(
        texts.tokenize(to_ragged(*input_texts)).hashes, width
    )
    pairs = set()
    for text, hashes in zip(input_texts, shingle_hashes, strict=True):
        words = split_words(text)
        shingles = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(shingles, hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_hash_depends_on_every_byte_of_long_word():
    words = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(texts.tokenize(to_ragged(" ".join(words))).hashes.values)) == 100


def test_blocks_cover_all_rows_without_splitting_them():
    rows = Ragged.of_lengths(np.arange(30), np.array([3, 0, 20, 2, 2, 3, 0]))
    blocks = [[row.tolist() for row in block] for _, block in rows.blocks(5)]
    assert list(map(len, blocks)) == [2, 1, 2, 2]
    assert sum(blocks, []) == [row.tolist() for row in rows]


def test_word_count(spark):
    input_texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    counts_df = create_documents_df(spark, input_texts).select(
        "doc_id", texts.word_count("text")
    )
    assert rows_of(counts_df) == [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(input_texts)
    ]
