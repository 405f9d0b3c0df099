"""Tests the column-wise BWT against a naive suffix sort, and repeat removal against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entloom.llm import jobs
from entloom.llm.bwt import BwtBuilder
from entloom.llm.repeats import BwtConfig, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_ragged,
    create_documents_df,
    make_document_rows,
    apply_random_edits,
    generate_text,
    read_table_rows,
    table,
    write_corpus,
)
from tests.support import rows_of

STRINGS = st.lists(
    st.text("ab\x00", min_size=1, max_size=25).map(str.encode), min_size=1, max_size=6
)


def compute_repeat_masks(sequences, length):
    """Return a mask for each sequence, with one byte per position set to 1 inside a repeated window."""
    window_counts = Counter(
        hash(sequence[offset : offset + length])
        for sequence in sequences
        for offset in range(len(sequence) - length + 1)
    )
    masks = [bytearray(len(sequence)) for sequence in sequences]
    for sequence, mask in zip(sequences, masks, strict=True):
        for offset in range(len(sequence) - length + 1):
            if window_counts[hash(sequence[offset : offset + length])] > 1:
                mask[offset : offset + length] = b"\1" * length
    return masks


def brute_force_repeats(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    for doc_id, (encoded, mask) in enumerate(
        zip(encoded_texts, compute_repeat_masks(encoded_texts, length), strict=True)
    ):
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(encoded), spans, bytes(
            compress(encoded, [not is_repeated for is_repeated in mask])
        )


def brute_force_passages(texts, length):
    """For each text, yield the start offset, end offset and word count of each run of repeated word n-grams."""
    word_matches = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        for text in texts
    ]
    masks = compute_repeat_masks(
        [tuple(word[0] for word in words) for words in word_matches], length
    )
    for words, mask in zip(word_matches, masks, strict=True):
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield [
            (words[start].start(), words[end - 1].end(), end - start)
            for start, end in spans
        ]


@settings(deadline=None)
@given(STRINGS)
def test_single_byte_symbols_produce_suffix_array_bwt_and_lcp(strings):
    builder = BwtBuilder.of(
        to_ragged(*strings), np.zeros(len(strings), int), 1
    ).with_columns(7)
    builder = BwtBuilder.from_bytes(builder.to_bytes()).with_columns(99)
    suffixes = sorted(
        (string[offset:], n, offset)
        for n, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    alphabet = sorted(set(b"".join(strings)))
    assert builder.suffixes.tolist() == [
        builder.starts[n] + offset for _, n, offset in suffixes
    ]
    assert builder.bwt.tolist() == [
        offset and 1 + alphabet.index(strings[n][offset - 1])
        for _, n, offset in suffixes
    ]
    assert builder.lcp.tolist() == [
        0,
        *[len(commonprefix([left[0], right[0]])) for left, right in pairwise(suffixes)],
    ]


@settings(deadline=None, max_examples=300)
@given(STRINGS, st.integers(1, 4), st.integers(0, 4), st.randoms())
def test_multibyte_symbols_find_all_repeats_with_same_alignment(
    strings, width, extra_length, rng
):
    length = width + extra_length
    pivots = [rng.randrange(9) for _ in strings]
    windows = {
        (n, offset): (string[offset : offset + length], (offset - pivots[n]) % width)
        for n, string in enumerate(strings)
        for offset in range(len(string) - length + 1)
    }
    window_counts = Counter(windows.values())
    repeats = (
        BwtBuilder.of(to_ragged(*strings), np.array(pivots), width)
        .with_columns(99)
        .repeats(length)
    )
    starts = [
        (n, offset)
        for n, start, end in zip(*repeats, strict=True)
        for offset in range(start, end - length + 1)
    ]
    assert starts == [
        position for position, window in windows.items() if window_counts[window] > 1
    ]


def test_sample_documents_match_brute_force(spark, sample_data):
    texts = [
        row["text"]
        for row in sorted(read_table_rows(sample_data), key=lambda row: row["doc_id"])
    ]
    word_counts = [
        sum(count for _, _, count in passages)
        for passages in brute_force_passages(texts, 51)
    ]
    assert rows_of(jobs.repeated_passages(spark, sample_data)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            word_counts[doc_id],
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeats(texts, 400)
    ]


def test_counts_passage_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    long_passage = generate_text(1, 51)
    short_passage = generate_text(2, 50)
    assert len(long_passage.encode()) < 400
    texts = [
        f"one {long_passage} two",
        f"three {long_passage}",
        long_passage.replace(" ", "\n"),
        f"four {short_passage} five",
        f"six {short_passage}",
        None,
    ]
    result_df = jobs.repeated_passages(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert rows_of(result_df.drop("n_bytes", "kept_sha256")) == [
        (doc_id, 0, 0, word_count)
        for doc_id, word_count in enumerate([51, 51, 51, 0, 0, 0])
    ]
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_passage_words",
    ]


@pytest.mark.parametrize(
    ("length", "construction"), [(400, BwtConfig(16, 24, 5)), (13, BwtConfig(1, 8, 3))]
)
def test_handles_boundaries_periodic_text_and_skewed_anchors(
    spark, as_if_large, length, construction
):
    rng = random.Random(9)
    passage = generate_text(1, 300)
    base_text = generate_text(2, 500)
    texts = [
        f"{generate_text(n, rng.randrange(60))} {passage[:600]} {generate_text(-n, rng.randrange(60))}"
        for n in range(3, 40)
    ]
    texts += [apply_random_edits(base_text, seed, seed) for seed in range(12)]
    texts += [f"{n}{passage[700 : 700 + length]}{n}" for n in (1, 2)]
    texts += [f"{n}{passage[1200 : 1199 + length]}{n}" for n in (1, 2)]
    texts += [
        "x" * length,
        "y" * (length + 1),
        "z" * 5000 + "!",
        "?" + "abcdefg" * 300,
        "é" * 500,
        "è" + "é" * 200,
    ]
    texts += ["".join(rng.choices("01", k=600)) for _ in range(8)]
    unsplit_text = generate_text(50, 200)[:length]
    texts += [unsplit_text, unsplit_text[:5], unsplit_text[5:]]
    assert rows_of(
        remove_repeats(create_documents_df(spark, texts), length, construction)
    ) == list(brute_force_repeats(texts, length))


@pytest.mark.parametrize("words", [51, 2])
def test_locates_word_passages_without_affecting_removal(spark, as_if_large, words):
    long_passage = generate_text(1, words)
    short_passage = generate_text(2, words - 1)
    base_text = generate_text(3, 300)
    # With this many distinct neighbouring words, some of their hashes share a prefix or suffix.
    texts = [f"é{n} {long_passage} b{n}" for n in range(80)] + [
        f"c{n} {short_passage} d{n}" for n in range(80)
    ]
    texts += [apply_random_edits(base_text, seed, seed) for seed in range(8)]
    texts += [
        base_text.replace(" ", " \r\n"),
        "x " * words,
        "y " * (words + 1),
        "p q r " * 400,
        *long_passage.split(" ", 1),
    ]
    texts += [
        f"{generate_text(4, 60)} between {generate_text(4, 60)}",
        *EDGE_CASE_TEXTS,
    ]
    result_df = remove_repeats(
        create_documents_df(spark, texts),
        construction=BwtConfig(max_pieces=5),
        passage_words=words,
    )
    expected = zip(
        brute_force_repeats(texts, 400), brute_force_passages(texts, words), strict=True
    )
    assert rows_of(result_df) == [(*row, passages) for row, passages in expected]


def test_passages_handle_empty_input_and_null_or_duplicate_ids(spark):
    rows = [
        (doc_id, text, "en", "web", 3)
        for doc_id, text in [(None, "a b"), (1, "a b"), (1, "a b"), (1, "c d")]
    ]
    result_df = remove_repeats(table(spark, "documents", rows), passage_words=2)
    assert rows_of(result_df, "doc_id", "kept", "passages") == [
        *[(doc_id, b"a b", [(0, 3, 2)]) for doc_id in (None, 1, 1)],
        (1, b"c d", []),
    ]
    assert remove_repeats(create_documents_df(spark, []), passage_words=2).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(create_documents_df(spark, []), passage_words=0)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(3, 120_000)
    duplicate_text = generate_text(4, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[65_000:66_000],
        duplicate_text,
        duplicate_text,
        long_text[-450:],
    ]
    ids = [*range(len(texts) - 3), 1, 1, None]
    rows = [
        (doc_id, *row[1:])
        for doc_id, row in zip(ids, make_document_rows(texts), strict=True)
    ]
    expected = [
        (doc_id, *row[1:])
        for doc_id, row in zip(ids, brute_force_repeats(texts, 400), strict=True)
    ]
    assert rows_of(remove_repeats(table(spark, "documents", rows))) == [
        expected[-1],
        *sorted(expected[:-1]),
    ]


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(create_documents_df(spark, []), 10)
