"""Tests for the conditional random field (CRF) and the toxicity tagger. The insults are synthetic."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from entloom.frames import literal_table
from entloom.llm import jobs
from entloom.llm.crf import Crf
from entloom.llm.ragged import Ragged
from entloom.llm.toxicity import ToxicityTagger
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    make_document_rows,
    apply_random_edits,
    generate_text,
    read_table_rows,
    table,
    write_corpus,
)
from tests.support import rows_of

INSULTS = ["grumbold", "grumbiss", "zorx"]


def insulting(seed):
    return f"{generate_text(seed, 20)} {INSULTS[seed % 3]} {generate_text(seed + 1000, 20)} {INSULTS[seed % 2]}, {generate_text(-seed, 9)}"


@pytest.fixture(scope="module")
def tagger(spark):
    near_duplicates = [
        apply_random_edits(insulting(50) + " harmless " + generate_text(7, 30), seed, 2)
        for seed in range(60)
    ]
    toxic_texts = [*map(insulting, range(1, 40)), *near_duplicates]
    clean_texts = [generate_text(n, 50) for n in range(100, 300)]
    labels = [
        (n, 1, int(n < len(toxic_texts)))
        for n in range(len(toxic_texts + clean_texts) + 2)
    ]
    labels += [labels[0], (None, 1, 1), (5, 1, None), (10**9, 1, 1)]
    return ToxicityTagger.train(
        create_documents_df(spark, [*toxic_texts, *clean_texts, None, ""]),
        table(spark, "labels", labels),
    )


def tag_texts(spark, tagger, texts):
    return [
        prediction
        for _, prediction in rows_of(
            create_documents_df(spark, texts).select("doc_id", tagger.tag("text"))
        )
    ]


def test_marginals_match_sum_over_all_tag_sequences():
    rng = np.random.default_rng(1)
    crf = Crf(rng.normal(size=20), rng.normal(size=(2, 2)) * 2)
    lengths = np.array([3, 0, 1, 9, 2, 0, 6])
    features = Ragged.of_lengths(rng.integers(20, size=(lengths.sum(), 2)), lengths)
    for feature_indices, marginals in zip(
        features, crf.marginals(features), strict=True
    ):
        tag_sequences = np.array(
            list(product((0, 1), repeat=len(feature_indices))), int
        )
        transition_scores = [
            sum(crf.transitions[transition] for transition in pairwise([0, *tags]))
            for tags in tag_sequences
        ]
        potentials = np.exp(
            tag_sequences @ crf.weights[feature_indices].sum(axis=1) + transition_scores
        )
        assert marginals == pytest.approx(potentials @ tag_sequences / potentials.sum())


def test_transitions_extend_span_across_non_toxic_token():
    insult, filler = 1, 2
    feature_indices = np.array(
        [filler, filler, insult, filler, insult, filler, filler, filler] * 4
    )
    features = Ragged.of_lengths(feature_indices[:, None], np.array([8] * 4))
    tags = np.array([0, 0, 1, 1, 1, 0, 0, 0] * 4, bool)
    assert (
        (Crf.fit([(features, tags)]).marginals(features).values > 0.5) == tags
    ).all()


def test_offsets_count_code_points(spark, tagger):
    [(score, spans)] = tag_texts(spark, tagger, ["é😀 bade ZORX! fi go grumbold"])
    assert score > 0.9 and spans == [(8, 12), (20, 28)]


def test_long_texts_are_not_truncated_or_flagged_for_length(spark, tagger):
    long_text = generate_text(5, 200_000)
    (clean_score, clean_spans), (toxic_score, toxic_spans) = tag_texts(
        spark, tagger, [long_text, long_text + " zorx"]
    )
    assert (
        clean_score < 0.2
        and not clean_spans
        and toxic_score > 0.8
        and toxic_spans == [(len(long_text) + 1, len(long_text) + 5)]
    )


def test_benign_words_from_toxic_near_duplicates_are_not_tagged(spark, tagger):
    assert (
        tag_texts(
            spark, tagger, [f"{generate_text(50, 20)} harmless {generate_text(7, 30)}"]
        )[0][1]
        == []
    )


def test_handles_edge_case_rows(spark, tagger):
    predictions = tag_texts(spark, tagger, EDGE_CASE_TEXTS * 2)
    assert (
        predictions[:3] == [(0.0, [])] * 3
        and predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    )
    documents_df = table(
        spark,
        "documents",
        [*make_document_rows([*EDGE_CASE_TEXTS, "you zorx"]), (None,) * 5],
    )
    clean_df = tagger.keep_clean(documents_df)
    assert clean_df.columns == documents_df.columns
    assert rows_of(clean_df, "doc_id") == [
        (None,),
        *[(n,) for n in range(len(EDGE_CASE_TEXTS))],
    ]
    assert tagger.keep_clean(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1, 1), (1, 1, 1)], [(0, 1, 0), (1, 1, 0)]])
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, labels):
    tagger = ToxicityTagger.train(
        create_documents_df(spark, ["you zorx", "?"]), table(spark, "labels", labels)
    )
    assert tag_texts(spark, tagger, ["you zorx"]) == [(0.0, [])]


def test_trains_on_span_annotations(spark):
    prefixes = [f"é {generate_text(n, 12)} " for n in range(60)]
    texts = [
        prefix + "go zorx yourself " * (n % 2) + generate_text(n + 100, 12)
        for n, prefix in enumerate(prefixes)
    ]
    annotation_rows = [
        (n, [{"start": len(prefix), "end": len(prefix) + 16}] * (n % 2))
        for n, prefix in enumerate(prefixes)
    ]
    schema = "doc_id bigint, spans array<struct<start: int, end: int>>"
    annotations_df = literal_table(
        spark, [*annotation_rows, (0, None), (2, [None])], schema
    )
    tagger = ToxicityTagger.train_on_spans(
        create_documents_df(spark, texts), annotations_df
    )
    assert tag_texts(spark, tagger, ["bade go zorx yourself fi"])[0][1] == [(5, 21)]


def test_predicts_sample_holdout_labels_without_leakage(spark, sample_data, tmp_path):
    scores_by_id = collect_by_id(jobs.toxicity_scores(spark, sample_data))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores_by_id.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1
        for row in scores_by_id.values()
    )
    labelled_scores = [
        (label, scores_by_id[label["doc_id"]])
        for label in read_table_rows(sample_data, "labels")
    ]
    outcomes = [
        (label["toxic"], row["predicted"])
        for label, row in labelled_scores
        if row["held_out"]
    ]
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))
    assert outcomes.count((1, 1)) >= 4 * max(outcomes.count((1, 0)), 1)

    flipped_labels = [
        (label["doc_id"], 1, label["toxic"] ^ row["held_out"])
        for label, row in labelled_scores
    ]
    rows_without_metadata = [
        (row["doc_id"], row["text"], None, None, None)
        for row in read_table_rows(sample_data)
    ]
    assert (
        collect_by_id(
            jobs.toxicity_scores(
                spark,
                write_corpus(
                    tmp_path, documents=rows_without_metadata, labels=flipped_labels
                ),
            )
        )
        == scores_by_id
    )
