"""Tests for language identification, evaluated on held-out texts. The languages defined here are synthetic."""

import zlib

import numpy as np
import pytest

from entloom.llm import jobs
from entloom.llm.counters import count_slots
from entloom.llm.language import FtrlConfig, LanguageModel
from entloom.llm.sampling import balanced_sample, to_text_metadata
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import rows_of

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "sch ein ung ber keit ä ö".split(),
    "cc": "ка ро ны жи ле сто".split(),
}


@pytest.fixture(scope="module")
def training(spark):
    examples = [
        (generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(25)
    ]
    examples += [(None, "dd"), ("", "dd"), ("no label", None), examples[0]]
    return create_documents_df(spark, *map(list, zip(*examples, strict=True)))


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.train(training)


def identify_languages(spark, model, texts):
    return [
        prediction
        for _, prediction in rows_of(
            create_documents_df(spark, texts).select("doc_id", model.identify("text"))
        )
    ]


def test_holdout_predictions_are_accurate_and_calibrated(spark, sample_data):
    predictions = collect_by_id(jobs.language_predictions(spark, sample_data))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    holdout_pairs = [
        (row, predictions[row["doc_id"]])
        for row in read_table_rows(sample_data)
        if predictions[row["doc_id"]]["held_out"]
    ]
    accuracy = np.mean(
        [row["lang"] == prediction["lang_pred"] for row, prediction in holdout_pairs]
    )
    assert accuracy >= 0.97
    assert np.mean(
        [prediction["score"] for _, prediction in holdout_pairs]
    ) == pytest.approx(accuracy, abs=0.03)


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        identify_languages(spark, model, [None, "", " \n", "123 !? 😀"])
        == [("und", 0.0)] * 4
    )
    assert identify_languages(spark, model, []) == []


def test_prediction_uses_full_text_and_is_consistent_for_duplicates(spark, model):
    long_text = (
        generate_text(1, 20)
        + " "
        + generate_text(2, 150_000, SYLLABLES_BY_LANGUAGE["cc"])
    )
    predictions = identify_languages(
        spark, model, [long_text, "SCHEINUNG", "SCHEINUNG", "漢字"]
    )
    assert [lang for lang, _ in predictions[:3]] == ["cc", "bb", "bb"] and predictions[
        1
    ] == predictions[2]
    assert (
        predictions[3][0] in model.languages == list(SYLLABLES_BY_LANGUAGE)
        and predictions[3][1] < 0.6
    )


def test_l1_regularization_makes_model_sparse(spark, training, model):
    sparse_model = LanguageModel.train(training, optimiser=FtrlConfig(l1=1.0))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )
    assert (
        identify_languages(spark, sparse_model, [generate_text(99, 30)])[0][0] == "aa"
    )
    uniform_model = LanguageModel.train(training, optimiser=FtrlConfig(l1=1e6))
    assert identify_languages(spark, uniform_model, ["tie"]) == [
        ("aa", pytest.approx(1 / 3))
    ]


def test_trains_on_single_language_or_empty_input(spark):
    assert identify_languages(
        spark, LanguageModel.train(create_documents_df(spark, ["only this"])), ["x"]
    ) == [("en", 1.0)]
    assert identify_languages(
        spark, LanguageModel.train(create_documents_df(spark, [])), ["x"]
    ) == [("und", 0.0)]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    texts = (
        [generate_text(n, 10) for n in range(440)]
        + [generate_text(0, 10)] * 100
        + ["x" * 5000]
    )
    documents = create_documents_df(
        spark, texts, ["rare"] * 40 + ["common"] * 501
    ).selectExpr("text", "lang as label")

    def draw_sample(df, max_documents):
        return balanced_sample(df, to_text_metadata(df, "label"), max_documents, 4000)

    sample = draw_sample(documents, 40)
    assert (
        len(sample.rows) == 40
        and 12 <= sum(row["label"] == "rare" for row in sample.rows) <= 28
    )
    assert all(text.tobytes().decode() in texts for text in sample.texts)
    assert sample.rows == draw_sample(documents.repartition(7), 40).rows
    assert 3900 < len(draw_sample(documents, 1000).texts.values) <= 4000


def test_slot_counts_are_summed_across_tasks(spark):
    counts = count_slots(
        create_documents_df(spark, ["x" * (n % 3 * 1000) for n in range(30)]),
        lambda texts: texts.lengths,
        2001,
    )
    assert {slot: counts[slot] for slot in np.flatnonzero(counts)} == {
        0: 10,
        1000: 10,
        2000: 10,
    }
