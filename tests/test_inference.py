"""Tests for word lists, custom models and end-to-end scoring. All messages and names are synthetic."""

import os
import sys
import time
from datetime import timedelta
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entloom import recognizers
from entloom.frames import literal_table
from entloom.functions.patterns import PAYMENT_RULES
from entloom.operators.inference import (
    ModelExtractor,
    RegexExtractor,
    WordListExtractor,
)
from entloom.operators.routing import RegistryLog
from entloom.plans import prediction
from entloom.sources.tables import read_table
from entloom.stores.predictions import PredictionStore
from entloom.stores.table_store import TableStore
from entloom.stores.telemetry import TelemetryStore
from tests.support import timestamp_at, get_final_plan, rows_of, fetch_sql_rows, table

phrases = st.text("ab1 é+\U0001f409", max_size=3)


def brute_force_spans(entries, text):
    def is_boundary(index):
        return not (
            0 <= index < len(text) and text[index].isascii() and text[index].isalnum()
        )

    spans, start = [], 0
    while start < len(text):
        candidates = [
            (-len(term), label, term)
            for term, label in entries
            if term and text.startswith(term, start) and is_boundary(start + len(term))
        ]
        if candidates and is_boundary(start - 1):
            _, label, term = min(candidates)
            spans.append((label, term, start, start + len(term)))
            start += len(term)
        else:
            start += 1
    return spans


@settings(max_examples=500, derandomize=True, database=None, deadline=None)
@given(
    st.lists(st.tuples(phrases, st.sampled_from(["ORG", "GPE", ""]))),
    st.lists(phrases).map("".join),
)
def test_word_list_matches_brute_force_scan(entries, text):
    word_list = recognizers.WordList(
        [{"term": term, "label": label} for term, label in entries]
    )
    assert word_list(text) == brute_force_spans(entries, text)


def texts(spark, rows):
    return literal_table(spark, rows, "input_text string, model string")


def test_word_list_spans_match_with_and_without_broadcast(spark, any_data):
    models_df = read_table(spark, any_data, "ner_models")
    requests_df = (
        read_table(spark, any_data, "predict_requests")
        .withColumnRenamed("text", "input_text")
        .dropna()
    )
    grouped_df = WordListExtractor(
        models_df, max_broadcast_bytes=-1, group_bytes=20_000
    ).extract(requests_df)
    broadcast_df = WordListExtractor(models_df).extract(requests_df)
    assert rows_of(grouped_df, "request_id", "output") == rows_of(
        broadcast_df, "request_id", "output"
    )


def test_broadcast_word_lists_avoid_shuffle(spark, odd_data):
    scored_df = WordListExtractor(read_table(spark, odd_data, "ner_models")).extract(
        texts(spark, [("Ada", "base")])
    )
    assert "Exchange" not in get_final_plan(scored_df)


def test_each_model_loads_once_and_latency_excludes_load_time(spark, tmp_path):
    log_path = tmp_path / "loads"

    def load_model(name):
        with open(log_path, "a") as log_file:
            log_file.write(name + "\n")
        time.sleep(1)
        return lambda text: time.sleep(0.02) or [(name, text, 0, len(text))]

    rows = [(f"text {n}", "ab"[n % 2]) for n in range(6)]
    scored_rows = rows_of(
        ModelExtractor(load_model, keep=1).extract(texts(spark, rows).coalesce(1))
    )
    assert [row[2] for row in scored_rows] == [
        [(model, text, 0, 6)] for text, model in rows
    ]
    assert all(20 <= row[3] < 1000 for row in scored_rows)
    assert sorted(log_path.read_text().split()) == ["a", "b"]


def test_model_extractor_accepts_spacy_style_documents(spark, odd_data):
    def load_model(name):
        entity_attrs = {"label_": name.upper(), "start_char": 0, "end_char": 1}
        return lambda text: SimpleNamespace(
            ents=[SimpleNamespace(text=text[:1], **entity_attrs)]
        )

    scored_df = prediction.model_inference(spark, odd_data, ModelExtractor(load_model))
    expected_sql = """
        SELECT DISTINCT request_id, upper(model) FROM predict_requests JOIN ner_models ON name = model
        WHERE text IS NOT NULL"""
    assert rows_of(scored_df, "request_id", "label") == fetch_sql_rows(
        expected_sql, odd_data
    )


def test_load_spacy_supports_packages_and_directories(monkeypatch, tmp_path):
    monkeypatch.setitem(sys.modules, "spacy", SimpleNamespace(load=str))
    assert (
        recognizers.load_spacy("tiny"),
        recognizers.load_spacy("own", tmp_path),
    ) == ("tiny", str(tmp_path / "own"))


def test_valid_and_rejected_requests_are_written_to_separate_partitions(
    spark, odd_data, tmp_path
):
    prediction.request_validate(spark, odd_data, tmp_path)
    store = TableStore(spark, tmp_path)
    assert set(rows_of(store.read("requests", ["valid"]), "reject_reason")) == {(None,)}
    assert set(rows_of(store.read("requests", ["rejected"]), "reject_reason")) == {
        ("missing_field",),
        ("empty_text",),
    }


REQUESTS = [
    (7, timestamp_at(1), " Pay Ada $45 ", "base"),
    (3, timestamp_at(2), "Hello", "idle"),
    (4, timestamp_at(3), "   ", "base"),
    (5, timestamp_at(4), "Ada", "never"),
]


@pytest.fixture
def score(spark, odd_data, tmp_path):
    def score_requests(rows, extractor=None) -> PredictionStore:
        store = PredictionStore(spark, tmp_path)
        store.score(
            table(spark, "predict_requests", rows),
            RegistryLog.read(spark, odd_data),
            extractor,
        )
        return store

    return score_requests


def test_scoring_saves_history_rejects_and_telemetry_without_text(score):
    store = score(REQUESTS * 2)
    assert rows_of(
        store.history.read(), "prediction_id", "input_text", "output", "model", "ts"
    ) == [
        ("1", "Pay Ada $45", [("PERSON", "Ada", 4, 7)], "base", timestamp_at(1)),
        ("2", "Hello", [], "idle", timestamp_at(2)),
    ]
    assert rows_of(store.rejects(), "request_id", "outcome") == [
        (4, "empty_text"),
        (5, "not_available"),
    ]
    runs_df = store.telemetry().read()
    assert rows_of(runs_df.where("latency_ms >= 0").drop("run_id", "latency_ms")) == [
        (
            "1",
            timestamp_at(1),
            "predict-base",
            "base",
            "9",
            "PERSON",
            1,
            11,
            "prediction",
            "entloom",
        ),
        (
            "2",
            timestamp_at(2),
            "predict-idle",
            "idle",
            "unknown",
            "none",
            0,
            5,
            "prediction",
            "entloom",
        ),
    ]


def test_scoring_deduplicates_requests_and_continues_id_sequence(score, tmp_path):
    log_path = tmp_path / "calls"

    def recognize(text):
        with open(log_path, "a") as log_file:
            log_file.write(text + "\n")
        return []

    extractor = ModelExtractor(lambda name: recognize)
    score(REQUESTS * 2, extractor)
    store = score([*REQUESTS, (1, timestamp_at(days=-3), "Late", "base")], extractor)
    assert rows_of(store.outcomes(), "request_id", "record_id") == [
        (1, "3"),
        (3, "2"),
        (4, None),
        (5, None),
        (7, "1"),
    ]
    assert sorted(log_path.read_text().splitlines()) == ["Hello", "Late", "Pay Ada $45"]
    assert rows_of(store.telemetry().read(), "prediction_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_telemetry_outage_preserves_predictions_and_backfills_on_next_run(
    score, monkeypatch, caplog
):
    def simulate_outage(*_):
        raise OSError("telemetry is down")

    with monkeypatch.context() as patch:
        patch.setattr(TelemetryStore, "catch_up", simulate_outage)
        assert score(REQUESTS).history.read().count() == 2
    assert "Telemetry was not written" in caplog.text
    assert score([(9, timestamp_at(9), "More", "base")]).telemetry().read().count() == 3


def test_expiry_does_not_duplicate_telemetry_for_retained_records(score):
    score(REQUESTS).history.expire(timedelta(seconds=1), timestamp_at(2))
    runs_df = score([(9, timestamp_at(9), "More", "base")]).telemetry().read()
    assert rows_of(runs_df, "prediction_id") == [("1",), ("2",), ("3",)]


def test_model_failure_commits_no_partial_results(score):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        score(REQUESTS, ModelExtractor(lambda name: lambda text: 1 / 0))
    outcomes_df = score(REQUESTS, RegexExtractor(PAYMENT_RULES)).outcomes().dropna()
    assert rows_of(outcomes_df, "record_id", "entity_labels") == [
        ("1", "MONEY"),
        ("2", "none"),
    ]


def test_crashed_tasks_are_retried_without_gaps_or_duplicates(
    score, as_if_large, tmp_path
):
    def recognize(text):
        crash_marker = tmp_path / f"died-at-{text}"
        if text.endswith("77") and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return []

    requests = [(n, timestamp_at(n * 3600), f"message-{n}", "idle") for n in range(150)]
    store = score(requests, ModelExtractor(lambda name: recognize))
    assert list(tmp_path.glob("died-at-*"))
    assert rows_of(store.outcomes(), "request_id", "record_id") == [
        (n, str(n + 1)) for n in range(150)
    ]
