"""Test model loading, scoring, listing and counting against shared persisted stores. All messages are synthetic."""

import re

import pytest

from entloom.plans import history, models, prediction, service
from entloom.stores.predictions import PredictionStore
from entloom.stores.registry import RegistryStore
from tests.odd_tables import NER_MODELS
from tests.support import timestamp_at, executed_plans, rows_of, write_input_tables


def test_load_then_predict_then_list_and_count(spark, tmp_path):
    store_dirs = {
        "registry_dir": str(tmp_path / "registry"),
        "predictions_dir": str(tmp_path / "predictions"),
    }
    calls_dir = write_input_tables(
        tmp_path / "calls",
        ner_models=NER_MODELS,
        model_calls=[(1, timestamp_at(5), "load", "late", "5.1")],
    )
    models.model_load(spark, calls_dir, store_dirs["registry_dir"])

    requests = [(n, timestamp_at(n), f" Message {n} ", "late") for n in (4, 5, 6)]
    data_dir = write_input_tables(
        tmp_path / "requests", ner_models=NER_MODELS, predict_requests=requests
    )
    outcomes_df = prediction.predict_batch(
        spark,
        data_dir,
        store_dirs["predictions_dir"],
        registry_dir=store_dirs["registry_dir"],
    )
    assert [row[:4] for row in rows_of(outcomes_df)] == [
        (4, "not_available", None, None),
        (5, "accepted", "1", "1"),
        (6, "accepted", "1", "2"),
    ]

    history_df = history.history_list(
        spark, data_dir, predictions_dir=store_dirs["predictions_dir"]
    )
    assert rows_of(history_df) == [
        (1, "2", "Message 6", "late", timestamp_at(6), 0, 2),
        (2, "1", "Message 5", "late", timestamp_at(5), 0, 2),
    ]
    assert rows_of(
        history.history_count(spark, data_dir, store_dirs["predictions_dir"])
    ) == [(2, 2, 2)]
    models_df = models.model_listing(spark, data_dir, store_dirs["registry_dir"]).drop(
        "run_id"
    )
    assert rows_of(models_df) == [("late", "1", "Production", True)]
    status = models.status_summary(spark, data_dir, **store_dirs).first()
    assert "late" in status.loaded_models.split(",") and status.total_predictions == 2


def test_replay_is_idempotent_and_independent_of_cutoff(spark, odd_data, tmp_path):
    def run_replay():
        return rows_of(
            service.service_replay(
                spark,
                odd_data,
                tmp_path,
                timestamp_at(10).isoformat(),
                service="payments",
            )
        )

    listing_rows = run_replay()
    assert listing_rows == rows_of(service.service_replay(spark, odd_data))
    written_paths = set(tmp_path.rglob("*"))
    assert run_replay() == listing_rows and set(tmp_path.rglob("*")) == written_paths

    runs_df = PredictionStore(spark, tmp_path).telemetry().read()
    assert rows_of(runs_df, "prediction_id", "service") == sorted(
        (row[1], "payments") for row in listing_rows if row[7]
    )
    assert set(
        rows_of(RegistryStore(spark, tmp_path / "registry").runs(), "service")
    ) == {("payments",)}


@pytest.mark.parametrize("log", ["short", "long"])
def test_scoring_shuffles_request_text_once(spark, odd_data, request, log):
    if log == "long":
        request.getfixturevalue("as_if_large")
    plans = []
    with executed_plans(plans.append):
        prediction.predict_batch(spark, odd_data).collect()
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", "\n".join(plans), re.MULTILINE
    )
    assert (
        sum(bool(re.search(r"text#|first#", columns)) for columns in exchange_inputs)
        == 1
    )
