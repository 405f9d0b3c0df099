"""Check that streaming jobs produce the same tables regardless of row order, batch boundaries and crashes."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, timestamp_millis

from entloom.operators.analytics import with_child_totals
from entloom.operators.catalog import ATTRIBUTES, KEY
from entloom.operators.routing import RegistryLog
from entloom.plans import prediction_sql, streams, streams_sql
from entloom.stores import seen
from entloom.stores.catalog import CatalogStore
from entloom.stores.predictions import PredictionStore
from entloom.stores.table_store import TableStore
from entloom.streaming import monitors, serving
from entloom.streaming.batches import read_file_stream, run_available_now
from entloom.streaming.catalog import merge_payloads
from tests.odd_tables import NER_MODELS, TABLES
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    rows_of,
    fetch_sql_rows,
    write_input_tables,
    write_rows,
)


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Return a runner that streams shuffled edge-case rows through a job with fault injection.

    The first batch is empty, the second crashes before a commit and the third crashes after one.
    """
    original_commit = TableStore.commit

    def crash_before_commit(*_, **__):
        raise OSError("crash")

    def crash_after_commit(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("crash")

    def run(job, *table_names) -> str:
        root = str(tmp_path / "store")
        shuffled_tables = {
            name: random.Random(4).sample(TABLES[name], len(TABLES[name]))
            for name in table_names
        }

        def run_stream():
            run_available_now(
                job(
                    *[
                        read_file_stream(spark, str(tmp_path / name), name)
                        for name in table_names
                    ],
                    root,
                )
            )

        batches = [
            (slice(0), None),
            (slice(0, None, 2), crash_before_commit),
            (slice(1, None, 2), crash_after_commit),
        ]
        for batch_index, (row_slice, failing_commit) in enumerate(batches):
            for name, rows in shuffled_tables.items():
                write_rows(
                    tmp_path / name / f"{batch_index}.parquet", name, rows[row_slice]
                )
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crash"
                ):
                    patch.setattr(TableStore, "commit", failing_commit)
                    run_stream()
            run_stream()
        return root

    return run


def test_catalog(spark, odd_data, run_roughly):
    store = CatalogStore(spark, run_roughly(merge_payloads, "raw_payloads"))
    total_cols = ("num_types", "num_abilities", "total_strength")
    creatures_df = with_child_totals(store.read(), *total_cols).select(
        KEY, "fetched_at", *ATTRIBUTES, *total_cols
    )
    assert_matches_sql(creatures_df, streams_sql.CURRENT_CREATURES, odd_data)
    assert store.quarantine().where("payload = '<html></html>'").count() == 1


def test_model_states(spark, odd_data, run_roughly):
    log = RegistryLog.read(spark, odd_data)
    root = run_roughly(
        partial(serving.track_models, models=log.models, versions=log.versions),
        "model_calls",
    )
    assert_matches_sql(
        TableStore(spark, root).read(serving.MODEL_STATES),
        streams_sql.MODEL_STATES,
        odd_data,
    )


def test_request_rates(spark, odd_data, run_roughly):
    root = run_roughly(monitors.count_requests, "predict_requests")
    assert_matches_sql(
        TableStore(spark, root).read(monitors.HOURLY_REQUESTS),
        streams_sql.HOURLY_REQUESTS,
        odd_data,
    )


def test_latency_windows(spark, odd_data, run_roughly):
    root = run_roughly(monitors.watch_latency, "prediction_runs")
    assert_matches_sql(
        TableStore(spark, root).read(monitors.LATENCY_WINDOWS),
        streams_sql.LATENCY_WINDOWS,
        odd_data,
    )


def test_only_runs_beyond_allowed_lateness_are_dropped(spark, tmp_path):
    for batch_index, timestamps in enumerate(
        [
            [timestamp_at(0)],
            [timestamp_at(1)],
            [timestamp_at(hours=-5), timestamp_at(days=-9)],
        ]
    ):
        runs = [
            (f"{batch_index}-{ts}", ts, "predict-base", "base", "1", "none", 0, 5.0, 9)
            for ts in timestamps
        ]
        write_rows(
            tmp_path / "inbox" / f"{batch_index}.parquet", "prediction_runs", runs
        )
        stream_df = read_file_stream(spark, str(tmp_path / "inbox"), "prediction_runs")
        run_available_now(
            monitors.watch_latency(
                stream_df, str(tmp_path / "out"), "1 day", slide="60 minutes"
            )
        )
    windows_df = TableStore(spark, tmp_path / "out").read(monitors.LATENCY_WINDOWS)
    assert rows_of(windows_df, "window_start", "runs") == [
        (timestamp_at(hours=-5), 1),
        (timestamp_at(0), 2),
    ]


def test_traces(spark, odd_data, run_roughly):
    root = run_roughly(
        monitors.trace_predictions, "prediction_history", "prediction_runs"
    )
    assert_matches_sql(
        TableStore(spark, root).read(monitors.TRACES), streams_sql.TRACES, odd_data
    )


def test_entity_index(spark, odd_data, run_roughly):
    root = run_roughly(monitors.index_entities, "prediction_history")
    assert_matches_sql(
        TableStore(spark, root).read(monitors.ENTITIES),
        streams_sql.ENTITY_INDEX,
        odd_data,
    )


def assert_matches_batch_results(outcomes_df, data_dir):
    expected_sql = f"SELECT * EXCLUDE (record_id, input_length) FROM ({prediction_sql.REQUEST_OUTCOMES})"
    assert_matches_sql(
        outcomes_df.drop("record_id", "input_length"), expected_sql, data_dir
    )


def test_predictions(spark, odd_data, run_roughly):
    job = partial(
        serving.score_requests,
        read_log=lambda session: RegistryLog.read(session, odd_data),
    )
    store = PredictionStore(spark, run_roughly(job, "predict_requests"))
    assert_matches_batch_results(store.outcomes(), odd_data)
    ids = rows_of(store.history.read(), "prediction_id")
    assert sorted(int(key) for (key,) in ids) == list(range(1, len(ids) + 1))
    assert rows_of(store.telemetry().read(), "prediction_id") == ids


def test_prediction_stream_assigns_same_ids_as_batch_job(spark, any_data):
    outcomes_df = streams.predict_stream(spark, any_data)
    assert_matches_batch_results(outcomes_df, any_data)
    batch_job_ids = fetch_sql_rows(
        f"SELECT record_id FROM ({prediction_sql.REQUEST_OUTCOMES})", any_data
    )
    assert rows_of(outcomes_df, "record_id") == batch_job_ids


def test_running_stream_picks_up_registry_changes(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "data", ner_models=NER_MODELS)
    source_dir = tmp_path / "inbox"
    write_rows(
        source_dir / "1.parquet",
        "predict_requests",
        [(1, timestamp_at(1), "Bo", "late")],
    )
    requests_df = read_file_stream(spark, str(source_dir), "predict_requests")
    read_log = partial(RegistryLog.read, data_dir=data_dir)
    query = serving.score_requests(requests_df, str(tmp_path / "out"), read_log).start()
    try:
        query.processAllAvailable()
        write_input_tables(
            tmp_path / "data",
            ner_models=NER_MODELS,
            model_calls=[(1, timestamp_at(2), "load", "late", "5.1")],
        )
        write_rows(
            tmp_path / "2.parquet",
            "predict_requests",
            [(2, timestamp_at(3), "Bo", "late")],
        )
        (tmp_path / "2.parquet").rename(source_dir / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    outcomes = rows_of(
        PredictionStore(spark, tmp_path / "out").outcomes(),
        "request_id",
        "outcome",
        "model_version",
    )
    assert outcomes == [(1, "not_available", None), (2, "accepted", "1")]


def test_stream_limits_batch_size_and_processes_only_new_files_on_restart(
    spark, tmp_path
):
    def write_history_file(file_index, *names):
        record = (
            str(file_index),
            "text",
            [("ORG", name, 0, 1) for name in names],
            "base",
            timestamp_at(file_index),
        )
        write_rows(
            tmp_path / "in" / "prediction_history.parquet" / f"{file_index}.parquet",
            "prediction_history",
            [record],
        )

    def run_index_stream():
        return rows_of(
            streams.entity_index_stream(
                spark, tmp_path / "in", tmp_path / "out", max_batch_bytes=1
            )
        )

    firms = [f"Firm {n:03d}" for n in range(200)]
    for file_index in (1, 2):
        write_history_file(file_index, *firms)
    assert (
        run_index_stream()
        == run_index_stream()
        == [("ORG", firm, 2, 2, timestamp_at(1), timestamp_at(2)) for firm in firms]
    )
    write_history_file(0, firms[0], firms[0])
    assert run_index_stream()[:2] == [
        ("ORG", firms[0], 4, 3, timestamp_at(0), timestamp_at(2)),
        ("ORG", firms[1], 2, 2, timestamp_at(1), timestamp_at(2)),
    ]
    buckets = TableStore(spark, tmp_path / "out").partitions(monitors.ENTITIES)
    assert sorted(buckets.values()) == [[2, 2]] * 7 + [[3, 3]]


def test_read_seen_keys_prunes_scan_to_requested_minutes(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    start_seconds = int(timestamp_at(0).timestamp())
    four_days_df = spark.range(4 * 864_000).withColumn(
        "ts", timestamp_millis(1000 * start_seconds + 100 * col("id"))
    )
    store.commit(seen.append_seen_keys("keys", four_days_df))

    seen_keys_df = seen.read_seen_keys(
        store, "keys", [start_seconds // 60 + 700, start_seconds // 60 + 3 * 1440 + 9]
    ).select("id")
    assert sorted(key for (key,) in seen_keys_df.collect()) == [
        *range(420_000, 420_600),
        *range(2_597_400, 2_598_000),
    ]
    scan = seen_keys_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 864_000 / 10

    sparse_minutes = range(0, 4 * 1440, 29)
    sparse_keys_df = seen.read_seen_keys(
        store,
        "keys",
        [start_seconds // 60 + minute for minute in sparse_minutes],
        reach=100_000,
    )
    assert (
        sparse_keys_df.where("(id + 1) % (29 * 600) < 602").count()
        == 602 * len(sparse_minutes) - 1
    )
