"""Tests for appending, expiring, listing and exporting history. The messages and corrupt lines are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from entloom.operators.history import RECORD_FIELDS, filter_valid_records
from entloom.plans import history, history_sql
from entloom.sources.tables import read_table
from entloom.stores import history_files
from entloom.stores.history import HistoryStore
from entloom.stores.table_store import TableStore
from entloom.stores.telemetry import TelemetryStore
from tests.odd_tables import PREDICTION_HISTORY
from tests.support import timestamp_at, rows_of, fetch_sql_rows, table

WEEK = timedelta(days=7)


def append(spark, root, *texts, **time_offset):
    rows = [
        (
            None,
            text,
            [("ORG", text, 0, len(text))],
            "base",
            timestamp_at(n, **time_offset),
        )
        for n, text in enumerate(texts)
    ]
    HistoryStore(spark, root).append(table(spark, "prediction_history", rows), ["ts"])


def test_append_continues_id_sequence_without_rewriting_files(spark, tmp_path):
    append(spark, tmp_path, "alpha", "beta")
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    append(spark, tmp_path, "alpha")
    stored_rows = rows_of(
        HistoryStore(spark, tmp_path).read(), "prediction_id", "output"
    )
    assert stored_rows == [
        (str(n), [("ORG", text, 0, len(text))])
        for n, text in enumerate(["alpha", "beta", "alpha"], 1)
    ]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_history_append_is_idempotent(spark, odd_data, tmp_path):
    first_result = rows_of(history.history_append(spark, odd_data, tmp_path))
    assert rows_of(history.history_append(spark, odd_data, tmp_path)) == first_result


def test_concurrent_writers_get_distinct_consecutive_ids(spark, tmp_path):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda writer_id: append(
                    spark, tmp_path, *[f"{writer_id}-{n}" for n in range(25)]
                ),
                range(4),
            )
        )
    ids_by_text = dict(
        rows_of(HistoryStore(spark, tmp_path).read(), "input_text", "prediction_id")
    )
    assert sorted(map(int, ids_by_text.values())) == list(range(1, 101))


def test_expiry_preserves_id_sequence_and_lifetime_count(spark, tmp_path):
    append(spark, tmp_path, "alpha", "beta", days=-30)
    assert HistoryStore(spark, tmp_path).expire(WEEK, timestamp_at(0)).count() == 2
    assert rows_of(HistoryStore(spark, tmp_path).counts()) == [(2, 0, 0)]
    append(spark, tmp_path, "gamma")
    assert rows_of(HistoryStore(spark, tmp_path).read(), "prediction_id") == [("3",)]


def test_expiry_is_inclusive_idempotent_and_skips_newer_partitions(spark, tmp_path):
    store = HistoryStore(spark, tmp_path)
    store.initialize(table(spark, "prediction_history", PREDICTION_HISTORY))
    newer_partition_files = store.read(
        ["2025-03-02", "2025-03-03", "none"]
    ).inputFiles()
    expired_ids = {
        key for (key,) in rows_of(store.expire(WEEK, timestamp_at(0)), "prediction_id")
    }
    assert "14" in expired_ids and "12" not in expired_ids
    assert store.read().count() == len(PREDICTION_HISTORY) - len(expired_ids)
    assert set(newer_partition_files) < set(store.read().inputFiles())
    assert store.expire(WEEK, timestamp_at(0)).isEmpty()


@pytest.mark.parametrize("ttl_seconds", [0, -5])
def test_non_positive_ttl_retains_all_records(spark, odd_data, ttl_seconds):
    daily_counts = rows_of(
        history.history_retention(spark, odd_data, ttl_seconds=ttl_seconds)
    )
    assert (
        sum(row[1] for row in daily_counts),
        sum(row[2] for row in daily_counts),
    ) == (len(PREDICTION_HISTORY), 0)


def test_history_list_writes_sorted_rows_with_spans_and_skipped_count(
    spark, as_if_large, odd_data, tmp_path
):
    ids_newest_first = [
        row[1] for row in fetch_sql_rows(history_sql.NEWEST_FIRST, odd_data)
    ]
    listing_df = history.history_list(spark, odd_data, tmp_path, newest_first=False)
    assert [row[1] for row in rows_of(listing_df)] == ids_newest_first[::-1]

    saved_rows = [
        row
        for path in sorted(tmp_path.rglob("*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]
    assert [row["prediction_id"] for row in saved_rows] == ids_newest_first[::-1]
    assert len(saved_rows[0]["output"]) == 5
    assert TableStore(spark, tmp_path).state["skipped"] == len(
        PREDICTION_HISTORY
    ) - len(saved_rows)


def test_records_round_trip_through_files_and_exports(spark, any_data, tmp_path):
    records_df = read_table(spark, any_data, "prediction_history")
    columns = ("prediction_id", *RECORD_FIELDS)
    history_files.write_records(records_df, str(tmp_path / "lines"))
    history_files.export_records(records_df, str(tmp_path / "export"))
    imported = history_files.import_records(spark, str(tmp_path / "export"))

    assert rows_of(
        history_files.read_records(spark, str(tmp_path / "lines")), *columns
    ) == rows_of(records_df)
    assert (rows_of(imported.records, *columns), imported.skipped) == (
        rows_of(filter_valid_records(records_df)),
        0,
    )


def test_json_export_is_idempotent(spark, odd_data, tmp_path):
    first_result = rows_of(history.history_json(spark, odd_data, tmp_path))
    assert rows_of(history.history_json(spark, odd_data, tmp_path)) == first_result


def test_read_records_flags_corrupt_lines_without_failing(spark, tmp_path):
    valid_record = {
        "prediction_id": "1",
        "input_text": "a",
        "output": [],
        "model": "m",
        "ts": "2025-03-03T00:00:00+00:00",
    }
    overrides = [
        {},
        {"ts": "yesterday-ish"},
        {"output": 5},
        {"output": ["span"]},
        {"prediction_id": None},
    ]
    lines = [
        *[json.dumps(valid_record | override) for override in overrides],
        json.dumps(valid_record)[:-5],
        "<html>",
    ]
    (tmp_path / "records.json").write_text("\n".join(lines))
    errors_by_line = dict(
        rows_of(history_files.read_records(spark, str(tmp_path)), "line", "problem")
    )
    expected = [
        None,
        "missing_field",
        "missing_field",
        "bad_span",
        "missing_field",
        "bad_json",
        "bad_json",
    ]
    assert [errors_by_line[line] for line in lines] == expected


def test_import_skips_and_counts_malformed_records(spark, tmp_path):
    valid_record = {
        "prediction_id": "1",
        "input_text": "a",
        "model": "m",
        "output_json": "[]",
        "ts_text": timestamp_at(0).isoformat(),
    }
    overrides = [
        {},
        {"ts_text": "?"},
        {"output_json": "[{"},
        {"output_json": "{}"},
        {"output_json": '[{"label": "ORG"}]'},
    ]
    (tmp_path / "export.json").write_text(
        "\n".join(
            [*[json.dumps(valid_record | override) for override in overrides], "junk"]
        )
    )
    imported = history_files.import_records(spark, str(tmp_path))
    assert (rows_of(imported.records, "ts", "output"), imported.skipped) == (
        [(timestamp_at(0), [])],
        5,
    )


def test_scan_quarantines_malformed_records_with_raw_lines(spark, odd_data, tmp_path):
    scanned_rows = rows_of(history.history_scan(spark, odd_data, tmp_path))
    quarantined_rows = rows_of(TableStore(spark, tmp_path).read("quarantine"))
    assert [row[:2] for row in quarantined_rows] == [
        row[:2] for row in scanned_rows if row[1]
    ]
    assert all(
        json.loads(line)["prediction_id"] == key for key, _, line in quarantined_rows
    )


def test_backfill_preserves_record_timestamps_and_is_idempotent(
    spark, odd_data, tmp_path
):
    backfilled_ids = [
        row[0] for row in rows_of(history.telemetry_backfill(spark, odd_data, tmp_path))
    ]
    assert (
        backfilled_ids
        and history.telemetry_backfill(spark, odd_data, tmp_path).isEmpty()
    )
    runs_df = TelemetryStore(spark, tmp_path).read()
    timestamps_by_id = {row[0]: row[4] for row in PREDICTION_HISTORY}
    assert rows_of(runs_df, "prediction_id", "ts") == [
        (key, timestamps_by_id[key]) for key in backfilled_ids
    ]
    assert "input_text" not in runs_df.columns
