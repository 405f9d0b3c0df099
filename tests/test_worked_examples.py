"""Test jobs on small inputs against hand-computed results. All names and messages are synthetic."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from entloom.plans import (
    analysis,
    checks,
    entities,
    history,
    ingestion,
    models,
    monitoring,
    normalization,
    prediction,
    streams,
)
from tests.odd_tables import API, detail_url
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_creature_json,
    make_page_json,
    rows_of,
    find_spans,
    write_input_tables,
)

DAY = date(2025, 3, 3)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
PAYMENT = "Ada pays Bo $1,200.50"
TRANSFER = "Ada and Bo at Acme"


def make_response_row(url, attempt, status, body, elapsed_ms=None):
    return url, attempt, status, body, elapsed_ms, timestamp_at(hours=attempt - 1)


def run(run_id, version, labels, latency_ms, text_length, num_entities=None):
    return (
        run_id,
        timestamp_at(0),
        "predict-a",
        "a",
        version,
        labels,
        num_entities,
        latency_ms,
        text_length,
    )


TABLES = {
    "api_responses": [
        make_response_row(
            f"{API}/a?offset=0",
            1,
            200,
            make_page_json([detail_url(1), detail_url(2)], f"{API}/a?p=2"),
            10,
        ),
        make_response_row(
            f"{API}/a?p=2", 1, 200, make_page_json([detail_url(3), detail_url(1)]), 30
        ),
        make_response_row(detail_url(1), 1, 200, make_creature_json(1)),
        make_response_row(detail_url(2), 1, None, None),
        make_response_row(detail_url(2), 2, 200, make_creature_json(2), 5),
        make_response_row(detail_url(3), 1, 200, "<html>"),
        make_response_row(detail_url(3), 2, 404, "{}"),
    ],
    "raw_payloads": [
        (
            detail_url(1),
            make_creature_json(1, "ash", ("fire",), (10,), ()),
            timestamp_at(1),
        ),
        (
            detail_url(1),
            make_creature_json(1, "ash", ("rock",), (4, 6), ()),
            timestamp_at(2),
        ),
        (
            detail_url(1),
            make_creature_json(1, "ash", ("fire", "wind"), (300, 250), ("glow",)),
            timestamp_at(3),
        ),
        (detail_url(9), "[]", timestamp_at(4)),
    ],
    "creature": [
        (1, "ash", 1, 1, 10),
        (2, "gal'el-2b", 1, 1, 20),
        (3, "cub", 1, 1, None),
        (3, "pup", 1, 1, None),
    ],
    "creature_type": [
        (1, "fire"),
        (1, "rock"),
        (2, "fire"),
        (2, "tide"),
        (3, "tide"),
        (3, None),
    ],
    "creature_stats": [
        (1, "vigor", 300),
        (1, "might", 200),
        (2, "vigor", 100),
        (3, "vigor", 150),
        (3, "vigor", 150),
    ],
    "creature_ability": [
        (1, "glow", False),
        (1, "hot-foot", True),
        (2, "hot-foot", False),
        (3, "glow", True),
        (8, "hot-foot", False),
    ],
    "ner_models": [("a", True, [{"term": "Ada", "label": "PERSON"}]), ("b", False, [])],
    "model_versions": [
        ("a", 1, "Production", "run-1", None, 0),
        ("a", 2, "Staging", "run-2", None, 0),
    ],
    "model_calls": [
        (1, timestamp_at(10), "delete", "b", None),
        (2, timestamp_at(20), "load", "b", "5.1"),
        (3, timestamp_at(30), "delete", "a", None),
        (4, timestamp_at(40), "load", "c", "5.1"),
    ],
    "predict_requests": [
        (1, timestamp_at(19), "Hi", "b"),
        (2, timestamp_at(20), " Hi ", "b"),
        (2, timestamp_at(20), " Hi ", "b"),
        (3, timestamp_at(29), "Ada owes $5", "a"),
        (4, timestamp_at(30), "Ada", "a"),
        (5, timestamp_at(31), " ", "c"),
    ],
    "prediction_history": [
        (
            "7",
            PAYMENT,
            find_spans(PAYMENT, PERSON="Ada|Bo", MONEY="$1,200.50"),
            "a",
            timestamp_at(1),
        ),
        ("8", PAYMENT, find_spans(PAYMENT, PERSON="Ada"), "b", timestamp_at(2)),
        (
            "10",
            TRANSFER,
            find_spans(TRANSFER, PERSON="Ada|Bo", ORG="Acme"),
            "a",
            timestamp_at(2),
        ),
        (
            "12",
            "abc",
            [
                ("X", "bc", 1, 3),
                ("X", "c", 2, 3),
                ("X", "b", 0, 1),
                ("X", "c", 2, 4),
                None,
            ],
            None,
            None,
        ),
    ],
    "prediction_runs": [
        run("r1", "2", "ORG,ORG,GPE", 3.0, 1, 3),
        run("r2", "2", "GPE", 7.0, 3, 1),
        run("r3", "2", "none", 43.0, len(PAYMENT)),
        run("r4", "10", "ORG,ORG,ORG,DATE", None, 9, 4),
    ],
}

EXPECTED = {
    ingestion.crawl_coverage: [(f"{API}/a?offset=0", 3, 1, 1, 1)],
    ingestion.fetch_health_hourly: [
        (timestamp_at(0), 5, 0, 1, 0, 1, 20.0),
        (timestamp_at(hours=1), 2, 2, 0, 1, 0, 5.0),
    ],
    ingestion.paged_scan: [
        (f"{API}/a?offset=0", position, page_number, detail_url(creature_id))
        for position, page_number, creature_id in [
            (1, 1, 1),
            (2, 1, 2),
            (3, 2, 3),
            (4, 2, 1),
        ]
    ],
    ingestion.catalog_crawl: [
        (detail_url(1), make_creature_json(1), None),
        (detail_url(2), None, "no_response"),
        (detail_url(3), None, "invalid_json"),
    ],
    normalization.explode_types: [(1, "fire"), (1, "fire"), (1, "rock"), (1, "wind")],
    normalization.explode_stats: [
        (1, "might", 6),
        (1, "might", 250),
        (1, "vigor", 4),
        (1, "vigor", 10),
        (1, "vigor", 300),
    ],
    normalization.json_parse: [
        *[
            (detail_url(1), timestamp_at(second), 1, "ash", 7, 69, 64)
            for second in (1, 2, 3)
        ],
        (detail_url(9), timestamp_at(4), *[None] * 5),
    ],
    normalization.normalize_strict: [
        (detail_url(1), timestamp_at(1), 1, None, 1, 1, 0),
        (detail_url(1), timestamp_at(2), 1, None, 1, 2, 0),
        (detail_url(1), timestamp_at(3), 1, None, 2, 2, 1),
        (detail_url(9), timestamp_at(4), 9, "bad_json", 0, 0, 0),
    ],
    normalization.payload_field_profile: [
        ("abilities", "array", 3, timestamp_at(1), timestamp_at(3), True),
        ("base_experience", "number", 3, timestamp_at(1), timestamp_at(3), True),
        ("height", "number", 3, timestamp_at(1), timestamp_at(3), True),
        ("id", "number", 3, timestamp_at(1), timestamp_at(3), True),
        ("name", "string", 3, timestamp_at(1), timestamp_at(3), True),
        ("stats", "array", 3, timestamp_at(1), timestamp_at(3), True),
        ("types", "array", 3, timestamp_at(1), timestamp_at(3), True),
        ("weight", "number", 3, timestamp_at(1), timestamp_at(3), True),
    ],
    normalization.explode_abilities: [(1, "glow", False)],
    normalization.url_id: [(detail_url(1), 1), (detail_url(9), 9)],
    normalization.catalog_changes: [
        (1, "ability", "hot-foot", 1, "removed"),
        (1, "stat", "might", 200, "removed"),
        (1, "stat", "might", 250, "added"),
        (1, "type", "rock", None, "removed"),
        (1, "type", "wind", None, "added"),
    ],
    normalization.creature_revisions: [
        (1, 1, "ash", 7, 69, 64, 10, timestamp_at(1), timestamp_at(3), 2),
        (1, 2, "ash", 7, 69, 64, 550, timestamp_at(3), None, 1),
    ],
    normalization.catalog_upsert: [
        (1, "ash", 7, 69, 64, "updated", 2, 1, 550),
        (2, "gal'el-2b", 1, 1, 20, "kept", 2, 1, 100),
        (3, "cub", 1, 1, None, "kept", 2, 1, 300),
        (3, "pup", 1, 1, None, "kept", 2, 1, 300),
    ],
    checks.check_not_null: [("creature_type", 3, None)],
    checks.check_foreign_key: [("creature_ability", 8, 1)],
    checks.check_group_size: [(1, 2), (2, 1), (3, 2)],
    checks.check_unique_keys: [
        ("creature", 3, "", 2, 2),
        ("creature_stats", 3, "vigor", 2, 1),
    ],
    checks.quality_report: [
        ("creature_id_not_null", 0, "SUCCESS"),
        ("six_stats", 3, "FAIL"),
        ("type_has_creature", 0, "SUCCESS"),
        ("type_key_not_null", 1, "FAIL"),
    ],
    analysis.total_strength: [(1, 500, 300.0), (2, 100, 300.0), (3, 300, 300.0)],
    analysis.multi_type_above_avg: [(1, 500, 2)],
    analysis.multi_type_flag: [(1, 2, True), (2, 2, True), (3, 1, False)],
    analysis.top_strength: [(1, 1, "ash", 2, 500)],
    analysis.versatility_score: [
        (1, "ash", 2, 2, 500, 11.0),
        (2, "gal'el-2b", 2, 1, 100, 6.0),
        (3, "cub", 1, 1, 300, 6.0),
        (3, "pup", 1, 1, 300, 6.0),
    ],
    analysis.top_versatile: [
        (1, 1, "ash", 2, 2, 500, 11.0, 4, 2.0, 5.0),
        (2, 2, "gal'el-2b", 2, 1, 100, 6.0, 4, 1.0, 1.0),
        (3, 3, "cub", 1, 1, 300, 6.0, 2, 1.0, 3.0),
        (4, 3, "pup", 1, 1, 300, 6.0, 2, 1.0, 3.0),
    ],
    analysis.table_preview: [
        (table_name, position, *row)
        for table_name, rows in [
            ("creature", [(1, "ash"), (2, "gal'el-2b"), (3, "cub"), (3, "pup")]),
            (
                "creature_ability",
                [
                    (1, "glow"),
                    (1, "hot-foot"),
                    (2, "hot-foot"),
                    (3, "glow"),
                    (8, "hot-foot"),
                ],
            ),
            (
                "creature_stats",
                [(1, "might"), (1, "vigor"), (2, "vigor"), (3, "vigor"), (3, "vigor")],
            ),
            (
                "creature_type",
                [(1, "fire"), (1, "rock"), (2, "fire"), (2, "tide"), (3, "tide")],
            ),
        ]
        for position, row in enumerate(rows, 1)
    ],
    analysis.exclusive_abilities: [(1, "hot-foot")],
    analysis.top_exclusive_abilities: [(1, "hot-foot", 3)],
    analysis.ability_labeled: [
        (1, "glow", False, True, True),
        (1, "hot-foot", True, True, False),
        (2, "hot-foot", False, True, False),
        (3, "glow", True, False, True),
    ],
    analysis.sql_views: [
        ("fire", 2, 300.0, 500, 2),
        ("rock", 1, 500.0, 500, 2),
        ("tide", 2, 200.0, 300, 2),
    ],
    analysis.stat_matrix: [
        (1, 300, 200, *[None] * 4),
        (2, 100, *[None] * 5),
        (3, 150, *[None] * 5),
    ],
    analysis.top_versatile_per_type: [
        ("fire", 1, 1, "ash", 11.0),
        ("fire", 2, 2, "gal'el-2b", 6.0),
        ("rock", 1, 1, "ash", 11.0),
        ("tide", 1, 2, "gal'el-2b", 6.0),
        ("tide", 2, 3, "cub", 6.0),
    ],
    analysis.display_labels: [
        ("ability", "glow", "Glow"),
        ("ability", "hot-foot", "Hot Foot"),
        ("creature", "ash", "Ash"),
        ("creature", "cub", "Cub"),
        ("creature", "gal'el-2b", "Gal'El-2B"),
        ("creature", "pup", "Pup"),
    ],
    models.model_delete: [(1, "b", "not_found", 0), (3, "a", "archived", 2)],
    models.registry_active: [
        ("a", "1", "Production", "run-1", None, "1970-01-01T00:00:00+00:00")
    ],
    models.registry_apply: [
        ("a", 1, "Archived", EPOCH, None),
        ("a", 2, "Archived", EPOCH, None),
        ("b", 1, "Production", timestamp_at(20), "5.1"),
    ],
    models.status_summary: [("b", 1, 4)],
    models.model_availability: [
        ("a", 1, "loaded", None, timestamp_at(30)),
        ("a", 2, "deleted", timestamp_at(30), None),
        ("b", 1, "not_installed", None, timestamp_at(20)),
        ("b", 2, "loaded", timestamp_at(20), None),
    ],
    prediction.model_allowlist: [
        ("load", "c", 1, timestamp_at(40), timestamp_at(40)),
        ("predict", "c", 1, timestamp_at(31), timestamp_at(31)),
    ],
    prediction.model_gate: [
        (1, "b", "not_available"),
        (2, "b", "accepted"),
        (3, "a", "accepted"),
        (4, "a", "deleted"),
        (5, "c", "unsupported"),
    ],
    prediction.version_lookup: [
        (1, "b", "unknown"),
        (2, "b", "1"),
        (3, "a", "1"),
        (4, "a", "2"),
        (5, "c", "unknown"),
    ],
    prediction.extract_spans: [(3, 9, 11, "MONEY", "$5")],
    prediction.model_inference: [
        (3, 0, 3, "PERSON", "Ada"),
        (4, 0, 3, "PERSON", "Ada"),
    ],
    prediction.predict_batch: [
        (1, "not_available", *[None] * 5),
        (2, "accepted", "1", "13", 0, "none", 2),
        (3, "accepted", "1", "14", 1, "PERSON", 11),
        (4, "deleted", *[None] * 5),
        (5, "empty_text", *[None] * 5),
    ],
    prediction.request_usage_rollup: [
        ("all", None, None, 5, 1, 18, 3),
        ("day", "a", DAY, 2, 0, 14, 2),
        ("day", "b", DAY, 2, 0, 4, 1),
        ("day", "c", DAY, 1, 1, 0, 0),
        ("model", "a", None, 2, 0, 14, 2),
        ("model", "b", None, 2, 0, 4, 1),
        ("model", "c", None, 1, 1, 0, 0),
    ],
    history.history_count: [(12, 4, 3)],
    history.history_list: [
        (1, "10", TRANSFER, "a", timestamp_at(2), 3, 3),
        (2, "8", PAYMENT, "b", timestamp_at(2), 1, 3),
        (3, "7", PAYMENT, "a", timestamp_at(1), 3, 3),
    ],
    history.span_audit: [
        ("12", 1, "out_of_order"),
        ("12", 2, "text_mismatch"),
        ("12", 3, "out_of_range"),
        ("12", 4, "null_field"),
    ],
    history.telemetry_backfill: [
        ("10", "predict-a", "a", "PERSON,PERSON,ORG", 3, 18),
        ("8", "predict-b", "b", "PERSON", 1, 21),
    ],
    entities.payment_fields: [
        ("7", "$1,200.50", Decimal("1200.50"), "USD", "Ada", None)
    ],
    entities.label_distribution: [
        (DAY, "a", "MONEY", 1, 1, 1 / 6),
        (DAY, "a", "ORG", 1, 1, 1 / 6),
        (DAY, "a", "PERSON", 4, 2, 4 / 6),
        (DAY, "b", "PERSON", 1, 1, 1.0),
    ],
    entities.top_entities: [
        ("MONEY", 1, "$1,200.50", 1, 1),
        ("ORG", 1, "Acme", 1, 1),
        ("PERSON", 1, "Ada", 3, 3),
        ("PERSON", 2, "Bo", 2, 2),
        ("X", 1, "b", 1, 1),
        ("X", 2, "bc", 1, 1),
        ("X", 3, "c", 1, 2),
    ],
    entities.entity_comentions: [("PERSON", "Ada", "PERSON", "Bo", 2, 2 / 3)],
    # Acme receives a third of the other entities' scores, so its PageRank converges to s = 0.05 + 0.85 * (1 - s) / 3.
    entities.entity_rank: [
        ("ORG", "Acme", 2, 20 / 77),
        ("PERSON", "Ada", 2, 57 / 154),
        ("PERSON", "Bo", 2, 57 / 154),
    ],
    entities.model_agreement: [("a", "b", 1, 0, 0.5)],
    entities.history_rescore: [
        ("a", "MONEY", 1, 0, 0, None, 0.0),
        ("a", "ORG", 1, 0, 0, None, 0.0),
        ("a", "PERSON", 4, 2, 2, 1.0, 0.5),
        ("b", "PERSON", 1, 0, 0, None, 0.0),
    ],
    monitoring.latency_by_version: [
        ("a", "10", 1, 0, None, None, None, None, 4.0),
        ("a", "2", 3, 3, 53 / 3, 7.0, 43.0, 43.0, 2.0),
    ],
    monitoring.latency_regression: [("a", 3, 1.0, 2.0, 0.0)],
    monitoring.label_drift: [("a", 2, 4, None, None), ("a", 10, 4, 2, 0.5)],
    streams.catalog_stream: [(1, timestamp_at(3), "ash", 7, 69, 64, 2, 1, 550)],
    streams.registry_stream: [
        ("a", "deleted", 2, 0, 1, timestamp_at(30)),
        ("b", "loaded", 1, 1, 1, timestamp_at(20)),
    ],
    streams.request_rate_stream: [
        (timestamp_at(0), "a", 2, 0),
        (timestamp_at(0), "b", 2, 0),
        (timestamp_at(0), "c", 1, 1),
    ],
    streams.latency_window_stream: [
        (timestamp_at(minutes=start), "a", 3, 0, 53 / 3, 43.0)
        for start in (-45, -30, -15, 0)
    ],
    streams.history_run_match_stream: [("7", "r3", "2", 43.0)],
}


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("few"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, few_rows, job):
    assert_same_rows(rows_of(job(spark, few_rows)), EXPECTED[job])


def test_ability_pairs_require_three_shared_creatures(spark, tmp_path):
    creatures_by_ability = {
        "glow": (1, 1, 2, 3, 4),
        "mist": (1, 2, 3),
        "roar": (1, 2, 5, 6, None),
    }
    rows = [
        (creature, ability, False)
        for ability, creatures in creatures_by_ability.items()
        for creature in creatures
    ]
    pairs_df = analysis.ability_pairs(
        spark, write_input_tables(tmp_path, creature_ability=rows)
    )
    assert rows_of(pairs_df) == [("glow", "mist", 3, 3 * 6 / (4 * 3))]


def test_extracts_contact_spans_from_stripped_documents(spark, tmp_path):
    rows = [
        (1, "\u2003😀 1.2.3.4@x.example 10.0.0.1234 555-01234"),
        (2, None),
        (3, "a@b"),
    ]
    assert rows_of(
        prediction.extract_document_spans(
            spark, write_input_tables(tmp_path, documents=rows)
        )
    ) == [
        (1, 2, 19, "EMAIL", "1.2.3.4@x.example"),
        (1, 20, 30, "IP", "10.0.0.123"),
        (1, 32, 40, "PHONE", "555-0123"),
    ]
