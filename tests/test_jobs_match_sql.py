"""Check that every job with an exact result matches its reference SQL and uses scalable physical plans."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from entloom.plans import (
    analysis,
    analysis_sql,
    checks,
    checks_sql,
    entities,
    entities_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    normalization,
    normalization_sql,
    prediction,
    prediction_sql,
    service,
    service_sql,
    streams,
    streams_sql,
)
from tests.support import LARGE_DATA_CONF, assert_matches_sql, executed_plans, settings

SQL_BY_JOB = {
    ingestion.paged_scan: ingestion_sql.LISTED_URLS,
    ingestion.url_fetch: ingestion_sql.FIRST_ATTEMPTS,
    ingestion.url_fetch_retry: ingestion_sql.RETRIED_FETCHES,
    ingestion.crawl_coverage: ingestion_sql.LISTING_COVERAGE,
    ingestion.fetch_health_hourly: ingestion_sql.HOURLY_HEALTH,
    ingestion.catalog_crawl: ingestion_sql.CRAWLED_DOCUMENTS,
    ingestion.catalog_build: ingestion_sql.BUILT_TABLE_SIZES,
    ingestion.catalog_report: ingestion_sql.CATALOG_ANSWERS,
    ingestion.catalog_refresh: ingestion_sql.REFRESHED_DOCUMENTS,
    normalization.json_parse: normalization_sql.PARSED_PARENTS,
    normalization.entity_table: normalization_sql.CREATURE_ROWS,
    normalization.explode_types: normalization_sql.TYPE_ROWS,
    normalization.explode_stats: normalization_sql.STAT_ROWS,
    normalization.explode_abilities: normalization_sql.ABILITY_ROWS,
    normalization.url_id: normalization_sql.URL_KEYS,
    normalization.payload_field_profile: normalization_sql.FIELD_PROFILE,
    normalization.normalize_strict: normalization_sql.STRICT_VALIDATION_RESULTS,
    normalization.catalog_publish_gated: normalization_sql.GATED_PUBLICATION,
    normalization.catalog_upsert: normalization_sql.MERGED_CREATURES,
    normalization.catalog_changes: normalization_sql.CHANGED_FACTS,
    normalization.creature_revisions: normalization_sql.REVISION_PERIODS,
    checks.check_not_null: checks_sql.NULL_KEYS,
    checks.check_foreign_key: checks_sql.ORPHANS,
    checks.check_group_size: checks_sql.WRONG_STAT_COUNTS,
    checks.check_unique_keys: checks_sql.DUPLICATE_KEYS,
    checks.quality_report: checks_sql.CHECK_REPORT,
    analysis.sql_views: analysis_sql.TYPE_SUMMARY,
    analysis.table_overwrite: analysis_sql.TABLE_SIZES,
    analysis.table_preview: analysis_sql.FIRST_ROWS,
    analysis.display_labels: analysis_sql.DISPLAY_LABELS,
    analysis.total_strength: analysis_sql.STRENGTHS,
    analysis.avg_strength: analysis_sql.MEAN_STRENGTH,
    analysis.type_count: analysis_sql.TYPE_COUNTS,
    analysis.ability_count: analysis_sql.ABILITY_COUNTS,
    analysis.multi_type_flag: analysis_sql.MULTI_TYPE_FLAGS,
    analysis.multi_type_above_avg: analysis_sql.STRONG_MULTI_TYPES,
    analysis.name_lookup: analysis_sql.NAMED_STRONG_MULTI_TYPES,
    analysis.top_strength: analysis_sql.STRONGEST,
    analysis.ability_labeled: analysis_sql.LABELLED_ABILITIES,
    analysis.single_type_abilities: analysis_sql.SINGLE_TYPE_ABILITIES,
    analysis.exclusive_abilities: analysis_sql.EXCLUSIVE_ABILITIES,
    analysis.ability_holders: analysis_sql.EXCLUSIVE_HOLDERS,
    analysis.top_exclusive_abilities: analysis_sql.TOP_EXCLUSIVE_ABILITIES,
    analysis.answer_counts: analysis_sql.SUMMARY_METRICS,
    analysis.ability_pairs: analysis_sql.ABILITY_PAIRS,
    analysis.entity_profile: analysis_sql.PROFILES,
    analysis.versatility_score: analysis_sql.VERSATILITY_SCORES,
    analysis.score_breakdown: analysis_sql.SCORE_TERMS,
    analysis.top_versatile: analysis_sql.MOST_VERSATILE,
    analysis.top_versatile_per_type: analysis_sql.MOST_VERSATILE_PER_TYPE,
    analysis.stat_matrix: analysis_sql.STAT_MATRIX,
    models.model_load: models_sql.LOAD_RESULTS,
    models.model_delete: models_sql.DELETE_RESULTS,
    models.registry_apply: models_sql.FINAL_VERSIONS,
    models.registry_register: models_sql.REGISTRATION_RUNS,
    models.registry_promote: models_sql.VERSIONS_IN_PRODUCTION,
    models.registry_archive: models_sql.NEWLY_ARCHIVED_VERSIONS,
    models.registry_active: models_sql.ACTIVE_VERSIONS,
    models.version_created_at: models_sql.FORMATTED_VERSIONS,
    models.model_listing: models_sql.MODEL_LISTING,
    models.model_availability: models_sql.AVAILABILITY_PERIODS,
    models.status_summary: models_sql.SERVICE_STATUS,
    prediction.request_validate: prediction_sql.VALIDATED_REQUESTS,
    prediction.model_allowlist: prediction_sql.UNSUPPORTED_USAGE,
    prediction.model_gate: prediction_sql.GATE_DECISIONS,
    prediction.version_lookup: prediction_sql.REQUEST_VERSIONS,
    prediction.extract_spans: prediction_sql.PAYMENT_SPANS,
    prediction.extract_document_spans: prediction_sql.CONTACT_SPANS,
    prediction.model_inference: prediction_sql.WORD_LIST_SPANS,
    prediction.predict_batch: prediction_sql.REQUEST_OUTCOMES,
    prediction.request_usage_rollup: prediction_sql.USAGE_ROLLUP,
    history.history_count: history_sql.RECORD_COUNTS,
    history.history_list: history_sql.NEWEST_FIRST,
    history.sequential_ids: history_sql.NEW_IDS,
    history.history_append: history_sql.APPENDED_RECORDS,
    history.history_scan: history_sql.DECODED_RECORDS,
    history.history_json: history_sql.EXPORTED_RECORDS,
    history.history_retention: history_sql.EXPIRY_BY_DAY,
    history.span_audit: history_sql.SPAN_PROBLEMS,
    history.prediction_telemetry: history_sql.DERIVED_RUNS,
    history.telemetry_backfill: history_sql.MISSING_RUNS,
    history.telemetry_loss_hourly: history_sql.HOURLY_LOSS,
    service.service_replay: service_sql.FINAL_LISTING,
    entities.payment_fields: entities_sql.PAYMENT_FIELDS,
    entities.label_distribution: entities_sql.LABEL_SHARES,
    entities.top_entities: entities_sql.MOST_MENTIONED,
    entities.entity_comentions: entities_sql.COMENTIONS,
    entities.entity_rank: entities_sql.PARTY_RANKS,
    entities.model_agreement: entities_sql.MODEL_AGREEMENT,
    entities.history_rescore: entities_sql.RESCORING_ACCURACY,
    monitoring.latency_by_version: monitoring_sql.VERSION_LATENCIES,
    monitoring.latency_regression: monitoring_sql.LATENCY_REGRESSIONS,
    monitoring.label_drift: monitoring_sql.LABEL_DRIFT,
    streams.catalog_stream: streams_sql.CURRENT_CREATURES,
    streams.registry_stream: streams_sql.MODEL_STATES,
    streams.request_rate_stream: streams_sql.HOURLY_REQUESTS,
    streams.latency_window_stream: streams_sql.LATENCY_WINDOWS,
    streams.history_run_match_stream: streams_sql.TRACES,
    streams.entity_index_stream: streams_sql.ENTITY_INDEX,
}


def assert_scales(plan: str) -> None:
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan), plan


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_data, odd_data, empty_data):
    """Run the selected comparisons in a small thread pool, since a single one leaves most cores idle."""
    data_dirs = {"sample": sample_data, "odd": odd_data, "empty": empty_data}

    def compare(job, tables):
        session = spark.newSession()
        with settings(session, LARGE_DATA_CONF if tables == "odd" else {}):
            assert_matches_sql(
                job(session, data_dirs[tables]), SQL_BY_JOB[job], data_dirs[tables]
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with executed_plans(assert_scales), ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(comparisons, job, tables):
    comparisons[job, tables].result()
