"""Tests for catalog publishing, strict loading and upserts. The malformed payloads are synthetic."""

import logging
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from entloom.operators import analytics, documents, quality
from entloom.operators.catalog import ATTRIBUTES, KEY, Catalog
from entloom.operators.ordering import MAX_GROUP_ROWS_CONF_KEY
from entloom.plans import analysis, checks, normalization
from entloom.runtime import SHUFFLE_PARTITIONS_CONF_KEY
from entloom.sources.database import ManagedTable
from entloom.stores.catalog import CatalogStore
from tests.odd_tables import CREATURE, RAW_PAYLOADS, detail_url
from tests.support import (
    timestamp_at,
    make_creature_json,
    get_final_plan,
    get_physical_plan,
    rows_of,
    settings,
    table,
    write_input_tables,
)


def create_payloads_df(spark, *payloads):
    return table(
        spark,
        "raw_payloads",
        [
            (detail_url(n), payload, timestamp_at(n))
            for n, payload in enumerate(payloads)
        ],
    )


def build_catalog(spark, *payloads) -> Catalog:
    return documents.split_documents(
        documents.parse_documents(create_payloads_df(spark, *payloads))
    )


def collect_catalog_rows(catalog: Catalog) -> list[list[tuple]]:
    return [
        rows_of(catalog.creatures, KEY, *ATTRIBUTES),
        *map(rows_of, catalog.children().values()),
    ]


def test_failed_quality_gate_reports_all_checks_and_preserves_published_tables(
    spark, odd_data, tmp_path
):
    with pytest.raises(quality.QualityGateError) as exc_info:
        normalization.catalog_publish_gated(spark, odd_data, tmp_path, strict=True)
    assert set(exc_info.value.failures) == {
        "creature_id_not_null",
        "type_key_not_null",
        "six_stats",
    }

    store = CatalogStore(spark, tmp_path)
    assert store.check_report().count() == 4
    assert collect_catalog_rows(store.read()) == collect_catalog_rows(
        Catalog.read(spark, odd_data)
    )


def test_valid_crawl_overwrites_all_catalog_tables(spark, tmp_path):
    raw_payloads = [
        (detail_url(1), "<html>", timestamp_at(0)),
        (detail_url(1), make_creature_json(1), timestamp_at(1)),
        (detail_url(1), make_creature_json(1), timestamp_at(1)),
    ]
    data_dir = write_input_tables(
        tmp_path / "data", creature=CREATURE, raw_payloads=raw_payloads
    )
    report_df = normalization.catalog_publish_gated(spark, data_dir, tmp_path / "out")
    assert set(rows_of(report_df, "violations", "status", "published_creatures")) == {
        (0, "SUCCESS", 1)
    }
    assert collect_catalog_rows(
        CatalogStore(spark, tmp_path / "out").read()
    ) == collect_catalog_rows(build_catalog(spark, make_creature_json(1)))


def test_quality_gate_logs_full_report_before_raising(
    spark, odd_data, empty_data, caplog
):
    caplog.set_level(logging.INFO, "entloom")
    with pytest.raises(ValueError, match="six_stats"):
        checks.quality_report(spark, odd_data, gate=True)
    assert caplog.text.count("FAIL") == 4
    assert checks.quality_report(spark, empty_data, gate=True).count() == 4


def test_group_size_check_detects_missing_stats_only_with_parent_table(spark):
    catalog = build_catalog(
        spark,
        make_creature_json(1),
        make_creature_json(2, stats=()),
        make_creature_json(3, stats=(1,) * 7),
    )
    assert rows_of(quality.find_group_size_mismatches(catalog.stats, KEY, 6)) == [
        (3, 7)
    ]
    assert rows_of(
        quality.find_group_size_mismatches(catalog.stats, KEY, 6, catalog.creatures)
    ) == [(2, 0), (3, 7)]


def test_duplicate_key_check_scales_partitions_with_row_count(spark):
    num_rows = 4000 * spark.sparkContext.defaultParallelism
    df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id div 2 AS key", "id % 4 = 0 AS value"
    )
    with settings(spark, {MAX_GROUP_ROWS_CONF_KEY: "1000"}):
        duplicates_df = quality.find_duplicate_keys(df, ["key"])
    assert rows_of(duplicates_df) == [
        (key, 2, 2 - key % 2) for key in range(num_rows // 2)
    ]
    assert (
        max(Counter(rows_of(duplicates_df.selectExpr("spark_partition_id()"))).values())
        <= 1000
    )
    scan_stages = [
        fragment.rpartition("Exchange ")[2]
        for fragment in get_physical_plan(duplicates_df).split("Range")[:-1]
    ]
    assert scan_stages and not any("Aggregate" in stage for stage in scan_stages)


@pytest.mark.parametrize(("partitions", "tasks"), [("8", 200), ("300", 300)])
def test_duplicate_key_check_caps_shuffle_partitions_unless_session_sets_more(
    spark, partitions, tasks
):
    with settings(
        spark, {MAX_GROUP_ROWS_CONF_KEY: "2", SHUFFLE_PARTITIONS_CONF_KEY: partitions}
    ):
        assert f", {tasks}), REPARTITION_BY_NUM" in get_physical_plan(
            quality.find_duplicate_keys(spark.range(1000), ["id"])
        )


@pytest.mark.parametrize("limit", ["500", "4990", "10000"])
def test_duplicate_key_check_counts_skewed_key_exactly(spark, limit):
    key_expr = "CASE WHEN id < 5 THEN NULL WHEN id < 10 THEN id div 2 ELSE 7 END AS key"
    df = spark.range(5000).selectExpr("nullif(id % 2000, 0) AS value", key_expr)
    with settings(spark, {MAX_GROUP_ROWS_CONF_KEY: limit}):
        assert rows_of(quality.find_duplicate_keys(df, ["key"])) == [
            (3, 2, 2),
            (4, 2, 2),
            (7, 4990, 2000),
        ]


def test_strict_load_writes_full_document_or_quarantines_it(spark, tmp_path):
    invalid_payloads = [
        make_creature_json(1, stats=(1, None)),
        make_creature_json(2, None),
        "[]",
    ]
    store = CatalogStore(spark, tmp_path)
    store.load_strictly(
        create_payloads_df(spark, make_creature_json(999), *invalid_payloads)
    )
    assert collect_catalog_rows(store.read()) == collect_catalog_rows(
        build_catalog(spark, make_creature_json(0))
    )
    errors = ["bad_child", "missing_field", "bad_json"]
    assert [row[2:] for row in rows_of(store.quarantine())] == list(
        zip(invalid_payloads, errors, strict=True)
    )


def test_json_encoded_string_is_not_parsed_as_array_element(spark):
    payload = make_creature_json(
        1, types_=['{"type": {"name": "ghost"}}', {"type": {"name": '{"a": 1}'}}]
    )
    assert rows_of(build_catalog(spark, payload).types) == [(1, None), (1, '{"a": 1}')]
    assert rows_of(
        documents.parse_and_validate(create_payloads_df(spark, payload)), "error"
    ) == [("bad_child",)]


def test_upsert_is_idempotent(spark, odd_data, tmp_path):
    def upsert_and_snapshot():
        result = rows_of(normalization.catalog_upsert(spark, odd_data, tmp_path))
        store = CatalogStore(spark, tmp_path)
        return (
            result,
            collect_catalog_rows(store.read()),
            rows_of(store.quarantine()),
            store.store.partitions("creature"),
        )

    first_snapshot = upsert_and_snapshot()
    assert {row[-1] for row in first_snapshot[2]} == {"bad_json", "bad_id"}
    assert upsert_and_snapshot() == first_snapshot


def test_merging_out_of_order_batches_matches_single_merge(spark, odd_data, tmp_path):
    single_batch_store = CatalogStore(spark, tmp_path / "whole")
    incremental_store = CatalogStore(spark, tmp_path / "pieces")
    for store in (single_batch_store, incremental_store):
        store.initialize(Catalog.read(spark, odd_data))
    single_batch_store.merge(table(spark, "raw_payloads", RAW_PAYLOADS))
    for batch in (RAW_PAYLOADS[4:], RAW_PAYLOADS[:4]):
        incremental_store.merge(table(spark, "raw_payloads", batch))
    assert collect_catalog_rows(incremental_store.read()) == collect_catalog_rows(
        single_batch_store.read()
    )


def test_single_document_merge_rewrites_one_bucket_and_syncs_database(
    spark, sample_data, tmp_path
):
    CatalogStore(spark, tmp_path, "merged_into").initialize(
        Catalog.read(spark, sample_data)
    )
    assert spark.table("merged_into.creature").where("name = 'newcomer'").isEmpty()
    store = CatalogStore(spark, tmp_path)
    store.merge(create_payloads_df(spark, make_creature_json(10**12, "newcomer")))

    sql_catalog = Catalog.load(
        lambda name: spark.table(f"merged_into.{name}").drop("bucket")
    )
    assert collect_catalog_rows(sql_catalog) == collect_catalog_rows(store.read())
    unused_folders = store.unused_folders()
    assert len(unused_folders) == 4
    for (name, df), inserted_count in zip(
        sql_catalog.tables().items(), (1, 1, 6, 1), strict=True
    ):
        assert sorted(store.store.partitions(name).values()) == [[1, 1]] * 7 + [[2, 2]]
        assert (
            spark.read.parquet(store.store.folder(2, name))
            .where(f"{KEY} = {10**12}")
            .count()
            == inserted_count
        )
        scanned_folders = {Path(urlparse(file).path).parent for file in df.inputFiles()}
        assert not scanned_folders & {
            Path(urlparse(folder).path) for folder in unused_folders
        }


def test_database_sync_handles_emptied_buckets_and_recovers_after_crash(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "it's a folder"
    CatalogStore(spark, root, "followed").merge(
        create_payloads_df(spark, make_creature_json(1))
    )
    assert spark.table("followed.creature_type").count() == 1
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ManagedTable, "show_buckets", lambda *_: 1 / 0)
        CatalogStore(spark, root).merge(
            create_payloads_df(spark, "[]", make_creature_json(1, "typeless", types=()))
        )

    assert (
        sum(
            "/commits/1/" in folder
            for folder in CatalogStore(spark, root).unused_folders()
        )
        == 4
    )
    assert rows_of(spark.table("followed.creature"), "name") == [("typeless",)]
    assert spark.table("followed.creature_type").count() == 0


def test_managed_table_overwrite_replaces_data_and_schema_without_deleting_files(
    spark, tmp_path
):
    def overwrite_and_read(df, table_format="parquet"):
        ManagedTable(spark, "fresh_database", "numbers", tmp_path).overwrite(
            df, table_format
        )
        result_df = spark.table("fresh_database.numbers")
        return result_df.columns, rows_of(result_df)

    assert overwrite_and_read(spark.range(2)) == (["id"], [(0,), (1,)])
    assert overwrite_and_read(spark.range(5, 6)) == (["id"], [(5,)])
    existing_files = set(tmp_path.rglob("*.parquet"))
    assert overwrite_and_read(spark.range(1).toDF("other"), "orc") == (
        ["other"],
        [(0,)],
    )
    assert spark.catalog.getTable("fresh_database.numbers").tableType == "MANAGED"
    assert set(tmp_path.rglob("*.parquet")) == existing_files


def test_overwrite_refuses_to_drop_unowned_managed_table(spark, odd_data, tmp_path):
    spark.sql("CREATE DATABASE precious")
    spark.range(3).write.saveAsTable("precious.creature_stats")
    with pytest.raises(ValueError, match="managed"):
        analysis.table_overwrite(spark, odd_data, tmp_path, "precious")
    assert [
        table_info.name
        for table_info in spark.catalog.listTables("precious")
        if not table_info.isTemporary
    ] == ["creature_stats"]
    assert spark.table("precious.creature_stats").count() == 3


def test_sql_views_runs_custom_query(spark, odd_data):
    names_df = analysis.sql_views(
        spark, odd_data, "SELECT name FROM creature WHERE creature_id = 7"
    )
    assert rows_of(names_df) == [("childless",)]


def test_profiling_uses_last_value_of_duplicate_json_key(spark):
    payload = '{"a": 1, "id": {"x": 1, "x": 2}, "a": "one", "b": [{"y": 1, "y": 1}]}'
    profile_df = documents.profile_fields(create_payloads_df(spark, payload))
    expected = [
        ("a", "string", 1, False),
        ("b", "array", 1, False),
        ("id", "object", 1, True),
    ]
    assert rows_of(profile_df, "field", "json_type", "payloads", "declared") == expected


def test_strong_multi_types_excludes_total_equal_to_mean(spark):
    catalog = build_catalog(
        spark,
        *[make_creature_json(n, types=("moss", "tide"), stats=(n,)) for n in (1, 2, 3)],
    )
    assert rows_of(analytics.strong_multi_types(catalog.stats, catalog.types)) == [
        (3, 3, 2)
    ]


def test_versatility_score_with_default_and_custom_weights(spark):
    catalog = build_catalog(
        spark,
        make_creature_json(1, types="ab", abilities="a", stats=(1125,)),
        make_creature_json(2, types="ab", abilities="abc", stats=(600,)),
    )
    assert rows_of(analytics.score_versatility(catalog), KEY, "versatility_score") == [
        (1, 16.25),
        (2, 13.0),
    ]
    ranked_df = analytics.most_versatile(
        catalog, k=1, weights=analytics.ScoreWeights(per_ability=10)
    )
    assert rows_of(ranked_df, KEY, "versatility_score") == [(2, 40.0)]


def test_equal_scores_tie_despite_floating_point_error(spark):
    assert 1 + 14 / 100 > 114 / 100
    catalog = build_catalog(
        spark,
        make_creature_json(1, types="", abilities="", stats=(114,)),
        make_creature_json(2, types="", abilities="a", stats=(14,)),
    )
    assert rows_of(analytics.most_versatile(catalog), "position", KEY) == [
        (1, 1),
        (2, 2),
    ]


def test_multi_type_above_avg_reuses_exchange_and_prunes_columns(spark, sample_data):
    plan = get_final_plan(analysis.multi_type_above_avg(spark, sample_data))
    assert "ReusedExchange" in plan
    assert "stat_name" not in plan
    assert "Python" not in plan
