"""Test nearest neighbours, clustering, imputation and span tagging using brute-force results or holdout accuracy."""

import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from entloom.frames import literal_table, get_input_size_bytes
from entloom.operators import learning, tagger
from entloom.operators.neighbours import nearest_neighbours
from entloom.plans import analysis, analysis_sql, entities
from entloom.runtime import materialize
from entloom.stores.table_store import TableStore
from tests.support import (
    assert_same_rows,
    timestamp_at,
    rows_of,
    settings,
    find_spans,
    fetch_sql_rows,
    table,
    write_input_tables,
)


def load_complete_vectors(data_dir) -> dict[int, list[float]]:
    matrix = fetch_sql_rows(analysis_sql.STAT_MATRIX, data_dir)
    return {key: list(map(float, stats)) for key, *stats in matrix if None not in stats}


def brute_force_neighbours(vectors: dict, k=5) -> list[tuple]:
    keys = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    rows = []
    for key, point in sorted(vectors.items()):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [n for n in np.lexsort((keys, distances))[: k + 1] if keys[n] != key][
            :k
        ]
        rows += [
            (key, position, keys[n], distances[n])
            for position, n in enumerate(nearest, 1)
        ]
    return rows


def test_similar_creatures_match_brute_force(spark, any_data):
    neighbours_df = analysis.similar_creatures(spark, any_data)
    assert_same_rows(
        rows_of(neighbours_df), brute_force_neighbours(load_complete_vectors(any_data))
    )


@pytest.mark.parametrize("cell_points", [3, 40, 400])
def test_neighbours_are_exact_across_cells_with_duplicates_ties_and_outliers(
    spark, as_if_large, cell_points
):
    rng = random.Random(2)
    points = [[float(rng.randrange(9)) for _ in range(4)] for _ in range(900)]
    points += [[4.0] * 4] * 400 + [[1e6, 0.0, 0.0, 0.0], [-1e6, 5.0, 5.0, 5.0]]
    vectors = dict(
        zip(rng.sample(range(-5000, 5000), len(points)), points, strict=True)
    )
    df = literal_table(spark, list(vectors.items()), "key int, vector array<double>")
    assert_same_rows(
        rows_of(nearest_neighbours(df, "key", cell_points=cell_points)),
        brute_force_neighbours(vectors),
    )


def test_clusters_are_compact_and_converged(spark, any_data):
    vectors = {
        key: vector
        for key, vector in load_complete_vectors(any_data).items()
        if sum(vector) > 0
    }
    clusters = dict(rows_of(analysis.stat_clusters(spark, any_data)))
    assert clusters.keys() == vectors.keys()
    assert set(clusters.values()) <= set(range(8))
    if vectors:
        normalized = np.array(
            [np.array(vector) / sum(vector) for vector in vectors.values()]
        )
        labels = np.unique([clusters[key] for key in vectors], return_inverse=True)[1]
        centroids = np.array(
            [
                normalized[labels == label].mean(axis=0)
                for label in range(labels.max() + 1)
            ]
        )
        squared_distances = ((normalized[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
        assert ((normalized - centroids[labels]) ** 2).sum() <= 0.25 * (
            (normalized - normalized.mean(axis=0)) ** 2
        ).sum()


def test_imputation_error_is_close_to_least_squares_fit(spark, sample_data):
    rows = rows_of(analysis.experience_impute(spark, sample_data))
    assert all(np.isfinite(row[3]) for row in rows)
    strength, observed, predicted = np.array(
        [row[1:] for row in rows if row[2] is not None]
    ).T
    baseline = np.polyval(np.polyfit(strength, observed, 1), strength)
    assert np.linalg.norm(predicted - observed) <= 1.05 * np.linalg.norm(
        baseline - observed
    )


def test_imputation_returns_one_row_per_known_creature_with_stats(spark, any_data):
    expected_sql = f"""
        SELECT creature_id, total_strength, max(base_experience) FROM ({analysis_sql.STRENGTHS})
        JOIN creature USING (creature_id) WHERE total_strength IS NOT NULL GROUP BY ALL"""
    assert rows_of(
        analysis.experience_impute(spark, any_data).drop("predicted")
    ) == fetch_sql_rows(expected_sql, any_data)


def predict_leave_one_out(spark, points) -> list:
    df = literal_table(
        spark, [(n, *point) for n, point in enumerate(points)], "n int, x bigint, y int"
    )
    return [
        predicted
        for _, predicted in rows_of(
            learning.leave_one_out_regression(df, "x", "y"), "n", "predicted"
        )
    ]


def test_leave_one_out_excludes_each_row_from_its_own_fit(spark):
    rng = random.Random(1)
    points = [(x, 3 * x + rng.randrange(40)) for x in range(0, 200, 7)]
    fits = [
        np.polyfit(*zip(*points[:n], *points[n + 1 :], strict=True), 1)
        for n in range(len(points))
    ]
    predicted = predict_leave_one_out(spark, points)
    assert predicted == pytest.approx(
        [np.polyval(fit, x) for fit, (x, _) in zip(fits, points, strict=True)]
    )
    assert (
        predict_leave_one_out(spark, [(0, 2**31 - 1), *points[1:]])[0] == predicted[0]
    )


def test_leave_one_out_handles_minimal_training_data(spark):
    assert predict_leave_one_out(spark, [(1, None), (2, None)]) == [None, None]
    assert predict_leave_one_out(spark, [(1, 10), (2, None)]) == [None, 10]
    assert predict_leave_one_out(spark, [(5, 10), (5, 20), (10**15, None)]) == [
        20,
        10,
        15,
    ]
    assert predict_leave_one_out(spark, [(1, 10), (2, 20), (10**15, None)])[
        2
    ] == pytest.approx(10**16)


def test_leave_one_out_error_is_close_to_least_squares_with_high_leverage_points(spark):
    rng = random.Random(2)
    x = np.array([*[rng.randrange(200, 600) for _ in range(297)], 5000, 6000, 7000])
    y = x // 2 + [rng.randrange(-20, 20) for _ in x]
    errors = (
        predict_leave_one_out(spark, list(zip(x.tolist(), y.tolist(), strict=True))) - y
    )
    assert np.linalg.norm(errors) <= 1.15 * np.linalg.norm(
        np.polyval(np.polyfit(x, y, 1), x) - y
    )


def held_out(data_dir) -> dict[str, tuple[str, set]]:
    holdout_sql = """
        SELECT prediction_id, input_text, output FROM prediction_history
        WHERE input_text IS NOT NULL AND output IS NOT NULL QUALIFY ts > max(ts) OVER () - INTERVAL 336 HOUR"""
    return {
        key: (
            text,
            {
                s
                for s in spans
                if s and None not in s and s[2] >= 0 and text[s[2] : s[3]] == s[1]
            },
        )
        for key, text, spans in fetch_sql_rows(holdout_sql, data_dir)
    }


@pytest.mark.parametrize(("scale", "min_f1"), [("sf0.001", 0.78), ("sf0.01", 0.87)])
def test_tagger_accuracy_on_held_out_messages(
    spark, data_root, tmp_path, scale, min_f1
):
    data_dir = str(data_root / scale)
    tagged_df = entities.span_tagger(spark, data_dir, str(tmp_path))
    predicted_spans = set(
        rows_of(tagged_df, "prediction_id", "label", "text", "start_char", "end_char")
    )
    true_spans = {
        (key, *span) for key, (_, spans) in held_out(data_dir).items() for span in spans
    }
    f1 = (
        2 * len(predicted_spans & true_spans) / (len(predicted_spans) + len(true_spans))
    )
    assert f1 >= min_f1
    assert TableStore(spark, tmp_path).read("accuracy").first().f1 == pytest.approx(
        f1, abs=0.002
    )


def test_tagged_spans_match_their_offsets_and_do_not_overlap(spark, any_data):
    records = held_out(any_data)
    spans = rows_of(entities.span_tagger(spark, any_data))
    assert all(
        text and records[key][0][start:end] == text
        for key, start, end, _, text in spans
    )
    assert all(a[2] <= b[1] for a, b in pairwise(spans) if a[0] == b[0])


def make_payment_records(held_out_spans) -> list[tuple]:
    # All messages and names are synthetic.
    names = ["Ada Quill", "Bo Reed", "Cy Marsh", "Di Fenn", "Ed Vale"]
    texts = [f"Send ${n} to {name} now" for n, name in enumerate(names)]
    records = [
        (
            str(n),
            text,
            find_spans(text, MONEY=f"${n}", PERSON=names[n]),
            "m",
            timestamp_at(days=-20),
        )
        for n, text in enumerate(texts)
    ]
    return [
        *records,
        (
            "9",
            "\U0001f409 Send $1,200.50 to Zoë Orr now",
            held_out_spans,
            "m",
            timestamp_at(0),
        ),
    ]


@pytest.mark.parametrize("held_out_spans", [[], [("SECRET", "Send", 2, 6)]])
def test_tagger_finds_unseen_names_and_ignores_held_out_spans(
    spark, tmp_path, held_out_spans
):
    data_dir = write_input_tables(
        tmp_path, prediction_history=make_payment_records(held_out_spans)
    )
    expected = [("9", 7, 16, "MONEY", "$1,200.50"), ("9", 20, 27, "PERSON", "Zoë Orr")]
    assert rows_of(entities.span_tagger(spark, data_dir)) == expected


def get_broadcast_columns(plan) -> list[set[str]]:
    children = plan.children()
    node_columns = (
        [set(plan.schema().fieldNames())]
        if plan.nodeName() == "BroadcastExchange"
        else []
    )
    return node_columns + [
        columns
        for n in range(children.size())
        for columns in get_broadcast_columns(children.apply(n))
    ]


def test_tokens_are_not_broadcast_when_texts_are_smaller_than_model(spark):
    records_df = table(spark, "prediction_history", make_payment_records([]))
    votes_df = materialize(tagger.SpanTagger.train(records_df).votes)
    texts_df = materialize(records_df.select("input_text").coalesce(1))
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(get_input_size_bytes(votes_df) - 1),
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, broadcast_conf):
        plan = (
            tagger.SpanTagger(votes_df)
            .extract(texts_df)
            ._jdf.queryExecution()
            .executedPlan()
        )
    assert not any("start_char" in columns for columns in get_broadcast_columns(plan))


@pytest.mark.parametrize("broadcast_votes", [0, 1, 30, 10_000])
def test_token_votes_match_plain_join_for_any_broadcast_limit(
    spark, monkeypatch, broadcast_votes
):
    monkeypatch.setattr(tagger, "_BROADCAST_VOTES", broadcast_votes)
    records_df = table(spark, "prediction_history", make_payment_records([]))
    model = tagger.SpanTagger(materialize(tagger.SpanTagger.train(records_df).votes))
    texts_df = records_df.selectExpr("prediction_id AS text_id", "input_text")
    expected_df = tagger._extract_token_contexts(texts_df, ["text_id"]).join(
        model.votes, "context"
    )
    assert rows_of(model._token_votes(texts_df)) == rows_of(expected_df)


def test_record_at_cutoff_is_in_training_set(spark):
    rows = [
        ("1", "a", [], "m", timestamp_at(days=-14)),
        ("2", "a", [], "m", timestamp_at(1e-6, days=-14)),
        ("3", "a", [], "m", timestamp_at(0)),
    ]
    records_df = table(
        spark, "prediction_history", [*rows, ("4", None, [], "m", timestamp_at(days=9))]
    )
    train_df, test_df = tagger.split_train_test_by_time(records_df, timedelta(days=14))
    assert (rows_of(train_df, "prediction_id"), rows_of(test_df, "prediction_id")) == (
        [("1",)],
        [("2",), ("3",)],
    )
