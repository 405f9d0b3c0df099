"""Test the model registry against a reference implementation that applies calls sequentially."""

import random

import pytest

from entloom.operators import registry, routing
from entloom.stores.registry import RegistryStore
from tests.odd_tables import MODEL_CALLS, MODEL_VERSIONS, NER_MODELS
from tests.support import timestamp_at, rows_of, table


class SequentialRegistry:
    def __init__(self):
        self.states = {
            name: "loaded" if preinstalled else "not_installed"
            for name, preinstalled, _ in NER_MODELS
        }
        self.stages = {
            (name, version): stage
            for name, version, stage, *_ in MODEL_VERSIONS
            if version is not None
        }

    def versions(self, model, stage_filter=lambda stage: True) -> list[int]:
        return [
            version
            for (name, version), stage in self.stages.items()
            if name == model and stage_filter(stage)
        ]

    def call(self, action, model) -> tuple:
        state = self.states.get(model)
        if state is None:
            return "unsupported", None, 0
        if action == "delete" and state == "not_installed":
            return "not_found", None, 0
        to_archive = self.versions(
            model,
            lambda stage: (
                stage != "Archived" if action == "delete" else stage == "Production"
            ),
        )
        self.stages |= {(model, version): "Archived" for version in to_archive}
        self.states[model] = "deleted" if action == "delete" else "loaded"
        if action == "delete":
            return "archived", None, len(to_archive)
        version = max(self.versions(model), default=0) + 1
        self.stages[model, version] = "Production"
        return (
            "downloaded" if state == "not_installed" else "already_available",
            version,
            0,
        )

    def request(self, model) -> tuple:
        decisions = {
            None: "unsupported",
            "not_installed": "not_available",
            "deleted": "deleted",
            "loaded": "accepted",
        }
        candidate_versions = self.versions(
            model, lambda stage: stage == "Production"
        ) or self.versions(model)
        return decisions[self.states.get(model)], str(
            max(candidate_versions, default="unknown")
        )


MODEL_NAMES = ["base", "base", "base", "late", "bare", "idle", "never", "fresh", "Base"]


def generate_calls(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    calls = [
        (
            n,
            timestamp_at(rng.randrange(30)),
            rng.choice(["load", "delete"]),
            rng.choice(MODEL_NAMES),
            "5.1",
        )
        for n in range(count)
    ]
    return sorted(calls, key=lambda call: (call[1], call[0]))


def apply(spark, root, calls, models=NER_MODELS) -> RegistryStore:
    store = RegistryStore(spark, root)
    store.initialize(table(spark, "model_versions", MODEL_VERSIONS))
    store.apply(table(spark, "model_calls", calls), table(spark, "ner_models", models))
    return store


@pytest.mark.parametrize(("seed", "count"), [(1, 24), (2, 120)])
def test_out_of_order_calls_in_overlapping_batches_match_reference(
    spark, as_if_large, tmp_path, seed, count
):
    calls = generate_calls(seed, count)
    reference = SequentialRegistry()
    expected = sorted(
        (call_id, *reference.call(action, name))
        for call_id, _, action, name, _ in calls
    )
    random.Random(seed).shuffle(calls)
    for batch in (calls[: count // 3], calls[count // 4 : -1], calls[::-1]):
        apply(spark, tmp_path, batch)

    store = RegistryStore(spark, tmp_path)
    assert (
        rows_of(store.outcomes(), "call_id", "status", "version", "versions_archived")
        == expected
    )
    assert {
        row[:2]: row[2] for row in rows_of(store.versions().dropna(subset="version"))
    } == reference.stages
    assert dict(rows_of(store.states())) == reference.states
    assert rows_of(store.runs(), "call_id", "version") == [
        (row[0], row[2]) for row in expected if row[2]
    ]


@pytest.mark.parametrize("log", ["short", "long"])
def test_routing_uses_registry_state_as_of_request_time(spark, request, log):
    if log == "long":
        request.getfixturevalue("as_if_large")
    calls = generate_calls(3, 60)
    reference = SequentialRegistry()
    requests = []
    expected = []
    for second in range(-1, 31):
        for _, _, action, name, _ in [
            call for call in calls if call[1] == timestamp_at(second)
        ]:
            reference.call(action, name)
        for name in MODEL_NAMES:
            expected.append((len(requests), *reference.request(name)))
            requests.append((len(requests), timestamp_at(second), "text", name))

    decisions_df = routing.check_model_availability(
        table(spark, "predict_requests", requests * 2),
        table(spark, "ner_models", NER_MODELS),
        table(spark, "model_calls", calls),
    )
    versioned_df = routing.with_model_version(
        decisions_df, table(spark, "model_versions", MODEL_VERSIONS)
    )
    assert rows_of(versioned_df, "request_id", "decision", "model_version") == expected


def test_availability_check_handles_call_bursts_and_long_gaps(spark):
    call_times = [
        timestamp_at(days=-9000),
        *[timestamp_at(microseconds=n) for n in range(400)],
        timestamp_at(days=9000),
    ]
    calls = [
        (n, ts, ("load", "delete")[n % 2], "late", "5.1")
        for n, ts in enumerate(call_times)
    ]
    request_times = [
        timestamp_at(days=-9001),
        timestamp_at(days=-1),
        timestamp_at(microseconds=6),
        timestamp_at(microseconds=7),
        timestamp_at(days=1),
        timestamp_at(days=9000),
    ]
    decisions_df = routing.check_model_availability(
        table(
            spark,
            "predict_requests",
            [(n, ts, "text", "late") for n, ts in enumerate(request_times)],
        ),
        table(spark, "ner_models", NER_MODELS),
        table(spark, "model_calls", calls),
    )
    _, decisions, load_counts = zip(
        *rows_of(decisions_df, "request_id", "decision", "loads"), strict=True
    )
    assert decisions == (
        "not_available",
        "accepted",
        "deleted",
        "accepted",
        "accepted",
        "deleted",
    )
    assert load_counts == (0, 1, 4, 5, 201, 201)


def test_late_arriving_delete_does_not_archive_newer_version(spark, tmp_path):
    apply(spark, tmp_path, [(1, timestamp_at(10), "load", "idle", "5.1")])
    store = apply(spark, tmp_path, [(2, timestamp_at(5), "delete", "idle", None)])
    assert rows_of(
        store.listing().where("name = 'idle'"), "version", "stage", "loaded"
    ) == [("1", "Production", True)]


def test_reapplying_same_calls_creates_no_commit(spark, tmp_path):
    first_run = apply(spark, tmp_path, MODEL_CALLS)
    second_run = apply(spark, tmp_path, MODEL_CALLS)
    assert second_run.store.version == first_run.store.version


def test_model_can_be_loaded_once_allowlisted(spark, tmp_path):
    calls = [(n, timestamp_at(n), "load", "newcomer", "5.1") for n in (1, 2)]
    apply(spark, tmp_path, calls[:1])
    store = apply(spark, tmp_path, calls, [*NER_MODELS, ("newcomer", False, [])])
    assert rows_of(store.outcomes(), "call_id", "status") == [
        (1, "unsupported"),
        (2, "downloaded"),
    ]


def test_deleted_model_stays_listed_and_can_be_reloaded(spark, tmp_path):
    def apply_and_list(call_id, action):
        store = apply(
            spark, tmp_path, [(call_id, timestamp_at(call_id), action, "idle", "5.1")]
        )
        return rows_of(
            store.listing().where("name = 'idle'"), "version", "stage", "loaded"
        )

    assert apply_and_list(1, "load") == [("1", "Production", True)]
    assert apply_and_list(2, "delete") == [("1", "Archived", False)]
    assert apply_and_list(3, "load") == [("2", "Production", True)]
    store = RegistryStore(spark, tmp_path)
    runs = rows_of(store.runs(), "run_name", "library_version", "registered_at")
    assert runs == [
        ("register-idle", "5.1", timestamp_at(1)),
        ("register-idle", "5.1", timestamp_at(3)),
    ]
    assert rows_of(store.listing().where("name = 'empty'")) == [
        ("empty", *[registry.NO_VERSION] * 2, False, None)
    ]
