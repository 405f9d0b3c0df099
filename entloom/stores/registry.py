"""Model registry storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from entloom.frames import union_all
from entloom.operators import registry
from entloom.operators.routing import RegistryLog
from entloom.operators.telemetry import SERVICE
from entloom.runtime import materialize, materialize_with_metrics
from entloom.sources.tables import read_table
from entloom.stores.table_store import Replace, TableStore

_STARTING_VERSIONS = "starting_versions"
_VERSIONS = "versions"
_STATES = "states"
_CALLS, _RUNS = "calls", "registration_runs"


class RegistryStore:
    """Store for versions, model states, registration runs and the call audit trail, all committed atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def initialize(self, model_versions: DataFrame) -> None:
        """Seed the registry from an export. Do nothing if it already exists."""
        if _STARTING_VERSIONS not in self.store:
            self.store.commit(
                Replace(_STARTING_VERSIONS, registry.normalize_versions(model_versions))
            )

    def apply(
        self, calls: DataFrame, models: DataFrame, service: str = SERVICE
    ) -> None:
        """Apply the calls that are not yet in the audit trail, using ``models`` as the allowlist.

        Each affected model is recomputed from its initial versions and full audit trail. Late-arriving calls are
        therefore applied in event-time order, and a late load renumbers the versions created after it. Calls
        previously rejected as unsupported are not re-evaluated.
        """
        calls = calls.where(
            col("action").isin(registry.LOAD, registry.DELETE)
        ).withColumn("service", lit(service))
        unchanged_outcomes = []
        if _CALLS in self.store:
            calls, new_call_count = materialize_with_metrics(
                calls.join(self.outcomes(), "call_id", "left_anti"), count("*")
            )
            if not new_call_count:
                return
            affected_models = (
                registry.filter_supported_calls(calls, models)
                .groupBy("model")
                .agg(lit(True).alias("is_named"))
            )
            previous_outcomes = self.outcomes().join(affected_models, "model", "left")
            needs_replay = col("is_named").isNotNull() & _was_supported()
            calls = calls.union(
                previous_outcomes.where(needs_replay).select(*calls.columns)
            )
            unchanged_outcomes = [
                previous_outcomes.where(~needs_replay).drop("is_named")
            ]

        initial_versions = self.store.read(_STARTING_VERSIONS)
        initial_states = registry.get_initial_states(models)
        outcomes = materialize(
            union_all(
                [
                    registry.compute_call_outcomes(
                        calls, initial_states, initial_versions
                    ),
                    *unchanged_outcomes,
                ]
            )
        )
        self.store.commit(
            Replace(
                _VERSIONS, registry.compute_final_versions(initial_versions, outcomes)
            ),
            Replace(
                _STATES,
                registry.compute_final_states(
                    initial_states, outcomes.where(_was_supported())
                ),
            ),
            Replace(_RUNS, registry.build_registration_runs(outcomes)),
            Replace(_CALLS, outcomes),
        )

    def log(self, models: DataFrame) -> RegistryLog:
        """Return the registry log that scoring uses for point-in-time lookups."""
        return RegistryLog(
            models,
            self.store.read(_STARTING_VERSIONS),
            self.outcomes().where(_was_supported()),
        )

    def versions(self) -> DataFrame:
        """Return all versions, including archived ones. A null version marks a registered name with no versions."""
        return self.store.read(
            _VERSIONS if _VERSIONS in self.store else _STARTING_VERSIONS
        )

    def states(self) -> DataFrame:
        """Return the state of each supported model: loaded, deleted or not installed."""
        return self.store.read(_STATES)

    def outcomes(self) -> DataFrame:
        """Return the audit trail of applied calls and their outcomes."""
        return self.store.read(_CALLS)

    def runs(self) -> DataFrame:
        """Return one registration run per version created by this store."""
        return self.store.read(_RUNS)

    def listing(self) -> DataFrame:
        """Return each registered name with its active version and whether the model is loaded."""
        return registry.listing(self.versions(), self.states())


def read_log(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> RegistryLog:
    """Read the current registry log from ``registry_dir`` if given, otherwise from the input tables."""
    if registry_dir:
        return RegistryStore(spark, registry_dir).log(
            read_table(spark, data_dir, "ner_models")
        )
    return RegistryLog.read(spark, data_dir)


def _was_supported() -> Column:
    return col("status") != registry.UNSUPPORTED
