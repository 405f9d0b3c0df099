"""Spark session utilities: shared scratch storage, lineage truncation and shipping code to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from entloom import files

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets streaming queries and repeated steps reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every Column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_temporary_tables: ContextVar[list[str]] = ContextVar("temporary_tables")
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Jobs also accept any existing session."""
    builder = SparkSession.builder.appName("entloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if _is_local_mode(spark) and not sc.getConf().contains(SHUFFLE_PARTITIONS_CONF_KEY):
        spark.conf.set(SHUFFLE_PARTITIONS_CONF_KEY, sc.defaultParallelism)
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = configured_dir or checkpoint_dir
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="entloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent``."""
    return files.join(parent, f"{prefix}-{uuid.uuid4().hex}")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return new_unique_path(get_shared_dir(spark), prefix)


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path for the job's tables."""
    return str(output_dir) if output_dir else new_scratch_path(spark, prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, preserving the partitions and the row order within them."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so they are computed only once.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    _temporary_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Return the result of :func:`materialize`, followed by the value of each metric, aggregated in the same pass."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(metrics))]
    aliased_metrics = [
        metric.alias(name) for metric, name in zip(metrics, names, strict=True)
    ]
    materialized_df = materialize(rows.observe(observation, *aliased_metrics))
    return materialized_df, *[observation.get[name] for name in names]


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote within this block.

    DataFrames that depend on them must be saved or consumed before the block exits.
    """
    temp_paths: list[str] = []
    token = _temporary_tables.set(temp_paths)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for path in temp_paths:
            files.remove_run_folder(spark, path)


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Sequence
) -> list:
    """Apply ``func`` to a small number of items, one thread each, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        # If the package was imported from an archive, spark-submit has already distributed it.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for module_path in sorted(package_dir.rglob("*.py")):
                    archive.write(
                        module_path, module_path.relative_to(package_dir.parent)
                    )
            path = new_scratch_path(spark, "library") + ".zip"
            files.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
