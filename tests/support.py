"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entloom.frames import literal_table
from entloom.operators.analytics import STAT_NAMES
from entloom.operators.ordering import MAX_GROUP_ROWS_CONF_KEY
from entloom.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=timezone.utc)

# Exercises the large-data code paths on small inputs: many tasks, no automatic broadcasts, every key treated as skewed.
LARGE_DATA_CONF = {
    MAX_GROUP_ROWS_CONF_KEY: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def timestamp_at(seconds: float = 0, **timedelta_kwargs) -> datetime:
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def table(spark, name: str, rows) -> DataFrame:
    return literal_table(spark, rows, SCHEMAS[name])


def write_rows(path: Path, name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_input_tables(data_dir: Path, **tables) -> str:
    """Write every input table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_creature_json(
    creature_id,
    name="mossling",
    types=("moss",),
    stats=(10,) * 6,
    abilities=("thorns",),
    **overrides,
) -> str:
    payload = {
        "id": creature_id,
        "name": name,
        "height": 7,
        "weight": 69,
        "base_experience": 64,
        "types": [{"slot": 1, "type": {"name": type_name}} for type_name in types],
        "stats": [
            {"base_stat": value, "stat": {"name": STAT_NAMES[i % 6]}}
            for i, value in enumerate(stats)
        ],
        "abilities": [
            {"is_hidden": i > 0, "ability": {"name": ability}}
            for i, ability in enumerate(abilities)
        ],
    }
    return json.dumps(
        payload | {key.rstrip("_"): value for key, value in overrides.items()}
    )


def make_page_json(urls, next_page=None) -> str:
    return json.dumps({"next": next_page, "results": [{"url": url} for url in urls]})


def find_spans(text: str, **phrases_by_label) -> list[tuple]:
    """Return the span of each phrase's first occurrence, sorted by start offset."""
    phrases = [
        (label, phrase)
        for label, delimited in phrases_by_label.items()
        for phrase in delimited.split("|")
    ]
    spans = [
        (label, phrase, text.index(phrase), text.index(phrase) + len(phrase))
        for label, phrase in phrases
    ]
    return sorted(spans, key=lambda span: span[2])


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value) -> tuple:
    return value is not None, repr(value) if isinstance(value, list) else value


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    rows = [_normalize_value(row) for row in arrow_table.to_pylist()]
    return sorted(rows, key=lambda row: list(map(_sort_key, row)))


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps normalized to UTC."""
    return _sorted_rows((frame.select(*columns) if columns else frame).toArrow())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _sorted_rows(run_sql(sql, data_dir))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    def get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0])
            for field in arrow_table.schema
        ]

    actual = frame.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def get_final_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    frame.collect()
    return get_physical_plan(frame)


@contextmanager
def executed_plans(inspect: Callable[[str], None]):
    """Intercept DataFrame writes and actions, passing each formatted plan to ``inspect`` before it executes."""

    def wrap_action(action, get_df):
        def wrapper(target, *args, **kwargs):
            df = get_df(target)
            inspect(
                df._sc._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet", "json", "text"):
            patch.setattr(
                DataFrameWriter,
                name,
                wrap_action(getattr(DataFrameWriter, name), lambda writer: writer._df),
            )
        for name in ("collect", "toArrow", "count", "isEmpty", "checkpoint"):
            patch.setattr(
                ClassicDataFrame,
                name,
                wrap_action(getattr(ClassicDataFrame, name), lambda df: df),
            )
        yield
