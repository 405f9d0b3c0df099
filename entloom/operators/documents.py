"""Parse JSON payloads into typed documents and normalize them into the four catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    exists,
    from_json,
    inline,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from entloom.frames import with_column_evaluated_once
from entloom.functions.json_text import (
    STRICT_JSON_OPTIONS,
    field_types,
    is_json_object,
    parse_object,
)
from entloom.functions.text import url_key
from entloom.operators.catalog import ATTRIBUTES, KEY, NAME_COLUMNS, Catalog

# Payload schema. Undeclared fields are ignored.
FIELD_TYPES = {
    "id": "bigint",
    "name": "string",
    "height": "int",
    "weight": "int",
    "base_experience": "int",
    "types": "array<struct<type: struct<name: string>>>",
    "stats": "array<struct<base_stat: int, stat: struct<name: string>>>",
    "abilities": "array<struct<is_hidden: boolean, ability: struct<name: string>>>",
}

# For each list field, maps the child table's columns to their paths within a list element.
LIST_FIELDS = {
    "types": {"type_name": "type.name"},
    "stats": {"stat_name": "stat.name", "base_stat": "base_stat"},
    "abilities": {"ability_name": "ability.name", "is_hidden": "is_hidden"},
}

CONTENT_FIELDS = (*ATTRIBUTES, *LIST_FIELDS)
_REQUIRED_FIELDS = ("name", "height", "weight")


def parse_documents(
    payloads: DataFrame, fields: tuple[str, ...] = CONTENT_FIELDS
) -> DataFrame:
    """Parse ``payload`` and add ``is_object``, ``creature_id`` and the requested ``fields`` as columns.

    List fields become arrays of child table rows. Missing or unparseable values are null.
    """
    schema = StructType.fromDDL(
        ", ".join(f"{name} {FIELD_TYPES[name]}" for name in ("id", *fields))
    )

    def extract_field(name: str) -> Column:
        if name not in LIST_FIELDS:
            return col(f"document.{name}")
        return arrays_zip(
            *[
                col(f"document.{name}.{path}").alias(alias)
                for alias, path in LIST_FIELDS[name].items()
            ]
        )

    return with_column_evaluated_once(
        payloads, "document", parse_object(col("payload"), schema)
    ).select(
        *payloads.columns,
        col("document").isNotNull().alias("is_object"),
        col("document.id").alias(KEY),
        *[extract_field(name).alias(name) for name in fields],
    )


def explode_child_rows(documents: DataFrame, list_name: str) -> DataFrame:
    """Explode the ``list_name`` field into one row per element."""
    return documents.select(KEY, inline(list_name))


def split_documents(documents: DataFrame) -> Catalog:
    """Split documents into one creature row per document and one child row per list element, keeping duplicates.

    Materialize ``documents`` first if several of the tables will be read.
    """
    return Catalog(
        documents.select(KEY, *ATTRIBUTES),
        *[explode_child_rows(documents, name) for name in LIST_FIELDS],
    )


def list_size(list_name: str) -> Column:
    """Return the number of child rows in a document's list field, or 0 if it is null."""
    return coalesce(array_size(list_name), lit(0)).cast("bigint")


def stat_total() -> Column:
    """Return the sum of a document's stats, or null if it has no non-null stat values."""
    values = array_compact("stats.base_stat")
    return when(
        array_size(values) > 0,
        aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x),
    )


def split_table_sizes(documents: DataFrame) -> DataFrame:
    """Compute the row count and distinct creature count of each :func:`split_documents` table in one pass."""
    row_counts = dict(
        zip(NAME_COLUMNS, [lit(1), *map(list_size, LIST_FIELDS)], strict=True)
    )
    counts_by_id = documents.groupBy(KEY).agg(
        *[F.sum(row_count).alias(name) for name, row_count in row_counts.items()]
    )
    table_totals = [
        struct(
            lit(name).alias("table_name"),
            coalesce(F.sum(name), lit(0)).alias("row_count"),
            count(when(col(name) > 0, col(KEY))).alias("creature_count"),
        )
        for name in row_counts
    ]
    return counts_by_id.agg(array(*table_totals).alias("tables")).select(
        inline("tables")
    )


def parse_and_validate(payloads: DataFrame) -> DataFrame:
    """Parse documents, derive each key from ``url``, and set ``error`` to the first failed validation rule.

    ``base_experience`` and the list fields are optional; all other declared values are required.
    """
    documents = parse_documents(payloads).withColumn(KEY, url_key("url"))
    error = (
        when(col(KEY).isNull(), "bad_url")
        .when(~col("is_object"), "bad_json")
        .when(_any([col(name).isNull() for name in _REQUIRED_FIELDS]), "missing_field")
        .when(_any([_is_invalid_list(name) for name in LIST_FIELDS]), "bad_child")
    )
    return documents.withColumn("error", error)


def _any(conditions: list[Column]) -> Column:
    return array_contains(array(*conditions), True)


def _is_invalid_list(name: str) -> Column:
    has_null_field = exists(
        name, lambda row: _any([row[column].isNull() for column in LIST_FIELDS[name]])
    )
    # A list that parses to null is either absent (valid) or has the wrong JSON type (invalid).
    has_raw_value = from_json("payload", f"{name} string", STRICT_JSON_OPTIONS)[
        name
    ].isNotNull()
    return when(col(name).isNull(), has_raw_value).otherwise(has_null_field)


def latest_per_url(documents: DataFrame) -> DataFrame:
    """Return the most recently fetched document for each URL, even if it failed to parse."""
    latest = max_by(struct(KEY, *CONTENT_FIELDS), "fetched_at")
    return (
        documents.groupBy("url").agg(latest.alias("latest")).select("url", "latest.*")
    )


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Profile the top-level fields by JSON type, with payload counts and first and last seen timestamps."""
    payload = col("payload")
    return (
        with_column_evaluated_once(
            payloads, "fields", when(is_json_object(payload), field_types(payload))
        )
        .select("url", "fetched_at", "fields")
        .distinct()
        .select("fetched_at", inline("fields"))
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("payloads"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*FIELD_TYPES))
    )
