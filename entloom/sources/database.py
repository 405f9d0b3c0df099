"""Register data as managed database tables so that it can be queried with SQL.

Data is written to a new directory, and the table location is updated only after the write completes. A failed
write therefore loses no data, and replacing a table does not delete its previous files.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entloom import files
from entloom.runtime import new_unique_path

logger = logging.getLogger(__name__)

BUCKET = "bucket"

# Table property keys: a fingerprint of the schema and format, and the last synced source path and commit.
_LAYOUT = "entloom.layout"
_SOURCE = "entloom.source"
_COMMIT = "entloom.commit"


def default_database_name(root: str) -> str:
    """Derive a database name from the output directory, so that a test run never overwrites production tables."""
    return f"catalog_{zlib.crc32(root.encode()):08x}"


class ManagedTable:
    """A table in a database, which is created under ``root`` if missing. Rejects managed tables and views not created by entloom."""

    def __init__(self, spark: SparkSession, database: str, name: str, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.database = _quote_identifier(database)
        self.name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        self.exists = spark.catalog.tableExists(self.name)
        self.properties = (
            dict(spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
            if self.exists
            else {}
        )
        if (
            self.exists
            and _LAYOUT not in self.properties
            and spark.catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{database}.{name} is someone else's managed table or view, and is not replaced."
            )

    def overwrite(self, df: DataFrame, table_format: str = "parquet") -> DataFrame:
        """Replace the table's data and schema with ``df``, written in any file format that Spark supports."""
        path = new_unique_path(self.root, "table")
        df.write.save(path, table_format)
        self._define(df.schema, table_format)
        self._alter(f"SET LOCATION {_quote_literal(path)}")
        saved_df = self.spark.table(self.name)
        logger.info("Saved %d rows to %s", saved_df.count(), self.name)
        return saved_df

    def show_buckets(
        self,
        schema: StructType,
        table_format: str,
        buckets: Mapping[str, tuple[int, str]],
        commit: int,
    ) -> None:
        """Sync the table's partitions with a store's ``buckets`` as of ``commit``, given each bucket's commit and path.

        The table records its last synced commit, so only newer buckets are updated and the next call completes an interrupted sync.
        """
        self._define(schema, table_format, f"PARTITIONED BY ({BUCKET} int)")
        synced_commit = (
            int(self.properties[_COMMIT])
            if self.properties.get(_SOURCE) == self.root
            else 0
        )
        existing_buckets = self._buckets()
        for bucket in existing_buckets:
            bucket_commit, path = buckets.get(
                bucket, (commit, files.join(self.root, "_no_rows"))
            )
            if bucket_commit > synced_commit:
                self._alter(
                    f"PARTITION ({BUCKET} = {bucket}) SET LOCATION {_quote_literal(path)}"
                )
        new_partitions = [
            f"PARTITION ({BUCKET} = {key}) LOCATION {_quote_literal(buckets[key][1])}"
            for key in buckets.keys() - existing_buckets
        ]
        if new_partitions:
            self._alter(f"ADD {' '.join(new_partitions)}")
        self._alter(
            f"SET TBLPROPERTIES ('{_SOURCE}' = {_quote_literal(self.root)}, '{_COMMIT}' = '{commit}')"
        )
        self.spark.catalog.refreshTable(self.name)

    def _define(
        self, schema: StructType, table_format: str, partition_clause: str = ""
    ) -> None:
        definition = f"({schema.toNullable().toDDL()}) USING {_quote_identifier(table_format)} {partition_clause}"
        layout = f"{'bucketed' if partition_clause else 'whole'}-{zlib.crc32(definition.encode()):08x}"
        if self.properties.get(_LAYOUT) == layout:
            return
        location = _quote_literal(files.join(self.root, "_database"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        if self.exists:
            self._drop_but_keep_files()
        self.spark.sql(
            f"CREATE TABLE {self.name} {definition} TBLPROPERTIES ('{_LAYOUT}' = '{layout}')"
        )
        self.exists, self.properties = True, {_LAYOUT: layout}

    def _drop_but_keep_files(self) -> None:
        set_placeholder_location = (
            f"SET LOCATION {_quote_literal(new_unique_path(self.root, '_dropped'))}"
        )
        for bucket in self._buckets():
            self._alter(f"PARTITION ({BUCKET} = {bucket}) {set_placeholder_location}")
        self._alter(set_placeholder_location)
        self.spark.sql(f"DROP TABLE {self.name}")

    def _buckets(self) -> set[str]:
        if not self.properties.get(_LAYOUT, "").startswith("bucketed"):
            return set()
        return {
            row[0].removeprefix(f"{BUCKET}=")
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
