"""The catalog: a parent table of creatures and three child tables, all keyed by ``creature_id``."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, lit

from entloom.frames import union_all
from entloom.operators.ordering import top_k
from entloom.sources.tables import read_table

KEY = "creature_id"
ATTRIBUTES = ("name", "height", "weight", "base_experience")

# Maps each table to its name column. The order must match the ``Catalog`` fields.
NAME_COLUMNS = {
    "creature": "name",
    "creature_type": "type_name",
    "creature_stats": "stat_name",
    "creature_ability": "ability_name",
}


class Catalog(NamedTuple):
    """The four tables of one catalog."""

    creatures: DataFrame
    types: DataFrame
    stats: DataFrame
    abilities: DataFrame

    @classmethod
    def load(cls, reader: Callable[[str], DataFrame]) -> Catalog:
        """Build a catalog by calling ``reader`` with each table name."""
        return cls(*map(reader, NAME_COLUMNS))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalog:
        """Read a catalog from a directory of input tables."""
        return cls.load(lambda name: read_table(spark, data_dir, name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables, keyed by table name."""
        return dict(zip(NAME_COLUMNS, self, strict=True))

    def children(self) -> dict[str, DataFrame]:
        """Return the three child tables, keyed by table name."""
        return {name: df for name, df in self.tables().items() if name != "creature"}


def union_table_results(results: dict[str, DataFrame]) -> DataFrame:
    """Union the per-table results, adding a leading ``table_name`` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )


def table_sizes(catalog: Catalog) -> DataFrame:
    """Return the row count and distinct creature count of each table."""
    count_exprs = count("*").alias("row_count"), count_distinct(KEY).alias(
        "creature_count"
    )
    return union_table_results(
        {name: df.agg(*count_exprs) for name, df in catalog.tables().items()}
    )


def preview(catalog: Catalog, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of each table, ordered by id and name for deterministic output."""
    sort_order = [asc_nulls_last(KEY), asc_nulls_last("name")]
    projected = {
        name: df.select(KEY, col(NAME_COLUMNS[name]).alias("name"))
        for name, df in catalog.tables().items()
    }
    return union_table_results(
        {name: top_k(df, sort_order, num_rows) for name, df in projected.items()}
    )
