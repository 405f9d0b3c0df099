"""Streaming upserts of incoming payloads into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from entloom.frames import repartition_if_small
from entloom.stores.catalog import CatalogStore
from entloom.streaming.batches import create_foreach_batch_writer


def merge_payloads(payloads: DataFrame, root: str) -> DataStreamWriter:
    """Merge each micro-batch into the :class:`CatalogStore` at ``root``.

    A creature is only overwritten by a newer document, so late, duplicate and replayed payloads are safe.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        CatalogStore(batch_df.sparkSession, root).merge(repartition_if_small(batch_df))

    return create_foreach_batch_writer(payloads, root, merge_batch)
