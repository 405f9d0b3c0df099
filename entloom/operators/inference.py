"""Entity extraction over DataFrames of texts.

An extractor takes rows with an ``input_text`` and a ``model`` name, and adds the extracted spans as
``output`` and the duration of the model call alone as ``latency_ms``.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import OrderedDict, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Protocol

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entloom.frames import skew_aware_join, with_column_evaluated_once
from entloom.functions.patterns import Rules, find_spans
from entloom.functions.spans import SPANS_TYPE
from entloom.recognizers import Recognizer, WordList, as_spans
from entloom.runtime import ship_library

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("label", pa.string()),
            ("text", pa.string()),
            ("start_char", pa.int32()),
            ("end_char", pa.int32()),
        ]
    )
)

# LRU cache of the models loaded by this Python worker, least recently used first.
_recognizer_cache: OrderedDict[tuple[str, str], Recognizer] = OrderedDict()


class Extractor(Protocol):
    """Interface for extracting entity spans from a DataFrame of texts."""

    def extract(self, texts_df: DataFrame) -> DataFrame:
        """Add ``output`` and ``latency_ms`` to ``texts_df``, whose ``input_text`` must be non-null."""


def explode_spans(extracted_df: DataFrame, *keys: str) -> DataFrame:
    """Explode ``output`` into one row per span, keeping the ``keys`` columns."""
    spans_df = extracted_df.select(*keys, inline("output"))
    return spans_df.select(*keys, "start_char", "end_char", "label", "text")


@dataclass(frozen=True)
class RegexExtractor:
    """Applies the same regular expressions to every text in the JVM. Per-text latency is not measured."""

    rules: Rules

    def extract(self, texts_df: DataFrame) -> DataFrame:
        extracted_df = with_column_evaluated_once(
            texts_df, "output", find_spans(col("input_text"), self.rules)
        )
        return extracted_df.withColumn("latency_ms", lit(None).cast("double"))


@dataclass(frozen=True)
class ModelExtractor:
    """Runs user-supplied models on each partition, without a shuffle.

    ``load`` maps a model name to a recognizer. It runs on the executors, and each Python worker caches the
    ``keep`` most recently used models. With ``sort_by_model``, each partition is sorted by model so that a task
    loads each model at most once; disable it if all models fit in the cache. An error in a model fails the task.
    """

    load: Callable[[str], Recognizer]
    keep: int = 4
    sort_by_model: bool = True
    _identity: str = field(
        default_factory=lambda: uuid.uuid4().hex, init=False, repr=False
    )

    def extract(self, texts_df: DataFrame) -> DataFrame:
        ship_library(texts_df.sparkSession)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_score_batch(batch, self._recognizer) for batch in batches)

        input_df = (
            texts_df.sortWithinPartitions("model") if self.sort_by_model else texts_df
        )
        return input_df.mapInArrow(score_partition, _scored_schema(texts_df))

    def _recognizer(self, model_name: str) -> Recognizer:
        cache_key = self._identity, model_name
        if cache_key not in _recognizer_cache:
            while len(_recognizer_cache) >= self.keep:
                _recognizer_cache.popitem(last=False)
            _recognizer_cache[cache_key] = self.load(model_name)
        _recognizer_cache.move_to_end(cache_key)
        return _recognizer_cache[cache_key]


@dataclass(frozen=True)
class WordListExtractor:
    """Scores each text against its model's ``terms``, looked up by ``name`` in ``models``.

    Word lists totalling at most ``max_broadcast_bytes`` are broadcast, which avoids shuffling the texts.
    Above that threshold, each model's texts are hashed into buckets of about ``group_bytes``, and each
    bucket is cogrouped with a copy of only that model's word list.
    """

    models: DataFrame
    max_broadcast_bytes: int = 32 << 20
    group_bytes: int = 64 << 20

    def extract(self, texts_df: DataFrame) -> DataFrame:
        terms_df = self.models.select("name", to_json("terms").alias("terms")).dropna()
        total_bytes = (
            terms_df.agg(F.sum(octet_length("name") + octet_length("terms"))).first()[0]
            or 0
        )
        if total_bytes > self.max_broadcast_bytes:
            return self._extract_in_groups(texts_df)
        return _broadcast_word_lists(
            texts_df.sparkSession.sparkContext, frozenset(terms_df.collect())
        ).extract(texts_df)

    def _extract_in_groups(self, texts_df: DataFrame) -> DataFrame:
        ship_library(texts_df.sparkSession)
        row_bytes = octet_length("input_text") + 64
        bucket_counts_df = texts_df.groupBy("model").agg(
            ceil(F.sum(row_bytes) / self.group_bytes).alias("groups")
        )
        salted_df = skew_aware_join(texts_df, bucket_counts_df, ["model"]).select(
            *texts_df.columns,
            pmod(xxhash64(*texts_df.columns), "groups").alias("_group"),
        )
        replicated_terms_df = self.models.join(
            bucket_counts_df.toDF("name", "groups"), "name"
        ).select(
            "name", explode(sequence(lit(0), col("groups") - 1)).alias("group"), "terms"
        )
        schema = _scored_schema(texts_df)

        def score_bucket(texts: pa.Table, model: pa.Table) -> pa.Table:
            recognizer = WordList(model["terms"][0].as_py() if model.num_rows else None)
            return _score_batch(
                texts.drop_columns("_group"), lambda _: recognizer
            ).cast(to_arrow_schema(schema))

        cogrouped = salted_df.groupBy("model", "_group").cogroup(
            replicated_terms_df.groupBy("name", "group")
        )
        return cogrouped.applyInArrow(score_bucket, schema)


@lru_cache(maxsize=1)
def _broadcast_word_lists(
    context: SparkContext, lists: frozenset[tuple[str, str]]
) -> ModelExtractor:
    """Broadcast the word lists. Cached so that streaming workers reuse their automata until the lists change."""
    broadcast_lists = context.broadcast(dict(lists))

    def load_word_list(model_name: str) -> WordList:
        return WordList(json.loads(broadcast_lists.value.get(model_name, "[]")))

    return ModelExtractor(load_word_list, keep=len(lists) + 1, sort_by_model=False)


def _scored_schema(texts_df: DataFrame) -> StructType:
    return StructType(
        [
            *texts_df.schema,
            *StructType.fromDDL(f"output {SPANS_TYPE}, latency_ms double"),
        ]
    )


def _score_batch(
    batch: pa.RecordBatch | pa.Table, get_recognizer: Callable[[str], Recognizer]
) -> pa.RecordBatch | pa.Table:
    """Append span and latency columns to a batch, scoring its rows one model at a time."""
    texts = batch["input_text"].to_pylist()
    indexes_by_model = defaultdict(list)
    for index, model_name in enumerate(batch["model"].to_pylist()):
        indexes_by_model[model_name].append(index)

    outputs: list = [None] * len(texts)
    latencies = [0.0] * len(texts)
    for model_name, indexes in indexes_by_model.items():
        recognizer = get_recognizer(model_name)
        for index in indexes:
            start_time = time.perf_counter()
            result = recognizer(texts[index])
            latencies[index] = (time.perf_counter() - start_time) * 1000
            outputs[index] = as_spans(result)
    with_spans = batch.append_column("output", pa.array(outputs, _ARROW_SPANS_TYPE))
    return with_spans.append_column("latency_ms", pa.array(latencies, pa.float64()))
