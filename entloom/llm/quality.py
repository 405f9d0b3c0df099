"""Quality filters with thresholds adapted to the distribution of each language and source."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from entloom.frames import skew_aware_join
from entloom.llm import quantiles
from entloom.llm.ragged import Ragged, arrow_struct, is_duplicated, concat_ranges
from entloom.llm.texts import (
    NOT_SPACE,
    is_utf8_char_start,
    build_byte_mask,
    is_ascii_upper,
    map_texts,
    hash_shingles,
    tokenize,
)
from entloom.runtime import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_SYMBOLS = build_byte_mask(rb"[#*$%&|<>]")
_NOT_NEWLINE = build_byte_mask(rb"[^\n]")
_REPEAT_WINDOW = 3


class QualitySignal(NamedTuple):
    """The ratio of two count columns. ``least_spread`` is the minimum interquartile range (IQR) used for thresholds."""

    part: str
    whole: str
    least_spread: float
    may_be_too_low: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.part, self.whole)


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, may_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.02),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.1),
}


def compute_quality_counts(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``source`` and :data:`COUNT_COLUMNS`, computed on its full text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts
    lines that contain a word, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by trigrams that occur more than once. Lines and trigrams are compared by 64-bit hashes.
    """
    counts = map_texts(
        "text",
        _compute_block_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    keys = ["doc_id", "lang", "source"]
    return documents.select(*keys, counts.alias("counts")).select(*keys, "counts.*")


def sketch_signals(counts_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from all documents with at least one word."""
    signal_map = create_map(
        *[col for name, signal in SIGNALS.items() for col in (lit(name), signal.value)]
    )
    signals_df = counts_df.select(
        "lang", "source", explode(signal_map).alias("signal", "value")
    )
    return quantiles.build_sketch(
        signals_df, ["lang", "source", "signal"], F.col("value")
    )


def compute_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds of each ``signal`` per ``lang`` and ``source``.

    The thresholds are Tukey fences, ``iqr_multiplier`` times the IQR beyond the quartiles. Unlike a percentile
    cutoff, they drop nothing from a clean source. A group with fewer than ``min_documents`` falls back to the
    merged sketch of its language or, if that is also too small, of the whole corpus.
    """
    levels = {
        "own": ["lang", "source", "signal"],
        "language": ["lang", "signal"],
        "corpus": ["signal"],
    }
    groups_df = sketches.select(*levels["own"]).distinct()
    for level, keys in levels.items():
        level_df = quantiles.estimate_quantiles(
            quantiles.merge(sketches, keys), keys, {"lower": 0.25, "upper": 0.75}
        )
        level_df = level_df.where(
            F.col("count") >= (0 if level == "corpus" else min_documents)
        )
        level_df = level_df.select(
            struct(*keys).alias("key"), struct("lower", "upper").alias(level)
        )
        groups_df = skew_aware_join(
            groups_df.withColumn("key", struct(*keys)), level_df, ["key"]
        )

    quartiles = coalesce(*levels)
    min_iqr = create_map(
        *[
            lit(item)
            for name, signal in SIGNALS.items()
            for item in (name, signal.least_spread)
        ]
    )
    margin = iqr_multiplier * greatest(
        quartiles["upper"] - quartiles["lower"], min_iqr[F.col("signal")]
    )
    has_lower_bound = F.col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.may_be_too_low]
    )
    low = when(has_lower_bound, quartiles["lower"] - margin).otherwise(0.0)
    return groups_df.select(
        *levels["own"], low.alias("low"), (quartiles["upper"] + margin).alias("high")
    )


def evaluate_quality(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Return :func:`compute_quality_counts` plus ``base_failed``, ``unusual`` (outlier signals) and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` or more than ``max_repeat_percent``
    repeated words. Otherwise it is kept unless a signal falls outside the inclusive bounds that
    :func:`compute_thresholds` gives for its language and source. The texts are read once and never shuffled.

    A null or empty text has zero counts and no outlier signals. A null language or source forms its own
    group. Every row is evaluated and counted, including duplicates and null ids. Extra columns are ignored,
    and empty input produces empty output.
    """
    counts_df = materialize(compute_quality_counts(documents))
    group_key = struct("lang", "source").alias("group")
    limits_by_signal = map_from_entries(
        collect_list(struct("signal", struct("low", "high")))
    ).alias("limits")
    limits_df = (
        compute_thresholds(
            materialize(sketch_signals(counts_df)), iqr_multiplier, min_documents
        )
        .groupBy(group_key)
        .agg(limits_by_signal)
    )

    outliers = [
        when(
            ~signal.value.between(
                F.col("limits")[name]["low"], F.col("limits")[name]["high"]
            ),
            name,
        )
        for name, signal in SIGNALS.items()
    ]
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    evaluated_df = skew_aware_join(
        counts_df.select("*", group_key), limits_df, ["group"]
    ).select(
        *counts_df.columns,
        base_failed.alias("base_failed"),
        array_compact(array(*outliers)).alias("unusual"),
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (size("unusual") == 0)
    )


def _compute_block_counts(texts: Ragged) -> pa.StructArray:
    words = tokenize(texts)
    lines = tokenize(texts, _NOT_NEWLINE)
    nonblank_lines = lines.hashes.where(
        np.searchsorted(words.starts, lines.ends)
        > np.searchsorted(words.starts, lines.starts)
    )
    return arrow_struct(
        n_words=words.hashes.lengths,
        word_chars=texts.count(
            NOT_SPACE.take(texts.values) & is_utf8_char_start(texts.values)
        ),
        n_symbols=texts.count(_SYMBOLS.take(texts.values)),
        n_dup_lines=nonblank_lines.lengths - nonblank_lines.distinct().lengths,
        n_repeat_words=_count_repeated_words(words.hashes),
        n_lines=nonblank_lines.lengths,
        n_capitals=texts.count(is_ascii_upper(texts.values)),
    )


def _count_repeated_words(words: Ragged) -> np.ndarray:
    shingles = hash_shingles(words, _REPEAT_WINDOW)
    row_salted_hashes = shingles.values + shingles.owners.astype(np.uint64)
    repeat_starts = concat_ranges(words.offsets[:-1], shingles.lengths)[
        is_duplicated(row_salted_hashes)
    ]
    is_covered = np.zeros(len(words.values), bool)
    is_covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return words.count(is_covered)
