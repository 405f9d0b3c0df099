"""An entity tagger trained on stored predictions, used as a substitute for pretrained models.

Tokens are BIO-tagged: outside any span (``O``), beginning a span (``B`` plus the label) or inside one (``I`` plus
the label). Training counts how often each tag occurs in each context, such as "a capitalised word after
'from'". Inference sums those frequencies as weighted votes over a token's contexts. Training is an aggregation,
the model is a table and inference is a join, so the model never has to fit in a single process.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    max_by,
    right,
    sort_array,
    struct,
    substr,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
    xxhash64,
    zip_with,
)

from entloom.frames import (
    skew_aware_join,
    compute_num_partitions,
    with_column_evaluated_once,
)
from entloom.functions import spans
from entloom.functions.arrays import let
from entloom.functions.patterns import find_spans
from entloom.functions.text import fingerprint
from entloom.operators.entities import compare_spans
from entloom.runtime import materialize, materialize_with_metrics

_OUTSIDE_TAG = "O"

_BROADCAST_VOTES = 100_000
_CHARACTERS_PER_TASK = 500_000

# A token's shape is the name of the rule that matched it, except for "sign" tokens, which use their own text.
_TOKEN_RULES = {
    "capitalised": r"\p{Lu}[\p{L}\p{M}]*+",
    "lower": r"[\p{L}\p{M}]++",
    "date": r"[0-9]++(?:[-/][0-9]++)++",
    "number": r"[0-9]++(?:[.,][0-9]++)*+",
    "sign": r"[^\s\p{Z}]",
}

# Each template defines a context as a list of (token attribute, relative offset) pairs. The "gist" attribute is
# the word itself for lowercase words and the shape for all other tokens.
_FEATURE_TEMPLATES = (
    [("word", 0)],
    [("shape", -1), ("suffix", 0), ("shape", 0)],
    [("word", -1), ("gist", 0)],
    [("gist", 0), ("suffix", 1), ("shape", 1)],
    [("gist", 0), ("shape", 1), ("word", 2)],
    [("shape", -1), ("shape", 0), ("shape", 1)],
    [("gist", -2), ("gist", -1), ("gist", 0)],
    [("gist", -1), ("gist", 0), ("gist", 1)],
    [("gist", 0), ("gist", 1), ("gist", 2)],
    [("gist", -2), ("gist", -1), ("gist", 0), ("gist", 1), ("gist", 2)],
)
_CONTEXT_RADIUS = 2


def split_train_test_by_time(
    records: DataFrame, holdout_period: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Drop incomplete records and split the rest into a training set and a test set covering the last ``holdout_period``."""
    valid_df = records.dropna(subset=["input_text", "output", "ts"])
    max_ts_micros = valid_df.agg(F.max(unix_micros("ts"))).first()[0] or 0
    is_held_out = col("ts") > timestamp_micros(
        lit(max_ts_micros - holdout_period // timedelta(microseconds=1))
    )
    return valid_df.where(~is_held_out), valid_df.where(is_held_out)


def with_true_spans(records: DataFrame) -> DataFrame:
    """Replace ``output`` with ``true_spans``: the spans that are complete and match the input text at their offsets."""

    def is_valid_span(span: Column, text: Column) -> Column:
        is_well_formed = spans.is_complete(span) & spans.is_within_bounds(
            span, text["length"]
        )
        return when(
            is_well_formed,
            spans.slice_text_blocks(text, span["start_char"], span["end_char"])
            == span["text"],
        )

    true_spans = let(
        spans.to_text_blocks(col("input_text")),
        lambda text: F.filter("output", lambda span: is_valid_span(span, text)),
    )
    return records.withColumn("true_spans", true_spans).drop("output")


def accuracy(tagged: DataFrame) -> DataFrame:
    """Return a single row with the precision, recall and F1 of ``output`` against ``true_spans``."""
    scores = compare_spans(tagged, col("true_spans"), col("output"))
    return scores.withColumn(
        "f1", try_divide(2 * col("matched"), col("stored_spans") + col("new_spans"))
    )


@dataclass(frozen=True)
class SpanTagger:
    """A tagger backed by a table of ``vote`` weights per ``context`` and ``tag``. Extraction ignores each row's model name."""

    votes: DataFrame

    @classmethod
    def train(cls, records: DataFrame) -> SpanTagger:
        """Train a tagger on the ground-truth spans of all ``records``."""
        examples = with_column_evaluated_once(
            with_true_spans(records), "tags", _character_tags(col("true_spans"))
        )
        tag_counts = (
            _extract_token_contexts(examples, [], tags=col("tags"))
            .groupBy("context", "tag")
            .count()
        )
        # Smoothing: adding one to the denominator down-weights rare contexts.
        vote = col("count") / (F.sum("count").over(Window.partitionBy("context")) + 1)
        return cls(
            tag_counts.select("context", "tag", vote.cast("decimal(7,6)").alias("vote"))
        )

    def extract(self, texts: DataFrame) -> DataFrame:
        texts_with_id = texts.withColumn("text_id", fingerprint("input_text"))
        token_keys = ["text_id", "start_char", "end_char", "index"]
        tagged = (
            self._token_votes(texts_with_id.select("text_id", "input_text").distinct())
            .groupBy(*token_keys, "tag")
            .agg(F.sum("vote").alias("votes"))
            .groupBy(*token_keys)
            .agg(max_by("tag", struct("votes", "tag")).alias("tag"))
            .where(col("tag") != _OUTSIDE_TAG)
            .groupBy("text_id")
            .agg(
                sort_array(collect_list(struct(*token_keys[1:], "tag"))).alias("tagged")
            )
        )
        predicted_spans = let(
            spans.to_text_blocks(col("input_text")),
            lambda text: _merge_tokens_into_spans(col("tagged"), text),
        )
        output = coalesce(predicted_spans, array().cast(spans.SPANS_TYPE))
        return skew_aware_join(texts_with_id, tagged, ["text_id"]).select(
            *texts.columns,
            output.alias("output"),
            lit(None).cast("double").alias("latency_ms"),
        )

    def _token_votes(self, texts: DataFrame) -> DataFrame:
        """Return all votes for each token, partitioned by ``text_id`` so that aggregating them needs no further shuffle."""
        texts, total_chars = materialize_with_metrics(
            texts, F.sum(length("input_text"))
        )
        num_partitions = compute_num_partitions(
            texts.sparkSession, total_chars or 0, _CHARACTERS_PER_TASK
        )
        contexts = _extract_token_contexts(
            texts.repartition(num_partitions, "text_id"), ["text_id"]
        )
        frequent_votes = broadcast(
            materialize(_keep_most_frequent_contexts(self.votes, _BROADCAST_VOTES))
        )
        # Force a sort-merge join: the planner estimates the contexts (ten rows per token) to be as small as their
        # source texts and would otherwise broadcast them.
        rare_matches = contexts.join(frequent_votes, "context", "left_anti").join(
            self.votes.hint("merge"), "context"
        )
        return contexts.join(frequent_votes, "context").unionByName(
            rare_matches.repartition(num_partitions, "text_id")
        )


def _keep_most_frequent_contexts(votes: DataFrame, limit: int) -> DataFrame:
    """Return the votes of the most frequent training contexts, keeping as many complete contexts as fit in ``limit`` rows."""
    context_window = Window.partitionBy("context")
    context_size = count("*").over(context_window)
    # A context's votes sum closer to one the more often it was seen, so the sum ranks contexts by frequency.
    votes_with_totals = votes.withColumns(
        {"say": F.sum("vote").over(context_window), "size": context_size}
    )
    top_votes = votes_with_totals.orderBy(desc("say"), "context").limit(limit)
    return (
        top_votes.withColumn("is_whole", context_size == col("size"))
        .where("is_whole")
        .select(*votes.columns)
    )


def _character_tags(true_spans: Column) -> Column:
    """Return one BIO tag per character up to the end of the last span. Where spans overlap, the later one takes precedence."""

    def build_tags(sorted_spans: Column) -> Column:
        def tag_until_next_span(span: Column, index: Column) -> Column:
            start, end = span["start_char"], span["end_char"]
            segment_end = coalesce(get(sorted_spans, index + 1)["start_char"], end)
            inside_tags = array_repeat(concat(lit("I"), span["label"]), end - start - 1)
            outside_tags = array_repeat(lit(_OUTSIDE_TAG), segment_end - end)
            return F.slice(
                concat(
                    array(concat(lit("B"), span["label"])), inside_tags, outside_tags
                ),
                1,
                segment_end - start,
            )

        leading_tags = array_repeat(
            lit(_OUTSIDE_TAG), get(sorted_spans, 0)["start_char"]
        )
        return concat(
            leading_tags, flatten(transform(sorted_spans, tag_until_next_span))
        )

    return let(
        sort_array(
            spans.select_span_fields(true_spans, "start_char", "end_char", "label")
        ),
        build_tags,
    )


def _extract_token_contexts(
    texts: DataFrame, keys: list[str], tags: Column | None = None
) -> DataFrame:
    """Return one row per token and hashed ``context``, with the token's position and, if ``tags`` is given, its ``tag``."""

    def build_token_features(token: Column, index: Column) -> Column:
        word = lower(token["text"])
        shape = when(token["label"] == "sign", word).otherwise(token["label"])
        fields = {
            "word": word,
            "suffix": right(word, lit(4)),
            "shape": shape,
            "gist": when(token["label"] == "lower", word).otherwise(shape),
            "start_char": token["start_char"],
            "end_char": token["end_char"],
            "index": index,
        }
        if tags is not None:
            fields["tag"] = coalesce(get(tags, token["start_char"]), lit(_OUTSIDE_TAG))
        return struct(*[value.alias(name) for name, value in fields.items()])

    def token_col_name(offset: int) -> str:
        return f"token_{offset + _CONTEXT_RADIUS}"

    padding = array_repeat(lit(None), _CONTEXT_RADIUS)
    tokens = transform(
        find_spans(col("input_text"), _TOKEN_RULES), build_token_features
    )
    token_count = array_size("padded") - 2 * _CONTEXT_RADIUS
    offsets = range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
    shifted_tokens = [
        F.slice("padded", offset + _CONTEXT_RADIUS + 1, token_count).alias(
            token_col_name(offset)
        )
        for offset in offsets
    ]
    context_hashes = [
        xxhash64(
            lit(template_id),
            *[
                coalesce(col(token_col_name(offset))[attribute], lit(""))
                for attribute, offset in template
            ],
        )
        for template_id, template in enumerate(_FEATURE_TEMPLATES)
    ]
    return (
        with_column_evaluated_once(texts, "padded", concat(padding, tokens, padding))
        .select(*keys, inline(arrays_zip(*shifted_tokens)))
        .select(
            *keys,
            f"{token_col_name(0)}.*",
            explode(array(*context_hashes)).alias("context"),
        )
    )


def _merge_tokens_into_spans(tagged: Column, text: Column) -> Column:
    """Merge a text's BIO-tagged tokens, sorted by position, into entity spans."""

    def get_label(token: Column) -> Column:
        return substr(token["tag"], lit(2))

    def is_continuation(index: Column) -> Column:
        token = get(tagged, index)
        previous_token = get(tagged, index - 1)
        extends_previous = (token["index"] == previous_token["index"] + 1) & (
            token["tag"] == concat(lit("I"), get_label(previous_token))
        )
        return extends_previous.eqNullSafe(True)

    def build_span(first_token: Column, last_token: Column) -> Column:
        start = first_token["start_char"]
        end = last_token["end_char"]
        return struct(
            get_label(first_token),
            spans.slice_text_blocks(text, start, end),
            start,
            end,
        )

    start_tokens = F.filter(tagged, lambda _, index: ~is_continuation(index))
    end_tokens = F.filter(tagged, lambda _, index: ~is_continuation(index + 1))
    return zip_with(start_tokens, end_tokens, build_span).cast(spans.SPANS_TYPE)
