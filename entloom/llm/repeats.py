"""Exact substring deduplication using Burrows-Wheeler transforms (BWTs) built column by column.

Building one BWT for the whole corpus would be sequential, so texts are split into overlapping chunks. Every
window of the minimum repeat length has an anchor (its minimizer: the substring with the smallest hash), and
consecutive windows that share an anchor form a chunk, identified by its hash in the ``piece`` column. Equal
windows have equal anchors, so chunks can be partitioned by anchor and indexed in parallel without missing a repeat.

Word-level repeats are found by the same search, after replacing each word with a fixed-size hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    floor,
    lit,
    struct,
    xxhash64,
)

from entloom.frames import skew_aware_join
from entloom.llm.bwt import BwtBuilder
from entloom.llm.ragged import Ragged, arrow_lists, arrow_struct
from entloom.llm.steps import (
    colocate_by_key,
    materialize_and_clean_up,
    releasing_shuffles,
    align_batches_to_groups,
)
from entloom.llm.texts import NOT_SPACE, map_batches, runs, tokenize, encode_utf8
from entloom.runtime import materialize, materialize_with_metrics

_WINDOWS_PER_BATCH = 1 << 16
_BWT_BATCH_BYTES = 1 << 19
_WORD_BYTES = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_STRINGS_SCHEMA = "anchor bigint, piece binary, pivot int, copies bigint, is_crowded boolean, content binary"
_BWT_STATE_SCHEMA = "pieces array<binary>, state binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_PASSAGES_SCHEMA = "passages array<struct<start: bigint, end: bigint, n_words: bigint>>"


class BwtConfig(NamedTuple):
    """Tuning options for BWT construction. None of them affects the result.

    Each step inserts one symbol of ``symbol_bytes`` per string. Every ``steps_per_pass`` steps, the BWTs and
    longest common prefix (LCP) arrays are written to shared storage, and the next pass reads them sequentially.
    An anchor with more than ``max_pieces`` distinct chunks is skewed (``is_crowded``), and its chunks are split
    again using longer anchors.
    """

    symbol_bytes: int = 16
    steps_per_pass: int = 24
    max_pieces: int = 2048


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    construction: BwtConfig = BwtConfig(),
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, ``end``) and the ``kept`` bytes, which
    are binary because a span may end inside a character. All occurrences are removed, including overlapping ones
    and those within a single document. Matches never cross document boundaries.

    A passage of many short words, or one with different line wrapping, may repeat without ``length`` equal bytes.
    If ``passage_words`` is set, a second search adds ``passages``: the maximal spans covered by repeated sequences
    of that many words, ignoring differences in ASCII whitespace. Each has ``n_words`` and its ``start`` and ``end``
    byte offsets in the input. Passages are only reported and do not affect what is removed.

    A null text is treated as empty, and a text shorter than ``length`` bytes is unchanged. Every row counts as a
    document, even with a null or duplicate id, so duplicate rows match each other and all lose their text. Extra
    columns are ignored, and empty input produces empty output.
    """
    if not 1 <= construction.symbol_bytes <= length:
        raise ValueError(
            "A symbol must have at least one byte, and no more than a repeat."
        )
    if passage_words is not None and passage_words < 1:
        raise ValueError("A passage must have at least one word.")
    spark = documents.sparkSession
    doc_key = struct("doc_id", xxhash64("text").alias("checksum"))
    texts = documents.select(
        doc_key.alias("id"),
        encode_utf8("text").alias("content"),
        lit(1).alias("copies"),
    )
    annotated_df, schema = texts, _RESULT_SCHEMA
    with releasing_shuffles(spark):
        if passage_words:
            word_spans_df = materialize_and_clean_up(
                spark,
                partial(_find_repeated_word_spans, texts, passage_words, construction),
            )
            annotated_df, schema = (
                annotated_df.join(word_spans_df, "id", "left"),
                f"{schema}, {_PASSAGES_SCHEMA}",
            )
        spans_df = _find_repeated_spans(
            texts, length, _anchor_lengths(length), construction
        )
        annotated_df = annotated_df.join(
            materialize(_collect_spans_by_text(spans_df, "spans")), "id", "left"
        )
    return map_batches(
        annotated_df.select("id.doc_id", "*").drop("id", "copies"),
        _remove_repeated_spans,
        schema,
    )


def _anchor_lengths(length: int) -> list[int]:
    return sorted({-(-length // 3), length - length // 12, length})


def _collect_spans_by_text(spans_df: DataFrame, output_col: str) -> DataFrame:
    return spans_df.groupBy("id").agg(
        collect_set(struct("start", "end")).alias(output_col)
    )


def _find_repeated_word_spans(
    texts: DataFrame, words: int, how: BwtConfig
) -> DataFrame:
    """Return ``id`` and ``word_spans`` (in word offsets) for texts with repeats of at least ``words`` words."""
    length = words * _WORD_BYTES
    how = how._replace(symbol_bytes=min(how.symbol_bytes, length))
    hashed_df = map_batches(texts, _hash_words, texts.schema.simpleString())
    spans_df = _find_repeated_spans(hashed_df, length, _anchor_lengths(length), how)
    # Hashes of different words can share a prefix or suffix, so trim spans to word boundaries.
    aligned_df = spans_df.withColumns(
        {
            "start": ceil(col("start") / _WORD_BYTES),
            "end": floor(col("end") / _WORD_BYTES),
        }
    )
    return _collect_spans_by_text(
        aligned_df.where(col("end") - col("start") >= words), "word_spans"
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for block, texts in Ragged.of_bytes(batch["content"]).blocks():
            words = tokenize(texts).hashes
            hashes = words.holding(
                words.values.view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES]
            )
            content = [row.tobytes() for row in hashes]
            yield {
                "id": batch["id"][block],
                "content": content,
                "copies": batch["copies"][block],
            }


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], how: BwtConfig
) -> DataFrame:
    """Return the ``id``, ``start`` and ``end`` of repeated spans, counting each text as ``copies`` occurrences."""
    locations_df = map_batches(
        texts,
        partial(_split_into_chunks, length, anchor_lengths[0]),
        f"id {texts.schema['id'].dataType.simpleString()}, offset int, size int, pivot int, reach int, "
        "copies bigint, anchor bigint, piece binary",
    )
    locations_df = materialize(locations_df)
    # Drop chunks whose anchor occurs only once, since they have nothing to match against.
    shared_anchors_df = (
        locations_df.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
        .select("anchor")
    )
    locations_df = materialize(
        locations_df.join(materialize(shared_anchors_df), "anchor", "left_semi")
    )
    chunks_df, has_skew = materialize_with_metrics(
        _deduplicate_chunks(texts, locations_df, how.max_pieces), bool_or("is_crowded")
    )

    repeats_df = _find_repeats_with_bwt(
        chunks_df.where("not is_crowded"), length, 2 * length - anchor_lengths[0], how
    )
    if has_skew:
        # The recursion terminates: once an anchor spans a whole window, all its chunks are identical.
        skewed_df = chunks_df.where("is_crowded").select(
            col("piece").alias("id"), "content", "copies"
        )
        repeats_df = repeats_df.union(
            _find_repeated_spans(skewed_df, length, anchor_lengths[1:], how)
        )
    start = col("offset") + col("start")
    end = col("offset") + col("reach") + col("end")
    return materialize(
        locations_df.join(repeats_df, "piece").select(
            "id", start.alias("start"), end.alias("end")
        )
    )


def _deduplicate_chunks(
    texts: DataFrame, locations_df: DataFrame, max_chunks: int
) -> DataFrame:
    """Return one row per distinct chunk, with its content and occurrence count."""
    chunks_df = locations_df.groupBy("anchor", "piece", "pivot", "size").agg(
        F.sum("copies").alias("copies"), F.min(struct("id", "offset")).alias("origin")
    )
    chunks_df = materialize(chunks_df)
    skewed_anchors_df = (
        chunks_df.groupBy("anchor").count().where(col("count") > max_chunks)
    )
    chunk_spec = struct(
        *chunks_df.columns[:-1],
        "origin.offset",
        col("count").isNotNull().alias("is_crowded"),
    )
    specs_df = (
        skew_aware_join(chunks_df, skewed_anchors_df, ["anchor"])
        .groupBy("origin.id")
        .agg(collect_list(chunk_spec).alias("orders"))
    )
    return map_batches(
        texts.drop("copies").join(specs_df, "id"), _extract_chunks, _STRINGS_SCHEMA
    )


def _find_repeats_with_bwt(
    chunks_df: DataFrame, length: int, max_chunk_bytes: int, how: BwtConfig
) -> DataFrame:
    """Return the ``piece``, ``start`` and ``end`` of the repeats found from the LCP arrays."""
    states_df = map_batches(
        colocate_by_key(chunks_df, "anchor"), partial(_begin, how), _BWT_STATE_SCHEMA
    )
    steps = max_chunk_bytes // how.symbol_bytes + 2
    for _ in range(2 * how.steps_per_pass, steps, how.steps_per_pass):
        states_df = map_batches(
            materialize(states_df),
            partial(_advance_bwt_builds, how.steps_per_pass),
            _BWT_STATE_SCHEMA,
        )
    finish_builds = partial(_finish_bwt_builds, how.steps_per_pass, length)
    return map_batches(
        materialize(states_df), finish_builds, "piece binary, start int, end int"
    )


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the covered width on each iteration."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    mixed = head >> 15
    mixed ^= head
    mixed *= _HASH_MULTIPLIER
    mixed += tail
    return mixed


def _iter_chunk_bounds(
    texts: Ragged, length: int, anchor_length: int
) -> Iterator[np.ndarray]:
    """Yield the row index, start, end and anchor position of every chunk, processing windows in bounded batches."""
    boundaries = np.sort(np.concatenate([texts.offsets, texts.offsets - length + 1]))
    for batch_start in range(0, len(texts.values) - length + 1, _WINDOWS_PER_BATCH):
        content = texts.values[
            batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1
        ]
        hashes = _rolling_reduce(
            content.astype(np.uint32), anchor_length, _combine_hashes
        )
        # Pack the position into the low bits so the leftmost anchor wins ties. Doubles fit both and compare fastest.
        sort_keys = hashes * float(len(content)) + np.arange(len(hashes), dtype=float)
        anchors = _rolling_reduce(sort_keys, length - anchor_length + 1, np.minimum)

        is_split = np.ones(len(anchors) + 1, bool)
        is_split[1:-1] = anchors[1:] != anchors[:-1]
        is_split[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [batch_start, batch_start + len(anchors)]
                    )
                )
            ]
            - batch_start
        ] = True
        splits = np.flatnonzero(is_split)
        starts = batch_start + splits[:-1]
        ends = batch_start + splits[1:] + length - 1
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        anchor_positions = batch_start + anchors[splits[:-1]].astype(np.int64) % len(
            content
        )
        yield np.array([rows, starts, ends, anchor_positions])[
            :, ends <= texts.offsets[rows + 1]
        ]


def _split_into_chunks(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the location, content hash and anchor hash of each chunk.

    A run of identical chunks, as in periodic text, is collapsed into one row. ``reach`` is the distance in bytes
    from the start of its first chunk to the start of its last.
    """
    for batch in batches:
        for block, texts in Ragged.of_bytes(batch["content"]).blocks():
            if texts.lengths.max() < length:
                continue
            rows, starts, ends, anchors = np.concatenate(
                list(_iter_chunk_bounds(texts, length, anchor_length)), axis=1
            )
            content = memoryview(texts.values)
            hashes = [
                xxhash.xxh3_128_digest(content[span])
                for span in map(slice, starts.tolist(), ends.tolist())
            ]
            hashes_by_text = Ragged(
                np.array(hashes, "S16"),
                np.searchsorted(rows, np.arange(len(texts) + 1)),
            )
            first_indices = np.flatnonzero(hashes_by_text.run_starts())
            last_indices = np.append(first_indices[1:], len(rows)) - 1
            yield {
                "id": batch["id"][block].take(rows[first_indices]),
                "offset": (starts - texts.offsets[rows])[first_indices],
                "size": (ends - starts)[first_indices],
                "pivot": (anchors - starts)[first_indices],
                "reach": starts[last_indices] - starts[first_indices],
                "copies": batch["copies"][block].to_numpy()[rows[first_indices]]
                * (last_indices - first_indices + 1),
                "anchor": np.array(
                    [
                        xxhash.xxh3_64_intdigest(content[pos : pos + anchor_length])
                        for pos in anchors[first_indices].tolist()
                    ],
                    np.uint64,
                ).view(np.int64),
                "piece": pa.array(hashes).take(first_indices),
            }


def _extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for block, texts in Ragged.of_bytes(batch["content"]).blocks():
            specs_by_text = batch["orders"][block]
            specs, content = (
                pa.RecordBatch.from_struct_array(specs_by_text.flatten()),
                texts.values.tobytes(),
            )
            starts = (
                texts.offsets[:-1].repeat(specs_by_text.value_lengths())
                + specs["offset"].to_numpy()
            )
            spans = map(
                slice, starts.tolist(), (starts + specs["size"].to_numpy()).tolist()
            )
            yield {name: specs[name] for name in specs.column_names} | {
                "content": [content[span] for span in spans]
            }


def _begin(how: BwtConfig, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Pack whole anchor groups into BWT builders and run the first pass. Duplicated chunks are inserted twice."""
    for batch in align_batches_to_groups(batches, "anchor"):
        batch = batch.take(
            np.arange(len(batch)).repeat(np.minimum(batch["copies"].to_numpy(), 2))
        )
        group_offsets = np.append(
            np.unique(batch["anchor"].to_numpy(), return_index=True)[1], len(batch)
        )
        content = Ragged.of_bytes(batch["content"])
        for groups, _ in Ragged(content.values, content.offsets[group_offsets]).blocks(
            _BWT_BATCH_BYTES
        ):
            chunks = batch[group_offsets[groups.start] : group_offsets[groups.stop]]
            builder = BwtBuilder.of(
                Ragged.of_bytes(chunks["content"]),
                chunks["pivot"].to_numpy(),
                how.symbol_bytes,
            )
            yield _serialize_bwt_state(
                chunks["piece"], builder.with_columns(how.steps_per_pass)
            )


def _serialize_bwt_state(chunk_ids: pa.Array, builder: BwtBuilder) -> dict:
    return {
        "pieces": arrow_lists(np.array([0, len(chunk_ids)]), chunk_ids),
        "state": [builder.to_bytes()],
    }


def _resume_bwt_builds(
    steps: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, BwtBuilder]]:
    for batch in batches:
        for chunk_ids, state in zip(batch["pieces"], batch["state"], strict=True):
            yield chunk_ids.values, BwtBuilder.from_bytes(state.as_py()).with_columns(
                steps
            )


def _advance_bwt_builds(
    steps: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    return (
        _serialize_bwt_state(chunk_ids, builder)
        for chunk_ids, builder in _resume_bwt_builds(steps, batches)
    )


def _finish_bwt_builds(
    steps: int, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for chunk_ids, builder in _resume_bwt_builds(steps, batches):
        chunk_indices, starts, ends = builder.repeats(length)
        hashes = Ragged.of_bytes(chunk_ids).values.view("S16")
        is_first_copy = np.append(True, hashes[1:] != hashes[:-1])[chunk_indices]
        yield {
            "piece": chunk_ids.take(chunk_indices[is_first_copy]),
            "start": starts[is_first_copy],
            "end": ends[is_first_copy],
        }


def _remove_repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for block, texts in Ragged.of_bytes(batch["content"]).blocks():
            removed = _merge_spans(texts, batch["spans"][block])
            starts, ends = removed.values.T
            result = {
                "doc_id": batch["doc_id"][block],
                "n_bytes": texts.lengths,
                "removed": arrow_lists(
                    removed.offsets, arrow_struct(start=starts, end=ends)
                ),
                "kept": list(map(_delete_byte_ranges, texts, removed)),
            }
            if "word_spans" in batch.column_names:
                result["passages"] = _build_passages(texts, batch["word_spans"][block])
            yield result


def _merge_spans(texts: Ragged, spans: pa.Array) -> Ragged:
    """Merge each text's overlapping or adjacent ``spans`` into maximal (start, end) intervals."""
    rows = np.arange(len(texts)).repeat(spans.value_lengths().fill_null(0))
    # Pad by one position between texts so spans from different texts never merge.
    base_offsets = texts.offsets + np.arange(len(texts) + 1)
    starts, ends = (
        np.sort(base_offsets[rows] + endpoints.to_numpy())
        for endpoints in spans.flatten().flatten()
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    rows = rows[is_gap[:-1]]
    starts = starts[is_gap[:-1]] - base_offsets[rows]
    ends = ends[is_gap[1:]] - base_offsets[rows]
    return Ragged(
        np.column_stack([starts, ends]),
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def _build_passages(texts: Ragged, word_spans: pa.Array) -> pa.Array:
    starts, ends = runs(texts, NOT_SPACE.take(texts.values))
    passages = _merge_spans(starts, word_spans)
    start_words, stop_words = passages.values.T + starts.offsets[passages.owners]
    base_offsets = texts.offsets[passages.owners]
    byte_spans = arrow_struct(
        start=starts.values[start_words] - base_offsets,
        end=ends[stop_words - 1] - base_offsets,
        n_words=stop_words - start_words,
    )
    return arrow_lists(passages.offsets, byte_spans)


def _delete_byte_ranges(text: np.ndarray, removed: np.ndarray) -> bytes:
    boundaries = [0, *removed.ravel().tolist(), len(text)]
    return b"".join(
        text[span] for span in map(slice, boundaries[::2], boundaries[1::2])
    )
