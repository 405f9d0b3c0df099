"""An exact Jaccard self-join on word shingles, using R-trees over count vectors.

A corpus is too large for one R-tree, so the sets are first grouped into blocks by lossless prefix filtering:
similar sets share at least one of their rarest shingles. Within each block, R-trees generate the candidate
pairs whose count vectors allow enough overlap, and the candidates are verified against their full texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    inline,
    lag,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)

from entloom.frames import skew_aware_join
from entloom.llm.counters import count_slots
from entloom.llm.ragged import (
    Ragged,
    arrow_lists,
    concat_aranges,
    isin_sorted,
    concat_ranges,
)
from entloom.llm.rtree import NUM_HASH_BUCKETS, Points, RTree, count_vectors
from entloom.llm.steps import (
    colocate_by_key,
    releasing_shuffles,
    align_batches_to_groups,
)
from entloom.llm.texts import (
    lower_ascii,
    map_batches,
    hash_shingles,
    tokenize,
    encode_utf8,
)
from entloom.operators.graphs import connected_components
from entloom.runtime import materialize

_SKETCH_BITS = 20
_NUM_LANDMARKS = 256
_NUM_NEAREST = 3
_MAX_HOPS = 4


class SimilarityConfig(NamedTuple):
    """Match criteria: documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def sets_of(self, texts: Ragged) -> Ragged:
        return hash_shingles(
            tokenize(lower_ascii(texts)).hashes, self.shingle_words
        ).distinct()


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for a Jaccard similarity self-join.

    ``membership`` maps each ``doc_id`` to its ``n_shingles`` and its ``representative``, the smallest id with the
    same shingle set. Only representatives are joined, so exact duplicates add nothing to the cost of the join.

    A text shorter than the shingle width produces one shingle. Null texts and texts without words never match.
    Each id must identify a single text: duplicate rows count once, and rows with a null id are dropped. The
    threshold is inclusive. Other columns are ignored, and empty input produces empty output.
    """

    similarity: SimilarityConfig
    tile_rows: int
    membership: DataFrame
    entries: DataFrame
    texts: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        tile_rows: int = 4096,
    ) -> JaccardJoin:
        """Index the documents. Blocks with more than ``tile_rows`` sets are split into tiles and searched in parallel."""
        if not 0 < similarity.percent <= 100:
            raise ValueError("The similarity must be between 1 and 100 percent.")
        texts = documents.dropna(subset="doc_id").select(
            "doc_id", encode_utf8("text").alias("text")
        )
        with releasing_shuffles(documents.sparkSession):
            compute_signatures = partial(
                _compute_set_signatures,
                similarity,
                _estimate_shingle_frequency(texts, similarity),
            )
            schema = "doc_id bigint, size bigint, content binary, counts binary, rarest array<bigint>"
            signatures = materialize(map_batches(texts, compute_signatures, schema))
            signature_aggs = [
                first(name).alias(name) for name in ("size", "counts", "rarest")
            ]
            sets = (
                signatures.where("size > 0")
                .groupBy("content")
                .agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
            )
            sets = materialize(sets)
            entries = _build_block_entries(sets, similarity.percent)

        representatives = sets.select("content", col("doc_id").alias("first"))
        membership = signatures.join(representatives, "content", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("first", "doc_id").alias("representative"),
        )
        return cls(similarity, tile_rows, membership.distinct(), entries, texts)

    def links(self) -> DataFrame:
        """Return every matching pair of representatives, with ``first`` < ``second``, and its ``similarity``."""
        return self._verified(
            self._across_components(self.entries.withColumn("component", col("doc_id")))
        ).distinct()

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its component.

        A large cluster of near-duplicates has too many edges to enumerate, so each set is first compared with a
        few nearest neighbours, which connects almost everything within a few hops. The full search then only
        needs to generate pairs not already known to be connected. The result is the same as using all edges.
        """
        with releasing_shuffles(self.entries.sparkSession):
            nearest_edges = materialize(
                self._verified(self._nearest()).select("first", "second")
            )
            labels = materialize(_propagate_min_labels(nearest_edges))
            labelled_entries = self.entries.join(labels, "doc_id", "left")
            labelled_entries = materialize(
                labelled_entries.withColumn(
                    "component", coalesce("component", "doc_id")
                )
            )
            edges = nearest_edges.union(
                self._verified(self._across_components(labelled_entries)).select(
                    "first", "second"
                )
            )
            roots = connected_components(
                _relabel_ids(edges, labels, "first", "second").where("first != second")
            )

        members = self.membership.withColumnRenamed("representative", "component_id")
        return _relabel_ids(
            _relabel_ids(members, labels, "component_id"), roots, "component_id"
        )

    def _nearest(self) -> DataFrame:
        """Return each entry's top candidates among the landmarks of its block.

        In a small block every entry is a landmark; a large block is sampled. The entry with the fewest rarer
        shingles is always a landmark, because it is the most likely original of a group of near-duplicates.
        """
        original = min_by(
            "doc_id", struct(col("size") - col("remaining"), "doc_id")
        ).alias("original")
        block_stats = self.entries.groupBy("block").agg(
            count("*").alias("count"), original
        )
        entries = skew_aware_join(self.entries, block_stats, ["block"])
        is_landmark = (_salt(ceil(col("count") / _NUM_LANDMARKS)) == 0) | (
            col("doc_id") == col("original")
        )
        tile_assignments = _assign_tiles(
            lit(True), ceil(col("count") / self.tile_rows), is_landmark, lit(1)
        )
        return self._proposed(
            entries.withColumn("component", col("doc_id")),
            tile_assignments,
            _NUM_NEAREST,
        )

    def _across_components(self, entries: DataFrame) -> DataFrame:
        """Return all candidate pairs that span two components. A block's largest component does not need to probe."""
        component_sizes = entries.groupBy("block", "component").count()
        largest = F.max(struct("count", "component"))
        block_stats = component_sizes.groupBy("block").agg(
            largest["component"].alias("largest"),
            ceil((F.sum("count") - largest["count"]) / self.tile_rows).alias(
                "probe_parts"
            ),
            ceil(F.sum("count") / self.tile_rows).alias("point_parts"),
        )
        is_probe = col("component") != col("largest")
        tile_assignments = _assign_tiles(
            is_probe, col("probe_parts"), lit(True), col("point_parts")
        )
        return self._proposed(
            skew_aware_join(
                entries, block_stats.where("probe_parts > 0"), ["block"], "inner"
            ),
            tile_assignments,
            None,
        )

    def _proposed(
        self, entries: DataFrame, tile_assignments: Column, nearest: int | None
    ) -> DataFrame:
        tiled_entries = entries.select(
            "doc_id", *Points._fields[1:], inline(tile_assignments)
        )
        search = partial(_search_candidates, self.similarity.percent, nearest)
        return map_batches(
            colocate_by_key(tiled_entries, "tile"),
            search,
            "first bigint, second bigint",
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        # The number of pairs grows with the corpus, so force a sort-merge join instead of a broadcast.
        endpoints = pairs.withColumn("doc_id", explode(array("first", "second"))).hint(
            "merge"
        )
        endpoints = endpoints.join(self.texts, "doc_id")
        text_pairs = endpoints.groupBy("first", "second").agg(
            F.min("text").alias("one"), F.max("text").alias("other")
        )
        return map_batches(
            text_pairs,
            partial(_verify_candidates, self.similarity),
            "first bigint, second bigint, similarity double",
        )


def deduplicate_by_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each component from :meth:`JaccardJoin.components`.

    All columns are preserved and duplicate rows are kept once. Documents with a null id belong to no
    component and are retained.
    """
    duplicates = components.where(col("doc_id") != col("component_id"))
    return documents.join(duplicates, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Give each ``doc_id`` in the graph a provisional ``component``: the smallest id within ``_MAX_HOPS`` hops."""
    symmetric_edges = edges.union(edges.select("second", "first")).toDF(
        "doc_id", "neighbour"
    )
    candidate_labels = symmetric_edges.select(
        "doc_id", least("doc_id", "neighbour").alias("component")
    )
    for _ in range(_MAX_HOPS):
        labels = candidate_labels.groupBy("doc_id").agg(
            F.min("component").alias("component")
        )
        candidate_labels = skew_aware_join(
            symmetric_edges,
            labels.toDF("neighbour", "component"),
            ["neighbour"],
            "inner",
        )
    return labels


def _relabel_ids(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace each id in ``columns`` with its label from the two-column ``labels`` mapping, if it has one."""
    for column in columns:
        labelled = skew_aware_join(df, labels.toDF(column, "label"), [column])
        df = labelled.withColumn(column, coalesce("label", column)).select(*df.columns)
    return df


def _sketch_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SKETCH_BITS)).view(np.int64)


def _estimate_shingle_frequency(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Score each slot of a shingle count sketch from 0 to 127 by how far it exceeds the baseline count.

    Sorting shingles by this score puts boilerplate last. Any order finds the same matches, but this one keeps blocks small.
    """
    counts = count_slots(
        texts,
        lambda block: _sketch_slots(similarity.sets_of(block).values),
        1 << _SKETCH_BITS,
    )
    excess = np.maximum(counts - np.quantile(counts, 0.1), 0)
    return np.minimum(3 * np.log2(1 + excess), 127).astype(np.uint8)


def _compute_set_signatures(
    similarity: SimilarityConfig,
    commonness: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Yield each set's size, fingerprint, count vector and prefix of rarest shingles.

    The prefix is long enough that every matching set contains at least one of its shingles.
    """
    for batch in batches:
        for row_slice, texts in Ragged.of_bytes(batch["text"]).blocks():
            sets = similarity.sets_of(texts)
            ranks = (
                commonness.take(_sketch_slots(sets.values)).astype(np.uint64) << 56
                | sets.values >> 8
            )
            sorted_ranks = sets.holding(ranks.view(np.int64)).sorted()
            prefix_lengths = (100 - similarity.percent) * sets.lengths // 100 + (
                sets.lengths > 0
            )
            prefixes = Ragged.of_lengths(
                sorted_ranks.values[concat_ranges(sets.offsets[:-1], prefix_lengths)],
                prefix_lengths,
            )
            yield {
                "doc_id": batch["doc_id"][row_slice],
                "size": sets.lengths,
                "content": list(map(xxhash.xxh3_128_digest, sets)),
                "counts": [vector.tobytes() for vector in count_vectors(sets)],
                "rarest": arrow_lists(prefixes.offsets, prefixes.values),
            }


def _build_block_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Build one index entry per set and ``block``, where a block is a shingle in the prefixes of several sets.

    A pair is evaluated in the first block it shares, so its overlap is bounded by the shingles ``remaining``
    from that position on. Among blocks with identical members, only the first is needed.
    """
    postings = sets.select(
        "doc_id", "size", posexplode("rarest").alias("place", "block")
    )
    shared_blocks = materialize(
        postings.groupBy("block").count().where("count > 1").select("block")
    )
    postings = materialize(postings.join(shared_blocks, "block", "left_semi"))

    fingerprint_aggs = {
        "lowest": F.min("doc_id"),
        "checksum": bit_xor(xxhash64("doc_id")),
        "smallest": F.min("size"),
    }
    blocks = postings.groupBy("block").agg(
        *[agg.alias(name) for name, agg in fingerprint_aggs.items()]
    )
    blocks = (
        blocks.groupBy(*fingerprint_aggs)
        .agg(F.min("block").alias("block"))
        .select("block", "smallest")
    )
    entries = postings.join(blocks, "block").withColumn(
        "remaining", col("size") - col("place")
    )
    entries = entries.where(
        (100 + percent) * col("remaining") >= percent * (col("size") + col("smallest"))
    )
    entries = materialize(entries.select("block", "doc_id", "remaining"))

    entries = skew_aware_join(
        entries,
        entries.groupBy("block").count().where("count > 1"),
        ["block"],
        "left_semi",
    )
    previous_block = lag("block", default=-1).over(
        Window.partitionBy("doc_id").orderBy("block")
    )
    return materialize(
        entries.join(sets.select("doc_id", "size", "counts"), "doc_id").withColumn(
            "previous", previous_block
        )
    )


def _salt(num_parts: Column) -> Column:
    return pmod(xxhash64("block", "doc_id"), num_parts)


def _assign_tiles(
    is_probe: Column, probe_parts: Column, is_point: Column, point_parts: Column
) -> Column:
    """Return an entry's tiles and roles, pairing each probe partition of a block with each point partition once."""

    def make_assignment(
        probe_part: Column, point_part: Column, as_probe: bool
    ) -> Column:
        return struct(
            xxhash64("block", probe_part, point_part).alias("tile"),
            lit(as_probe).alias("is_probe"),
        )

    def part_indices_if(condition: Column, num_parts: Column) -> Column:
        return F.slice(
            sequence(lit(0).cast("bigint"), num_parts - 1),
            1,
            (condition.cast("int") * num_parts).cast("int"),
        )

    return concat(
        transform(
            part_indices_if(is_probe, point_parts),
            lambda part: make_assignment(_salt(probe_parts), part, True),
        ),
        transform(
            part_indices_if(is_point, probe_parts),
            lambda part: make_assignment(part, _salt(point_parts), False),
        ),
    )


def _search_candidates(
    percent: int, nearest: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Build an R-tree per batch of tiles and yield each probe's candidates, limited to the top ``nearest`` if set."""
    for batch in align_batches_to_groups(batches, "tile"):
        ids, is_probe = batch["doc_id"].to_numpy(), batch["is_probe"].to_numpy(
            zero_copy_only=False
        )
        axes = [batch[name].to_numpy() for name in Points._fields[:-1]]
        axes.append(
            Ragged.of_bytes(batch["counts"]).values.reshape(-1, NUM_HASH_BUCKETS)
        )
        probes, points = (
            Points(*(axis[mask] for axis in axes)) for mask in (is_probe, ~is_probe)
        )
        probe_ids = ids[is_probe]
        point_ids = ids[~is_probe]

        candidates = RTree(points).search(probes, percent)
        for probe_idx, point_idx, *_ in (
            [_top_k_candidates(candidates, len(probe_ids), nearest)]
            if nearest
            else candidates
        ):
            pair_ids = probe_ids[probe_idx], point_ids[point_idx]
            yield {"first": np.minimum(*pair_ids), "second": np.maximum(*pair_ids)}


def _top_k_candidates(
    candidates: Iterator[tuple[np.ndarray, ...]], num_probes: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (probe, point) index arrays for the ``k`` points with the highest bounds per probe."""
    top_points = np.zeros((num_probes, k), int)
    top_bounds = np.zeros((num_probes, k))
    for probe_idx, point_idx, bounds in candidates:
        unique_probes, new_counts = np.unique(probe_idx, return_counts=True)
        point_idx = np.append(top_points[unique_probes], point_idx)
        bounds = np.append(top_bounds[unique_probes], bounds)
        top_idx = np.lexsort((-bounds, np.append(unique_probes.repeat(k), probe_idx)))[
            concat_aranges(new_counts + k) < k
        ]
        top_points[unique_probes], top_bounds[unique_probes] = point_idx[
            top_idx
        ].reshape(-1, k), bounds[top_idx].reshape(-1, k)
    return np.nonzero(top_bounds)[0], top_points[top_bounds > 0]


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, block in Ragged.of_bytes(texts).blocks():
            yield from similarity.sets_of(block)

    for batch in filter(len, batches):
        pairs = zip(
            iter_shingle_sets(batch["one"]),
            iter_shingle_sets(batch["other"]),
            strict=True,
        )
        overlap, total_size = np.array(
            [
                (isin_sorted(left, right).sum(), len(left) + len(right))
                for left, right in pairs
            ]
        ).T
        match_idx = np.flatnonzero(
            100 * overlap >= similarity.percent * (total_size - overlap)
        )
        pair_ids = {side: batch[side].take(match_idx) for side in ("first", "second")}
        yield {**pair_ids, "similarity": (overlap / (total_size - overlap))[match_idx]}
