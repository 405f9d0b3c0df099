"""Toxic span detection and document scoring with a token-level conditional random field (CRF)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from entloom.llm.crf import SLOT_BITS, Crf
from entloom.llm.ragged import Ragged, arrow_lists, arrow_struct, isin_sorted
from entloom.llm.sampling import balanced_sample, to_text_metadata
from entloom.llm.texts import (
    ALPHANUMERIC,
    Tokens,
    character_offsets,
    hash_ranges,
    lower_ascii,
    map_texts,
    runs,
    tokenize,
)

THRESHOLD = 0.5

_STEM_BYTES = (4, 5, 6)
_BATCH_BYTES = 1 << 15
_CUE_PRECISION = 0.9
_DENSITY_WINDOW_TOKENS = 256
# Under the prior, a single token with a toxic probability above 0.5 makes its document toxic.
_PRIOR_POOLING = np.array([-5.0, 10.0, 3.0])
_PRIOR_STRENGTH = 0.01


@dataclass(frozen=True)
class ToxicityTagger:
    """Tags toxic tokens. A token is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    A token's features are the word itself, its first four, five and six bytes, and the previous and next words.
    ``pooling`` holds the weights that combine a document's token marginals into its score.
    """

    crf: Crf
    pooling: np.ndarray

    @classmethod
    def train_on_spans(
        cls,
        documents: DataFrame,
        annotations: DataFrame,
        max_documents: int = 4000,
        max_bytes: int = 8 << 20,
    ) -> ToxicityTagger:
        """Train on ``annotations``: a ``doc_id`` and its toxic ``spans`` (``start``, ``end``) in code points.

        The CRF is fitted on a sample of at most ``max_documents`` and ``max_bytes``, balanced between
        documents with and without spans. Rows with a null id, text or span list are skipped.
        """
        valid_spans = F.filter("spans", lambda span: span["start"] < span["end"])
        doc_labels = annotations.select(
            "doc_id",
            valid_spans.alias("spans"),
            (array_size(valid_spans) > 0).alias("label"),
        )
        candidates = (
            to_text_metadata(documents, "doc_id")
            .join(doc_labels, "doc_id")
            .drop("doc_id")
        )
        sample = balanced_sample(documents, candidates, max_documents, max_bytes)

        tokens = tokenize(sample.texts, ALPHANUMERIC)
        starts, ends = character_offsets(
            sample.texts, tokens.hashes.owners, np.array([tokens.starts, tokens.ends])
        )
        tags = tokens.hashes.holding(np.zeros(len(starts), bool))
        for row, row_tags, row_starts, row_ends in zip(
            sample.rows, tags, tags.holding(starts), tags.holding(ends), strict=True
        ):
            for span in row["spans"]:
                row_tags[
                    np.searchsorted(row_ends, span["start"], "right") : np.searchsorted(
                        row_starts, span["end"]
                    )
                ] = True
        return cls._fit(sample.texts, tags, tags.reduce(np.logical_or))

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 4000,
        max_bytes: int = 8 << 20,
    ) -> ToxicityTagger:
        """Train on document-level ``labels`` that mark each ``doc_id`` as ``toxic`` (1) or not (0).

        The CRF is fitted on a class-balanced sample of at most ``max_documents`` and ``max_bytes``. Token labels
        are inferred first by weak supervision: a token in a toxic document is labelled toxic if its word or stem
        occurs almost exclusively in toxic documents, and too often to be explained by chance.

        Rows with a null id, text or label are skipped, duplicates count once and other columns are ignored.
        Unless both classes are present, nothing is tagged as toxic and every score is 0.
        """
        doc_labels = labels.select("doc_id", (col("toxic") != 0).alias("label"))
        candidates = (
            to_text_metadata(documents, "doc_id")
            .join(doc_labels, "doc_id")
            .drop("doc_id")
        )
        sample = balanced_sample(documents, candidates, max_documents, max_bytes)
        is_toxic = np.array([row["label"] for row in sample.rows], bool)
        return cls._fit(
            sample.texts, _infer_weak_labels(sample.texts, is_toxic), is_toxic
        )

    @classmethod
    def _fit(cls, texts: Ragged, tags: Ragged, is_toxic: np.ndarray) -> ToxicityTagger:
        batches = [
            (
                _extract_features(block)[1],
                tags.values[
                    tags.offsets[row_slice.start] : tags.offsets[row_slice.stop]
                ],
            )
            for row_slice, block in texts.blocks(_BATCH_BYTES)
        ]
        crf = Crf.fit([batch for batch in batches if len(batch[1])])
        doc_features = [
            row
            for features, _ in batches
            for row in _pooling_features(crf.marginals(features))
        ]
        return cls(
            crf,
            _fit_pooling(np.reshape(doc_features, (-1, len(_PRIOR_POOLING))), is_toxic),
        )

    def tag(self, text: Column | str) -> Column:
        """Return a text's ``score`` and its toxic ``spans`` (``start``, ``end``) in code points, end exclusive.

        A span is a run of tokens whose marginal is at least 0.5. The score is a logistic function of the maximum
        marginal and the sum of marginals over the densest 256-token window. Neither feature grows with the length
        of a clean text, and a toxic passage is not diluted by the text around it.

        A null text, or one without tokens, has score 0 and no spans. The result is a column expression, so
        duplicate rows get the same value and other columns are unaffected. The model sent to the tasks is 8 MB.
        """
        return map_texts(
            text,
            self._tag,
            "score double, spans array<struct<start: bigint, end: bigint>>",
        )

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Filter to documents that score below 0.5, preserving all columns. Does not shuffle."""
        return documents.where(self.tag("text")["score"] < THRESHOLD)

    def _tag(self, texts: Ragged) -> pa.StructArray:
        tokens, features = _extract_features(texts)
        marginals = self.crf.marginals(features)
        run_starts, run_ends = runs(marginals, marginals.values >= THRESHOLD)
        byte_offsets = np.array(
            [tokens.starts[run_starts.values], tokens.ends[run_ends - 1]]
        )
        start, end = character_offsets(texts, run_starts.owners, byte_offsets)
        spans = arrow_lists(run_starts.offsets, arrow_struct(start=start, end=end))
        doc_features = _pooling_features(marginals)
        return arrow_struct(
            score=_sigmoid((doc_features * self.pooling).sum(axis=1))
            * (doc_features[:, 1] > 0),
            spans=spans,
        )


def _pooling_features(marginals: Ragged) -> np.ndarray:
    """Return three features per text: an intercept, the max marginal, and log1p(max window sum - max marginal)."""
    # Use fixed-point integers (units of 1e-9) so the sums do not depend on a text's position in its block.
    scaled = marginals.holding(np.rint(marginals.values * 1e9).astype(np.int64))
    prefix_sums = np.append(0, np.cumsum(scaled.values))
    window_ends = np.minimum(
        np.arange(len(scaled.values)) + _DENSITY_WINDOW_TOKENS,
        scaled.offsets[1:].repeat(scaled.lengths),
    )
    max_marginal = scaled.reduce(np.maximum)
    max_window_sum = scaled.holding(prefix_sums[window_ends] - prefix_sums[:-1]).reduce(
        np.maximum
    )
    return np.column_stack(
        [
            np.ones(len(scaled)),
            max_marginal / 1e9,
            np.log1p((max_window_sum - max_marginal) / 1e9),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_pooling(
    doc_features: np.ndarray, is_toxic: np.ndarray, steps: int = 2000
) -> np.ndarray:
    """Fit a logistic regression regularized towards the prior. Steps use a Hessian bound to avoid overshooting."""
    weights = _PRIOR_POOLING.copy()
    inv_hessian_bound = np.linalg.inv(
        doc_features.T @ doc_features / 4 + _PRIOR_STRENGTH * np.eye(len(weights))
    )
    for _ in range(steps):
        errors = _sigmoid(doc_features @ weights) - is_toxic
        weights -= inv_hessian_bound @ (
            errors @ doc_features + _PRIOR_STRENGTH * (weights - _PRIOR_POOLING)
        )
    return weights


def _hash_words_and_stems(texts: Ragged) -> tuple[Tokens, list[np.ndarray]]:
    """Return the tokens and their hashes: one array for the full words and one for each stem length."""
    lowered = lower_ascii(texts)
    tokens = tokenize(lowered, ALPHANUMERIC)
    stem_ends = (np.minimum(tokens.ends, tokens.starts + size) for size in _STEM_BYTES)
    return tokens, [
        tokens.hashes.values,
        *[hash_ranges(lowered.values, tokens.starts, ends) for ends in stem_ends],
    ]


def _neighbour_hashes(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next hash for each token, using 0 at text boundaries."""
    prev_hashes = np.roll(words.values, 1)
    next_hashes = np.roll(words.values, -1)
    prev_hashes[words.firsts] = next_hashes[words.firsts - 1] = 0
    return prev_hashes, next_hashes


def _extract_features(texts: Ragged) -> tuple[Tokens, Ragged]:
    tokens, term_hashes = _hash_words_and_stems(texts)
    feature_hashes = [*term_hashes, *_neighbour_hashes(tokens.hashes)]
    slots = [
        hashes * np.uint64(2 * feature_idx + 1) >> (64 - SLOT_BITS)
        for feature_idx, hashes in enumerate(feature_hashes)
    ]
    return tokens, tokens.hashes.holding(np.array(slots, np.int32).T)


def _infer_weak_labels(texts: Ragged, is_toxic: np.ndarray) -> Ragged:
    """Infer token-level tags from document-level labels."""
    lengths = [np.zeros(0, int)]
    term_hashes = [np.zeros((1 + len(_STEM_BYTES), 0), np.uint64)]
    for _, block in texts.blocks():
        tokens, hashes = _hash_words_and_stems(block)
        lengths.append(tokens.hashes.lengths)
        term_hashes.append(np.array(hashes))
    term_hashes = np.concatenate(term_hashes, axis=1)
    words = Ragged.of_lengths(term_hashes[0], np.concatenate(lengths))

    in_toxic_doc = is_toxic[words.owners]
    tags = np.zeros(len(words.values), bool)
    if in_toxic_doc.any() and not in_toxic_doc.all():
        has_new_context = _is_new_context(words, in_toxic_doc)
        for hashes in term_hashes:
            cues = _select_cues(
                hashes[has_new_context], words.owners[has_new_context], is_toxic
            )
            tags[in_toxic_doc] |= isin_sorted(hashes[in_toxic_doc], cues)
    return words.holding(tags)


def _is_new_context(words: Ragged, in_toxic_doc: np.ndarray) -> np.ndarray:
    """Flag tokens whose left and right trigrams both occur for the first time under their document's label.

    Counting only these tokens makes near-duplicates and shared passages count once instead of once per copy.
    """
    prev_hashes, next_hashes = _neighbour_hashes(words)
    contexts = (prev_hashes, _neighbour_hashes(words.holding(prev_hashes))[0]), (
        next_hashes,
        _neighbour_hashes(words.holding(next_hashes))[1],
    )
    new_context_counts = np.zeros(len(in_toxic_doc), np.int8)
    for near, far in contexts:
        new_context_counts[
            np.unique(
                words.values + 3 * near + 5 * far + in_toxic_doc, return_index=True
            )[1]
        ] += 1
    return new_context_counts == len(contexts)


def _select_cues(
    hashes: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the sorted hashes of terms that indicate toxicity.

    A term must occur in several texts, be rare in clean ones and pass a likelihood-ratio test.
    """
    order = np.argsort(hashes)
    terms, counts = np.unique(hashes[order], return_counts=True)
    postings = Ragged.of_lengths(doc_indices[order], counts)
    toxic_counts = postings.count(is_toxic[postings.values])
    base_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)

    observed = np.array([toxic_counts, counts - toxic_counts])
    rates = observed / np.array([[base_rate], [1 - base_rate]])
    log_ratio = (observed * np.log(np.maximum(rates / counts, 1e-12))).sum(axis=0)
    is_high_precision = rates[0] >= _CUE_PRECISION * rates.sum(axis=0)
    in_multiple_docs = postings.reduce(np.minimum) < postings.reduce(np.maximum)
    return terms[
        is_high_precision & in_multiple_docs & (log_ratio >= np.log1p(len(terms)))
    ]
