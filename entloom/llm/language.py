"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from entloom.llm.counters import count_slots
from entloom.llm.ragged import Ragged, arrow_struct
from entloom.llm.sampling import balanced_sample, to_text_metadata
from entloom.llm.texts import map_texts

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_SLOT_BITS = 18
_NUM_SLOTS = 1 << _SLOT_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.02, 50, 200)


class FtrlConfig(NamedTuple):
    """Hyperparameters for follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al., 2013)."""

    l1: float = 0.02
    l2: float = 0.01
    rate: float = 0.3
    damping: float = 0.1
    epochs: int = 2

    def weights(self, grad_sums: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights, which are exactly 0 where ``abs(grad_sums)`` does not exceed ``l1``."""
        soft_thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.damping + np.sqrt(grad_sq_sums)) / self.rate + self.l2
        )

    def fit(
        self,
        examples: list[tuple[np.ndarray, np.ndarray, int]],
        num_features: int,
        num_classes: int,
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix to ``(feature_indices, values, label)`` examples."""
        grad_sums, grad_sq_sums = np.zeros((2, num_features, num_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                feature_indices, values, label = examples[index]
                prev_sums = grad_sums.take(feature_indices, axis=0)
                prev_sq_sums = grad_sq_sums.take(feature_indices, axis=0)
                weights = self.weights(prev_sums, prev_sq_sums)
                gradient = np.outer(
                    values,
                    _softmax(values @ weights) - (np.arange(num_classes) == label),
                )
                grad_sq_sums[feature_indices] = new_sq_sums = prev_sq_sums + gradient**2
                grad_sums[feature_indices] = (
                    prev_sums
                    + gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(prev_sq_sums))
                    / self.rate
                    * weights
                )
        return self.weights(grad_sums, grad_sq_sums)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier.

    ``weights`` has one row per language. ``columns`` maps each n-gram slot to its weight column, or -1 if unused.
    """

    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        max_documents: int = 4000,
        max_bytes: int = 8 << 20,
        optimiser: FtrlConfig = FtrlConfig(),
    ) -> LanguageModel:
        """Train on documents with non-null ``text`` and ``lang``; no other columns are read.

        Document frequencies are computed over all such documents. Weights are fitted on a deduplicated,
        language-balanced sample capped at ``max_documents`` and ``max_bytes``. Every fifth text of each
        language is held out to calibrate the scores by temperature scaling.
        """
        labelled_df = documents.select("text", col("lang").alias("label")).dropna()
        doc_freqs = count_slots(labelled_df, _document_frequency_slots, _NUM_SLOTS + 1)
        idf = (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(
            np.float32
        )

        sample = balanced_sample(
            labelled_df,
            to_text_metadata(labelled_df, "label"),
            max_documents,
            max_bytes,
        )
        languages = sorted({row["label"] for row in sample.rows})
        labels = np.array([languages.index(row["label"]) for row in sample.rows], int)
        is_holdout = np.zeros(len(labels), bool)
        for label in range(len(languages)):
            is_holdout[
                np.flatnonzero(labels == label)[
                    _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
                ]
            ] = True

        vectors, is_seen = [], np.zeros(_NUM_SLOTS, bool)
        for _, texts in sample.texts.blocks():
            slots, values = _tf_idf(texts, idf)
            is_seen[slots.values] = True
            vectors += zip(slots, values, strict=True)
        slot_to_feature = np.cumsum(is_seen, dtype=np.int32) - 1
        examples = [
            (slot_to_feature[vectors[i][0]], vectors[i][1], labels[i])
            for i in np.flatnonzero(~is_holdout)
        ]
        weights = optimiser.fit(examples, is_seen.sum(), len(languages))

        is_nonzero = weights.any(axis=1)
        columns = np.full(_NUM_SLOTS, -1, np.int32)
        columns[np.flatnonzero(is_seen)[is_nonzero]] = np.arange(is_nonzero.sum())
        model = cls(
            languages, idf, columns, np.ascontiguousarray(weights[is_nonzero].T)
        )
        if not is_holdout.any():
            return model
        logits = np.concatenate(
            [model._logits(texts) for _, texts in sample.texts.blocks()]
        )
        return replace(
            model, temperature=_fit_temperature(logits[is_holdout], labels[is_holdout])
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's most likely ``lang`` and its calibrated probability, ``score``.

        Returns ``und`` with score 0 if the text is null or contains no letters, or if the model has no languages.
        Ties are broken by language sort order. The result is a column expression, so duplicate rows get the same
        value and other columns are unaffected. The model sent to the tasks has at most 2^18 weights per language.
        """
        return map_texts(text, self._identify, "lang string, score double")

    def _identify(self, texts: Ragged) -> pa.StructArray:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in _decode_texts(texts)]
            )
            probs = _softmax(self._logits(texts)[has_letter] / self.temperature)
            predictions[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return arrow_struct(
            lang=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            score=scores,
        )

    def _logits(self, texts: Ragged) -> np.ndarray:
        slots, values = _tf_idf(texts, self.idf)
        columns = self.columns.take(slots.values)
        values, columns = values.where(columns >= 0), columns[columns >= 0].astype(
            np.intp
        )
        terms = (
            values.holding(values.values * weights.take(columns))
            for weights in self.weights
        )
        return np.column_stack([term.reduce(np.add, np.float64) for term in terms])


def _decode_texts(texts: Ragged) -> list[str]:
    return [text.tobytes().decode(errors="replace") for text in texts]


def _hash_ngrams(texts: Ragged) -> Ragged:
    """Hash every character n-gram to a slot, after lower-casing each text and padding both ends with spaces."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    padded_texts = [padding + text.lower() for text in _decode_texts(texts)]
    code_points = np.frombuffer(
        "".join([*padded_texts, padding]).encode("utf-32-le"), np.uint32
    )
    slots = np.empty((len(code_points) - len(padding), _MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.uint32(1)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points[offset : offset + len(slots)]) * _HASH_MULTIPLIER
        slots[:, offset] = hashes >> (32 - _SLOT_BITS)
    return Ragged.of_lengths(
        slots.ravel(), _MAX_NGRAM_LENGTH * np.array(list(map(len, padded_texts)))
    )


def _document_frequency_slots(texts: Ragged) -> np.ndarray:
    """Return each text's distinct n-gram slots, plus one extra slot used for the total document count."""
    return np.concatenate(
        [_hash_ngrams(texts).distinct().values, np.full(len(texts), _NUM_SLOTS)]
    )


def _tf_idf(texts: Ragged, idf: np.ndarray) -> tuple[Ragged, Ragged]:
    """Return each text's L2-normalised sparse TF-IDF vector as ``(slots, values)``."""
    ngrams = _hash_ngrams(texts).sorted()
    run_starts = np.flatnonzero(ngrams.run_starts())
    slots = Ragged(
        ngrams.values.take(run_starts), np.searchsorted(run_starts, ngrams.offsets)
    )
    values = (
        1 + np.log(np.diff(run_starts, append=len(ngrams.values)), dtype=np.float32)
    ) * idf.take(slots.values)
    norms = np.sqrt(slots.holding(values**2).reduce(np.add))
    return slots, slots.holding(values / np.repeat(norms, slots.lengths))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss.

    Label smoothing with one pseudo-example keeps the temperature above 0 when all predictions are correct.
    """
    num_examples, num_classes = logits.shape
    targets = (
        num_examples * (labels[:, None] == np.arange(num_classes)) + 1 / num_classes
    ) / (num_examples + 1)

    def log_loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            np.logaddexp.reduce(scaled_logits, axis=1)
            - (targets * scaled_logits).sum(axis=1)
        ).sum()

    return float(min(_TEMPERATURES, key=log_loss))
