"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.arrays import (
    hash_ngrams,
    group_start_mask,
    hash_pairs,
    row_sums,
    offsets_to_row_ids,
    sigmoid,
    hashes_to_slots,
)
from fleetloom.llm.corpus import materialize_to_scratch, text_or_empty
from fleetloom.llm.texts import (
    TextSpans,
    Texts,
    is_alphanumeric,
    is_space,
    apply_text_kernel,
    iter_text_blocks,
)

_SHARD_BYTES = 4 << 20
_ROW_BYTES = 256
_MAX_SHAPE_LENGTH = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` caps the number of labelled documents, which are sampled by id hash."""

    max_examples: int = 20_000
    longest_gram: int = 2
    table_bits: int = 20
    epochs: int = 8
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.001


def _tokenize(texts: Texts) -> TextSpans:
    """Split texts into alphanumeric runs and punctuation runs."""
    char_classes = is_alphanumeric(texts.data).view(np.uint8) + 2 * is_space(
        texts.data
    ).view(np.uint8)
    run_starts = np.flatnonzero(group_start_mask(char_classes))
    is_token = char_classes[run_starts[:-1]] < 2
    return texts.spans(run_starts[:-1][is_token], run_starts[1:][is_token])


def _extract_token_shapes(
    texts: Texts, tokens: TextSpans, token_hashes: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Hash the token features that generalise to unseen words: first and last character class, length and repetition."""

    def classify_chars(data: np.ndarray) -> np.ndarray:
        return is_alphanumeric(data) * (1 + (data >= ord("A")) + (data >= ord("a")))

    is_repeat = ~group_start_mask(row_ids, token_hashes)
    lengths = np.minimum(tokens.ends - tokens.starts, _MAX_SHAPE_LENGTH)
    shapes = (
        (lengths * 4 + classify_chars(texts.data[tokens.starts])) * 4
        + classify_chars(texts.data[tokens.ends - 1])
    ) * 2 + is_repeat
    return hash_pairs(shapes.astype(np.uint64), 1)


def _extract_features(
    texts: Texts, training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield CSR matrices (slots, values, offsets) that sum to the feature vectors. N-grams are normalised by token count."""
    tokens = _tokenize(texts.lowered())
    token_hashes = tokens.hashes()
    row_ids = offsets_to_row_ids(tokens.bounds)
    lengths = np.diff(tokens.bounds)
    tokens_left = tokens.bounds[1:][row_ids] - np.arange(len(token_hashes))
    token_weights = (1 / np.maximum(lengths, 1))[row_ids]
    for sequence in (
        token_hashes,
        _extract_token_shapes(texts, tokens, token_hashes, row_ids),
    ):
        for ngram_size in range(1, training.longest_gram + 1):
            slots = hashes_to_slots(
                hash_ngrams(sequence, ngram_size), training.table_bits
            )
            yield slots, token_weights * (tokens_left >= ngram_size), tokens.bounds
    for doc_feature in (np.zeros(len(texts)), 1 + np.log2(1 + lengths)):
        slots = hashes_to_slots(
            hash_pairs(doc_feature.astype(np.uint64), 2), training.table_bits
        )
        yield slots, np.full(len(texts), 0.25), np.arange(len(texts) + 1)


def _vectorize(
    texts: Texts, training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    feature_groups = list(_extract_features(texts, training))
    for row in range(len(texts)):
        row_features = [
            (
                slots[offsets[row] : offsets[row + 1]],
                values[offsets[row] : offsets[row + 1]],
            )
            for slots, values, offsets in feature_groups
        ]
        slots, values = map(np.concatenate, zip(*row_features, strict=True))
        unique_slots, inverse = np.unique(slots, return_inverse=True)
        yield unique_slots, np.bincount(inverse, values)


def _compute_ftrl_weights(
    z: np.ndarray, grad_sq_sum: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the weights that minimise the cumulative regularised loss from the FTRL accumulators."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - training.l1, 0)
    return -thresholded / (
        (training.beta + np.sqrt(grad_sq_sum)) / training.alpha + training.l2
    )


def _fit_shard(examples: pa.Table, training: TrainingConfig) -> pa.Table:
    examples = examples.sort_by("draw")
    vectors = [
        vector
        for _, texts in iter_text_blocks(examples.to_batches())
        for vector in _vectorize(texts, training)
    ]
    labels = examples["label"].to_pylist()
    z, grad_sq_sum = np.zeros((2, 1 << training.table_bits))
    for _ in range(training.epochs):
        for (slots, values), label in zip(vectors, labels, strict=True):
            old_sq_sum = grad_sq_sum[slots]
            weights = _compute_ftrl_weights(z[slots], old_sq_sum, training)
            gradient = (sigmoid((weights * values).sum()) - label) * values
            grad_sq_sum[slots] = new_sq_sum = old_sq_sum + gradient**2
            z[slots] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / training.alpha * weights
            )
    weights = _compute_ftrl_weights(z, grad_sq_sum, training)
    slots = np.flatnonzero(weights)
    return pa.table({"slot": slots, "weight": weights[slots] * len(labels)})


def _score_batch(
    texts: Texts, weights: np.ndarray, training: TrainingConfig
) -> pa.Array:
    logits = sum(
        row_sums(weights[slots] * values, offsets)
        for slots, values, offsets in _extract_features(texts, training)
    )
    return pa.array(sigmoid(logits))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    training: TrainingConfig

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, using the full text as the only input. Null text is treated as empty."""
        return apply_text_kernel(
            partial(_score_batch, weights=self.weights, training=self.training),
            text,
            "double",
        )


def train_quality_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the classifier on documents whose `doc_id` has a `label` of 0 or 1.

    Shards of a few megabytes are trained in parallel and their weights averaged. Sharding is hash-based,
    so the model doesn't depend on input partitioning. Other labels and null ids are ignored, multiple labels
    for an id are averaged, and duplicate rows count once. With no training examples, all scores are 0.5.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        training.max_examples
    )
    labelled = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize_to_scratch(
        labelled.distinct().withColumn("draw", F.xxhash64("text", "doc_id"))
    )
    n_examples, total_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length("text") + _ROW_BYTES)
    ).first()
    weights = np.zeros(1 << training.table_bits, np.float32)
    if n_examples:
        n_shards = math.ceil(total_bytes / _SHARD_BYTES)
        shard_weights = (
            examples.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _fit_shard(shard, training), "slot long, weight double"
            )
        )
        # Sum as decimals so the result is independent of row order.
        weight_sum = F.sum(F.col("weight").cast("decimal(28, 12)")).cast("double")
        avg_weights = (
            shard_weights.groupBy("slot")
            .agg((weight_sum / n_examples).alias("weight"))
            .toArrow()
        )
        weights[avg_weights["slot"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(weights, training)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged and with duplicates preserved."""
    return documents.filter(model.score() >= min_score)
