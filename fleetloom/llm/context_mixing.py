"""Byte-level logistic context-mixing language model, based on Mahoney, "Adaptive Weighing of Context Models" (2005).

Each bit is predicted from several contexts: the preceding bits of its byte plus zero or more preceding
bytes. A mixer takes a weighted sum of the predictions' logits, with weights gated by the bit position
and by how often the highest-order context was observed. An adaptive probability map (APM) refines the sum.
The mixer and the APM are trained online with mini-batch gradient steps.

A window is a byte together with its longest context. Spark counts the distinct windows in the training
text and training uses only that table, so a passage duplicated a million times costs no more than one copy.
Every context has its own counts (`context_counts`), so the model grows with the corpus.
Scoring does not update the model, so scores are independent of the order in which texts are scored.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm import arrays
from fleetloom.llm.context_counts import (
    ShortCounts,
    extract_bits_and_nodes,
    with_long_counts,
)
from fleetloom.llm.corpus import materialize_to_scratch, wrap_rows
from fleetloom.llm.texts import (
    Texts,
    sliding_uint64,
    is_space,
    apply_text_kernel,
    make_struct_array,
)
from fleetloom.llm.vocabulary import compute_partial_counts, sum_counts
from fleetloom.operators.keyed import lookup_join
from fleetloom.session import Limit

MAX_COMMON_WINDOWS = Limit("spark.fleetloom.llm.commonWindows", 2_000_000)

_PRIOR_COUNT = np.float32(0.4)
_CONFIDENCE_LEVELS = 8
_MAP_KNOTS = 25
_LOGIT_LIMIT = 12.0
_MIXER_RATE, _MAP_RATE = 0.04, 0.03

_WINDOWS_PER_STEP = 256
_WINDOWS_PER_SHARD = 250_000
_WINDOW_BATCH_SIZE = 1024
_LOOKUP_BATCH_SIZE = 1 << 16
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class ContextConfig:
    """Configures contexts of 0 to `longest` bytes. `longest` must be at most 7."""

    longest: int = 5

    def windows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return one window per byte (target in the top byte, context below it) and the per-text offsets.

        Texts are normalized first: A to Z are lowercased, words are joined by single spaces, and a newline ends each.
        """
        words = texts.lowered().words()
        keep_mask = ~is_space(words.data)
        data = np.where(keep_mask, words.data, np.uint8(ord(" ")))
        keep_mask[
            words.starts[
                ~arrays.group_start_mask(arrays.offsets_to_row_ids(words.bounds))
            ]
            - 1
        ] = True
        keep_mask[texts.bounds[1:] - 1], data[texts.bounds[1:] - 1] = True, ord("\n")
        data = data[keep_mask]
        offsets = arrays.lengths_to_offsets(
            arrays.row_sums(keep_mask, texts.bounds, np.int64)
        )

        shift = 8 * (7 - self.longest)
        windows = (
            sliding_uint64(np.concatenate([np.zeros(7, np.uint8), data]))[: len(data)]
            >> shift
            << shift
        )
        for context_len in range(self.longest):
            positions = (offsets[:-1] + context_len)[np.diff(offsets) > context_len]
            windows[positions] = (
                windows[positions] >> 8 * (7 - context_len) << 8 * (7 - context_len)
            )
        return windows, offsets


class _ForwardPass:
    """Computes the per-bit `logits` of a batch of windows from their context counts."""

    def __init__(
        self,
        windows: np.ndarray,
        n_match: np.ndarray,
        n_mismatch: np.ndarray,
        *params: np.ndarray,
    ):
        (self.bits, nodes), (weights, corrections) = (
            extract_bits_and_nodes(windows),
            params,
        )
        signs = (2 * self.bits - 1).astype(np.float32)[:, :, None]
        self.inputs = signs * np.log(
            (n_match + _PRIOR_COUNT) / (n_mismatch + _PRIOR_COUNT)
        )
        confidence = np.minimum(
            np.frexp(n_match[:, :, -1] + n_mismatch[:, :, -1])[1],
            _CONFIDENCE_LEVELS - 1,
        )
        self.gates = _CONFIDENCE_LEVELS * np.arange(8) + confidence
        self.mixed = np.einsum("wbc,wbc->wb", weights[self.gates], self.inputs).clip(
            -_LOGIT_LIMIT, _LOGIT_LIMIT
        )
        position = (self.mixed + _LOGIT_LIMIT) * ((_MAP_KNOTS - 1) / (2 * _LOGIT_LIMIT))
        lower_knot = np.minimum(position.astype(np.int64), _MAP_KNOTS - 2)
        self.knots = _MAP_KNOTS * nodes + lower_knot
        self.lean = position - lower_knot
        self.logits = (
            self.mixed
            + corrections[self.knots] * (1 - self.lean)
            + corrections[self.knots + 1] * self.lean
        )


class _Mixer:
    """Stores all trainable parameters in one vector. The gated `weights` and APM `corrections` are views into it."""

    def __init__(self, contexts: ContextConfig):
        n_weights = 8 * _CONFIDENCE_LEVELS * (contexts.longest + 1)
        self.values = np.zeros(n_weights + 256 * _MAP_KNOTS, np.float32)
        self.values[:n_weights] = 1 / (contexts.longest + 1)
        self.rates = np.where(
            np.arange(len(self.values)) < n_weights, _MIXER_RATE, _MAP_RATE
        )
        self._n_weights = n_weights

    def predict(
        self, windows: np.ndarray, n_match: np.ndarray, n_mismatch: np.ndarray
    ) -> _ForwardPass:
        weights, corrections = np.split(self.values, [self._n_weights])
        return _ForwardPass(
            windows,
            n_match,
            n_mismatch,
            weights.reshape(8 * _CONFIDENCE_LEVELS, -1),
            corrections,
        )

    def gradient(self, prediction: _ForwardPass, occurrences: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient, using the mixer's output for its weights and the APM's for the APM."""
        probs = arrays.sigmoid(np.stack([prediction.mixed, prediction.logits]))
        mixer_error, apm_error = (prediction.bits - probs) * occurrences[:, None]
        n_inputs = prediction.inputs.shape[-1]
        terms = (
            (
                n_inputs * prediction.gates[..., None] + np.arange(n_inputs),
                mixer_error[..., None] * prediction.inputs,
            ),
            (self._n_weights + prediction.knots, apm_error * (1 - prediction.lean)),
            (self._n_weights + prediction.knots + 1, apm_error * prediction.lean),
        )
        return sum(
            np.bincount(indices.ravel(), grads.ravel(), len(self.values))
            for indices, grads in terms
        )


def _fit_shard(
    shard: pa.Table, contexts: ContextConfig, short: ShortCounts
) -> pa.Table:
    (rows,) = shard.combine_chunks().to_batches()
    order = np.argsort(rows["draw"].to_numpy())
    mixer = _Mixer(contexts)
    grad_sq_sum = np.ones(len(mixer.values))
    for start in range(0, len(rows), _WINDOWS_PER_STEP):
        batch = rows.take(order[start : start + _WINDOWS_PER_STEP])
        windows = batch["key"].to_numpy().view(np.uint64)
        n_match, n_mismatch = short.with_long(batch)
        # Leave-one-out: subtract the bit's own count so the context counts resemble those of unseen text.
        gradient = mixer.gradient(
            mixer.predict(windows, n_match - 1, n_mismatch),
            batch["occurrences"].to_numpy(),
        )
        grad_sq_sum += gradient**2
        mixer.values += mixer.rates * gradient / np.sqrt(grad_sq_sum)
    return pa.table({"place": np.arange(len(grad_sq_sum)), "value": mixer.values})


def _compute_window_costs(
    counted: pa.RecordBatch, short: Broadcast, mixer: _Mixer
) -> pa.Table:
    costs = np.zeros(len(counted), np.float32)
    for start in range(0, len(counted), _WINDOW_BATCH_SIZE):
        batch = counted.slice(start, _WINDOW_BATCH_SIZE)
        prediction = mixer.predict(
            batch["key"].to_numpy().view(np.uint64), *short.value.with_long(batch)
        )
        costs[start : start + len(batch)] = np.log2(
            1 + np.exp((1 - 2 * prediction.bits) * prediction.logits)
        ).sum(1)
    return pa.table({"key": counted["key"], "count": counted["count"], "cost": costs})


class _CostTable:
    """Linear-probing hash table from window to cost. A NaN cost marks an empty slot."""

    def __init__(self, scored: pa.Table):
        # The last write wins on a collision, so sorting by count puts the most frequent windows at the first probe.
        scored = scored.sort_by("count")
        windows = scored["key"].to_numpy().view(np.uint64)
        costs = scored["cost"].to_numpy()
        self._bits = (4 * len(windows) // 3 + 1).bit_length()
        self._windows, self._costs = np.zeros(1 << self._bits, np.uint64), np.full(
            1 << self._bits, np.nan, np.float32
        )
        slots = self._first_slots(windows)
        while len(windows):
            is_free = np.isnan(self._costs[slots])
            self._windows[slots[is_free]] = windows[is_free]
            inserted = is_free & (self._windows[slots] == windows)
            self._costs[slots[inserted]] = costs[inserted]
            windows = windows[~inserted]
            costs = costs[~inserted]
            slots = (slots[~inserted] + 1) % len(self._costs)

    def _first_slots(self, windows: np.ndarray) -> np.ndarray:
        return arrays.hashes_to_slots(windows.byteswap(), self._bits)

    def costs(self, windows: np.ndarray) -> np.ndarray:
        """Look up each window's cost, returning NaN for windows not in the table."""
        slots = self._first_slots(windows)
        costs = self._costs[slots]
        pending = np.flatnonzero(self._windows[slots] != windows)
        while len(pending := pending[~np.isnan(costs[pending])]):
            slots[pending] = next_slots = (slots[pending] + 1) % len(self._costs)
            costs[pending] = self._costs[next_slots]
            pending = pending[self._windows[next_slots] != windows[pending]]
        return costs


def _look_up_common_costs(
    texts: Texts, contexts: ContextConfig, common: Broadcast
) -> pa.StructArray:
    windows, offsets = contexts.windows(texts)
    costs = np.concatenate(
        list(
            map(
                common.value.costs,
                np.array_split(windows, len(windows) // _LOOKUP_BATCH_SIZE + 1),
            )
        )
    )
    rare_indices = np.flatnonzero(np.isnan(costs))
    costs[rare_indices] = 0
    return make_struct_array(
        n_bytes=np.diff(offsets),
        common_bits=arrays.row_sums(costs, offsets, np.float64),
        rare_windows=arrays.to_list_array(
            windows[rare_indices].view(np.int64), rare_indices.searchsorted(offsets)
        ),
    )


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model. Common windows' costs are broadcast and the rest are joined, so it scales to any size."""

    contexts: ContextConfig
    windows: DataFrame
    n_windows: int
    short: Broadcast
    mixer: _Mixer

    def _priced(self, windows_df: DataFrame, n_windows: int) -> DataFrame:
        score = partial(_compute_window_costs, short=self.short, mixer=self.mixer)
        return with_long_counts(
            windows_df,
            n_windows,
            self.contexts.longest,
            score,
            "key long, count long, cost float",
        )

    def _is_common(self) -> Column:
        count_bin = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
        histogram = (
            self.windows.groupBy(count_bin).agg(F.min("count"), F.count("*")).collect()
        )
        capacity = MAX_COMMON_WINDOWS.of(self.windows.sparkSession)
        condition = F.lit(False)
        for _, min_count, bin_size in sorted(histogram, reverse=True):
            capacity -= bin_size
            if capacity >= 0:
                condition = F.col("count") >= min_count
        return condition

    def costs(self, windows_df: DataFrame) -> DataFrame:
        """Return the `cost` in bits of the target byte of each distinct window (`key`), including unseen windows."""
        wanted_df = materialize_to_scratch(
            windows_df.select("key").distinct()
        ).selectExpr("key", "0L AS count", "true AS is_wanted")
        combined_df = self.windows.withColumn("is_wanted", F.lit(False)).unionByName(
            wanted_df
        )
        return self._priced(combined_df, self.n_windows + wanted_df.count()).drop(
            "count"
        )

    def partial_code(self, text: Column | str = "text") -> Column:
        """Build the input for `completed`: a text's byte count, the cost of its common windows and its rare windows."""
        scored_df = self._priced(
            self.windows.withColumn("is_wanted", self._is_common()), self.n_windows
        )
        common = self.windows.sparkSession.sparkContext.broadcast(
            _CostTable(materialize_to_scratch(scored_df).toArrow())
        )
        look_up = partial(_look_up_common_costs, contexts=self.contexts, common=common)
        return apply_text_kernel(
            look_up, text, "n_bytes long, common_bits double, rare_windows array<long>"
        )

    def completed(self, df: DataFrame, col_name: str = "code") -> DataFrame:
        """Replace the `partial_code` column with the final struct described in `with_code_length`."""
        indexed_df = materialize_to_scratch(
            wrap_rows(df, number=F.monotonically_increasing_id())
        )
        code = F.col("row")[col_name]
        rare_df = indexed_df.select(
            "number", F.explode(code["rare_windows"]).alias("key")
        )
        scored_df = lookup_join(
            rare_df, materialize_to_scratch(self.costs(rare_df)), ["key"], "inner"
        )
        rare_bits_df = materialize_to_scratch(
            scored_df.groupBy("number").agg(F.sum("cost").alias("rare_bits"))
        )
        bits = code["common_bits"] + F.coalesce("rare_bits", F.lit(0.0))
        n_bytes = code["n_bytes"]
        code_length = F.struct(
            bits.alias("bits"),
            n_bytes.alias("n_bytes"),
            (bits / n_bytes).alias("bits_per_byte"),
        )
        columns = (
            (code_length if column == col_name else F.col("row")[column]).alias(column)
            for column in df.columns
        )
        return indexed_df.join(rare_bits_df, "number", "left").select(*columns)

    def with_code_length(
        self, documents: DataFrame, col_name: str = "code"
    ) -> DataFrame:
        """Add a struct column with each text's code length in `bits`, its normalized `n_bytes` and `bits_per_byte`.

        The text's probability is 2 ** -bits. A null or blank text is scored as just the trailing newline.
        """
        return self.completed(
            documents.withColumn(col_name, self.partial_code()), col_name
        )


def train_context_mixing_model(
    documents: DataFrame, contexts: ContextConfig = ContextConfig()
) -> ContextMixingModel:
    """Train a model on every byte of every text. Duplicate rows count once per occurrence.

    Windows are hash-partitioned into shards that train in parallel, and their parameters are then averaged, so the
    model is independent of the input partitioning. With an empty corpus, every byte costs eight bits.
    """
    counts_df = compute_partial_counts(
        documents,
        lambda texts: pa.array(contexts.windows(texts)[0].view(np.int64)),
        "long",
    )
    windows_df = materialize_to_scratch(sum_counts(counts_df))
    max_order = contexts.longest
    n_windows, n_bytes = windows_df.agg(F.count("*"), F.sum("count")).first()
    short = documents.sparkSession.sparkContext.broadcast(
        ShortCounts.of(windows_df, max_order)
    )
    mixer = _Mixer(contexts)
    if not n_windows:
        return ContextMixingModel(contexts, windows_df, n_windows, short, mixer)

    # Salt each frequent window into many low-weight rows so that it cannot dominate a shard or a gradient step.
    n_salts = F.ceil(F.col("count") / (n_bytes / n_windows))
    salted_df = with_long_counts(
        windows_df.withColumn("is_wanted", F.lit(True)), n_windows, max_order
    ).select(
        "key",
        "long_counts",
        (F.col("count") / n_salts).alias("occurrences"),
        F.explode(F.sequence(F.lit(1), n_salts)),
    )
    # Counts use far more memory than their compressed size suggests, so each shard runs in its own task.
    n_shards = math.ceil(2 * n_windows / _WINDOWS_PER_SHARD)
    params_df = (
        salted_df.select(
            "key", "long_counts", "occurrences", F.xxhash64("key", "col").alias("draw")
        )
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(shard, contexts, short.value),
            "place long, value float",
        )
    )
    averaged_df = params_df.groupBy("place").agg(
        F.avg(F.col("value").cast("decimal(18, 9)")).cast("float").alias("value")
    )
    mixer.values[:] = (
        materialize_to_scratch(averaged_df)
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    return ContextMixingModel(contexts, windows_df, n_windows, short, mixer)
