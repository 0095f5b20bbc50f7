"""A linear-chain conditional random field over hashed features, with training and decoding batched across sequences.

`features` holds hash slots, with one row per feature and one column per token, and `offsets` splits the tokens
into sequences. Tag 0 means outside any span; it implicitly precedes and follows every sequence.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np

from fleetloom.llm.arrays import (
    lengths_to_offsets,
    group_start_mask,
    concat_ranges,
    offsets_to_row_ids,
)

_SEQUENCES_PER_STEP = 32
_WEIGHT_RATE, _TRANSITION_RATE = 0.5, 0.1
_MARGIN = 6.0


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF parameters. `rows` maps each hash slot to a row of `weights`. Row 0 is all zeros."""

    rows: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return reduce(
            iadd, (self.weights.take(self.rows[slots], axis=0) for slots in features)
        )

    def _may_be_inside(self, scores: np.ndarray) -> np.ndarray:
        """Return False where tag 0 scores best regardless of the neighbouring tags, and so must be on the best path."""
        gains = (self.transitions - self.transitions[:, :1]).max(0) + (
            self.transitions - self.transitions[:1]
        ).max(1)
        return (scores + gains > scores[:, :1]).any(1)

    def decode(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best-path tags. Viterbi is vectorized across the segments between tokens known to be outside."""
        tags = np.zeros(len(scores), np.int64)
        candidates = np.flatnonzero(self._may_be_inside(scores))
        if not len(candidates):
            return tags
        seq_ids = np.searchsorted(offsets, candidates, side="right")
        segment_offsets = np.flatnonzero(
            group_start_mask(candidates - np.arange(len(candidates)), seq_ids)
        )
        lengths = np.diff(segment_offsets, append=len(candidates))
        longest_first = np.argsort(-lengths)
        starts = candidates[segment_offsets][longest_first]
        lengths = lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))

        best_scores = self.transitions[0] + scores[starts]
        backpointers = []
        for step, n_active in enumerate(active_counts[1:], 1):
            path_scores = best_scores[:n_active, :, None] + self.transitions
            backpointers.append(path_scores.argmax(1).astype(np.uint8))
            best_scores[:n_active] = (
                path_scores.max(1) + scores[starts[:n_active] + step]
            )
        current_tags = (best_scores + self.transitions[:, 0]).argmax(1)
        for step, n_active in reversed(list(enumerate(active_counts))):
            tags[starts[:n_active] + step] = current_tags[:n_active]
            if step:
                current_tags[:n_active] = backpointers[step - 1][
                    np.arange(n_active), current_tags[:n_active]
                ]
        return tags

    def surprise(
        self, scores: np.ndarray, tags: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradient: observed minus expected counts of per-token tags and of transitions."""
        seq_ids = offsets_to_row_ids(offsets)
        one_hot = np.eye(len(self.transitions))
        indices = np.arange(len(seq_ids)) - offsets[seq_ids] + 1, seq_ids
        # Pad both ends of each sequence with tokens constrained to the outside tag.
        emissions = np.tile(
            one_hot[0], (np.diff(offsets).max() + 2, len(offsets) - 1, 1)
        )
        observed = emissions.copy()
        emissions[indices], observed[indices] = (
            np.exp(scores - scores.max(1, keepdims=True)),
            one_hot[tags],
        )
        exp_transitions = np.exp(self.transitions.astype(np.float64))

        forward = emissions.copy()
        backward = emissions.copy()
        for step in range(1, len(emissions)):
            forward[step] *= forward[step - 1] @ exp_transitions
            forward[step] /= forward[step].sum(1, keepdims=True)
            backward[-step - 1] *= backward[-step] @ exp_transitions.T
            backward[-step - 1] /= backward[-step - 1].sum(1, keepdims=True)
        pair_marginals = (
            forward[:-1, :, :, None] * exp_transitions * backward[1:, :, None, :]
        )
        pair_marginals /= pair_marginals.sum((2, 3), keepdims=True)
        observed_transitions = np.einsum("sca,scb->ab", observed[:-1], observed[1:])
        return observed[indices] - pair_marginals.sum(3)[
            indices
        ], observed_transitions - pair_marginals.sum((0, 1))


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_slots: int,
    n_tags: int,
    epochs: int,
) -> LinearChainCrf:
    """Maximize the conditional likelihood with AdaGrad, boosting wrong tags so correct ones must win by a margin.

    Features that occur only once or twice get no weights of their own.
    """
    is_frequent = np.bincount(features.ravel(), minlength=n_slots) > 2
    rows = (np.cumsum(is_frequent) * is_frequent).astype(
        np.min_scalar_type(is_frequent.sum())
    )
    model = LinearChainCrf(
        rows,
        np.zeros((is_frequent.sum() + 1, n_tags), np.float32),
        np.zeros((n_tags, n_tags), np.float32),
    )
    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(lengths))
        for start in range(0, len(order), _SEQUENCES_PER_STEP):
            seq_ids = order[start : start + _SEQUENCES_PER_STEP]
            tokens = concat_ranges(offsets[seq_ids], lengths[seq_ids])
            scores = (
                model.scores(features[:, tokens])
                - _MARGIN * np.eye(n_tags)[tags[tokens]]
            )
            token_grad, transition_grad = model.surprise(
                scores, tags[tokens], lengths_to_offsets(lengths[seq_ids])
            )
            active_rows, inverse = np.unique(
                rows[features[:, tokens]].ravel(), return_inverse=True
            )
            weight_grad = np.column_stack(
                [
                    np.bincount(inverse, np.tile(grad, len(features)))
                    for grad in token_grad.T
                ]
            )
            weight_grad[active_rows == 0] = 0
            weight_grad_sq_sum[active_rows] += weight_grad**2
            model.weights[active_rows] += (
                _WEIGHT_RATE * weight_grad / np.sqrt(weight_grad_sq_sum[active_rows])
            )
            transition_grad_sq_sum += transition_grad**2
            model.transitions[:] += (
                _TRANSITION_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
            )
    return model
