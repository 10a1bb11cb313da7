"""Linear-chain conditional random fields (Lafferty, McCallum and Pereira 2001).

Each item is a non-empty list of feature indices. Sequences are concatenated, with ``offsets``
marking where each begins, and every time step is vectorized across all sequences.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starfold.llm.corpus import lengths_to_offsets

_MIN_SCORE = -30
_CHAINS_PER_BATCH = 128
_MIN_STEPS = 60
_LEARNING_RATE = 0.15
_REGULARIZATION = 0.01


@dataclass(frozen=True)
class Crf:
    """A CRF with emission ``weights[label, feature]`` and ``transitions[from_label, to_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, items: pa.ListArray) -> np.ndarray:
        """Compute the emission score of each item (rows) for each label (columns)."""
        features = items.flatten().to_numpy().astype(np.intp)
        offsets = items.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        return np.stack(
            [np.add.reduceat(row.take(features), starts) for row in self.weights], 1
        )

    def potentials(self, items: pa.ListArray) -> np.ndarray:
        """Return the exponentiated scores, scaled so that each item's maximum is 1."""
        scores = self.scores(items)
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), _MIN_SCORE))

    def forward_backward(
        self,
        potentials: np.ndarray,
        offsets: np.ndarray,
        pair_counts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each item's label marginals and add expected transitions to ``pair_counts``."""
        packed_indices, steps, first_step = _order_by_position(offsets)
        exp_transitions = np.exp(self.transitions)
        ones = np.ones_like(exp_transitions)
        emissions = _reorder_rows(potentials, packed_indices)
        forward = emissions.copy()
        forward[first_step] /= forward[first_step].dot(ones)
        for prev, curr in steps:
            predicted = forward[prev].dot(exp_transitions)
            scaled = emissions[curr]
            scaled /= (predicted * scaled).dot(ones)
            np.multiply(predicted, scaled, out=forward[curr])
        backward = np.ones_like(forward)
        for prev, curr in reversed(steps):
            weighted_backward = emissions[curr] * backward[curr]
            weighted_backward.dot(exp_transitions.T, out=backward[prev])
            if pair_counts is not None:
                pair_counts += exp_transitions * forward[prev].T.dot(weighted_backward)
        forward *= backward
        forward /= forward.dot(ones)
        return forward.take(packed_indices, axis=0)

    def viterbi(self, items: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
        """Decode the most likely labels for each sequence. Ties go to the lower label."""
        packed_indices, steps, _ = _order_by_position(offsets)
        path_scores = _reorder_rows(
            self.scores(items).astype(np.float64), packed_indices
        )
        for prev, curr in steps:
            path_scores[curr] += (path_scores[prev, :, None] + self.transitions).max(1)
        labels = path_scores.argmax(1)
        for prev, curr in reversed(steps):
            labels[prev] = (
                path_scores[prev] + self.transitions.T[labels[curr]]
            ).argmax(1)
        return labels[packed_indices]


def fit_crf(
    items: pa.ListArray,
    labels: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 1,
) -> Crf:
    """Maximize the conditional likelihood of ``labels`` using mini-batch AdaGrad.

    ``shape`` is (number of labels, number of features). The sequences should be in random order.
    """
    model = Crf(np.zeros(shape, np.float32), np.zeros((shape[0], shape[0]), np.float32))
    accumulators = Crf(np.ones_like(model.weights), np.ones_like(model.transitions))
    batches = [
        offsets[i : i + _CHAINS_PER_BATCH + 1]
        for i in range(0, len(offsets) - 1, _CHAINS_PER_BATCH)
    ]
    for step in range(max(epochs * len(batches), _MIN_STEPS) if len(items) else 0):
        batch_offsets = batches[step % len(batches)]
        span = slice(batch_offsets[0], batch_offsets[-1])
        grads = _gradient(
            model, items[span], labels[span], batch_offsets - batch_offsets[0]
        )
        for params, accumulator, grad in (
            (model.weights, accumulators.weights, grads.weights),
            (model.transitions, accumulators.transitions, grads.transitions),
        ):
            active = np.flatnonzero(grad.any(0))
            regularized_grad = grad[:, active] - _REGULARIZATION * params[:, active]
            accumulator[:, active] += regularized_grad**2
            params[:, active] += (
                _LEARNING_RATE * regularized_grad / np.sqrt(accumulator[:, active])
            )
    return model


def _gradient(
    model: Crf, items: pa.ListArray, labels: np.ndarray, offsets: np.ndarray
) -> Crf:
    """Compute the gradient as observed minus expected feature and transition counts."""
    expected = np.zeros_like(model.transitions)
    errors = -model.forward_backward(model.potentials(items), offsets, expected)
    errors[np.arange(len(labels)), labels] += 1
    features = items.flatten().to_numpy().astype(np.intp)
    sizes = np.diff(items.offsets.to_numpy())
    num_features = model.weights.shape[1]
    weight_grad = [
        np.bincount(features, np.repeat(error, sizes), num_features)
        for error in errors.T
    ]
    non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
    observed = np.zeros_like(expected)
    np.add.at(observed, (labels[non_initial - 1], labels[non_initial]), 1)
    return Crf(np.array(weight_grad, np.float32), observed - expected)


def _order_by_position(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]], slice]:
    """Pack items in time-major order, with longer sequences first within each time step.

    Returns each item's packed index, the (previous, current) slices for every transition, and
    the slice for the first time step.
    """
    lengths = np.diff(offsets)
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
    )
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets.take(
        np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    )
    packed_indices += np.repeat(length_rank, lengths)
    step_bounds = list(pairwise(step_offsets.tolist()))
    steps = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for (prev_start, _), (start, stop) in pairwise(step_bounds)
    ]
    return packed_indices, steps, slice(*step_bounds[0])


def _reorder_rows(rows: np.ndarray, target_indices: np.ndarray) -> np.ndarray:
    source_indices = np.empty_like(target_indices)
    source_indices[target_indices] = np.arange(len(target_indices))
    return rows.take(source_indices, axis=0)
