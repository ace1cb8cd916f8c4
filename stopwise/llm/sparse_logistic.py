"""Elastic-net logistic regression on a few dense features and any number of sparse, hashed features."""

import mmap
import tempfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from stopwise.llm.words import sizes_to_bounds, bounds_to_segment_ids

NUM_HASH_BUCKETS = 1 << 20
MIN_FEATURE_SCALE = 0.05

_L1_PENALTY = 4.0
_BLOCK_ROWS = 128
_ALIGNMENT = 8
_INITIAL_ACTIVE_SET_SIZE = 256
_LBFGS_HISTORY_SIZE = 10
_LOSS_TOLERANCE, _SLOPE_TOLERANCE = 1e-4, 0.05


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _Block(NamedTuple):
    """Consecutive sparse rows in CSR layout, where ``bounds`` holds the row offsets into ``keys`` and ``values``."""

    keys: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def where(self, mask: np.ndarray) -> "_Block":
        if mask.all():
            return self
        sizes = np.diff(self.bounds)
        entry_mask = np.repeat(mask, sizes)
        return _Block(
            self.keys[entry_mask], self.values[entry_mask], sizes_to_bounds(sizes[mask])
        )


def _spill_to_disk(blocks: Iterable[_Block]) -> tuple[_Block, ...]:
    """Return memory-mapped copies of the blocks, backed by an anonymous temporary file that shares their lifetime."""
    with tempfile.TemporaryFile() as file:

        def write_array(array: np.ndarray) -> tuple[np.dtype, int, int]:
            offset = file.tell()
            file.write(array.tobytes() + bytes(_ALIGNMENT - array.nbytes % _ALIGNMENT))
            return array.dtype, len(array), offset

        if not (
            locations := [
                (write_array(keys), write_array(values), bounds)
                for keys, values, bounds in blocks
            ]
        ):
            return ()
        file.flush()
        read_array = partial(
            np.frombuffer, mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        )
    return tuple(
        _Block(read_array(*keys), read_array(*values), bounds)
        for keys, values, bounds in locations
    )


@dataclass(frozen=True)
class Features:
    """A feature matrix with ``dense`` columns and sparse entries, keyed below ``NUM_HASH_BUCKETS`` and unique per row.

    The sparse entries dominate memory usage, so they are stored in ``blocks`` that are shared rather than copied.
    """

    dense: np.ndarray
    blocks: tuple[_Block, ...]

    @staticmethod
    def keyed(
        dense: np.ndarray, keys: np.ndarray, values: np.ndarray, bounds: np.ndarray
    ) -> "Features":
        """Build features from a dense matrix and CSR-style ``keys``, ``values`` and row ``bounds``."""
        block_bounds = (
            bounds[start : start + _BLOCK_ROWS + 1]
            for start in range(0, len(dense), _BLOCK_ROWS)
        )
        blocks = (
            _Block(
                keys[offsets[0] : offsets[-1]],
                values[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )
            for offsets in block_bounds
        )
        return Features(dense, tuple(blocks))

    @staticmethod
    def of(features: "Features | np.ndarray") -> "Features":
        """Coerce the input to ``Features``, treating a plain matrix as dense-only."""
        if isinstance(features, Features):
            return features
        return Features.keyed(
            features,
            np.zeros(0, np.int32),
            np.zeros(0),
            np.zeros(len(features) + 1, np.int64),
        )

    @staticmethod
    def stacked(parts: "list[Features]") -> "Features":
        """Concatenate ``parts`` row-wise."""
        blocks = tuple(block for part in parts for block in part.blocks)
        return Features(np.concatenate([part.dense for part in parts]), blocks)

    def on_disk(self) -> "Features":
        """Return the same rows with their sparse entries spilled to disk. Fitting reads them one block at a time."""
        return Features(self.dense, _spill_to_disk(self.blocks))

    def where(self, mask: np.ndarray) -> "Features":
        """Return the rows selected by ``mask``. If sparse entries must be copied, the copy is spilled to disk."""
        if mask.all():
            return Features(self.dense, self.blocks)
        blocks = (
            block.where(mask[start : start + len(block.bounds) - 1])
            for start, block in self._blocks()
        )
        return Features(self.dense[mask], _spill_to_disk(blocks))

    def _blocks(self) -> Iterator[tuple[int, _Block]]:
        """Iterate over (first row index, block) pairs."""
        return zip(
            accumulate((len(block.bounds) - 1 for block in self.blocks), initial=0),
            self.blocks,
        )

    def totals(self, row_weights: np.ndarray, squared: bool = False) -> np.ndarray:
        """Return the sum of values (or squared values) for each key, weighted by ``row_weights``."""
        totals = np.zeros(NUM_HASH_BUCKETS)
        for start, (keys, values, bounds) in self._blocks():
            terms = (
                np.repeat(row_weights[start : start + len(bounds) - 1], np.diff(bounds))
                * values
            )
            np.add.at(totals, keys, terms * values if squared else terms)
        return totals

    def occurrences(self, selected_keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return COO arrays (row, index into ``selected_keys``, value) for the given keys, which must be sorted."""
        is_selected = np.zeros(NUM_HASH_BUCKETS, dtype=bool)
        is_selected[selected_keys] = True
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start, (keys, values, bounds) in self._blocks():
            matches = np.flatnonzero(is_selected.take(keys))
            rows = start + bounds_to_segment_ids(np.searchsorted(matches, bounds))
            parts.append(
                (
                    rows.astype(np.int32),
                    np.searchsorted(selected_keys, keys[matches]).astype(np.int32),
                    values[matches],
                )
            )
        return tuple(map(np.concatenate, zip(*parts)))

    @cached_property
    def key_spreads(self) -> np.ndarray:
        """The standard deviation of each sparse feature, floored at ``MIN_FEATURE_SCALE``."""
        row_weights = np.full(len(self.dense), 1 / len(self.dense))
        return np.sqrt(
            np.maximum(
                self.totals(row_weights, squared=True) - self.totals(row_weights) ** 2,
                MIN_FEATURE_SCALE**2,
            )
        )


class SparseLinear(NamedTuple):
    """A linear model with dense feature ``weights`` and nonzero ``key_weights`` for the sorted sparse ``keys``."""

    weights: np.ndarray
    bias: float
    keys: np.ndarray = np.zeros(0, np.int64)
    key_weights: np.ndarray = np.zeros(0)

    def logits(self, features: Features | np.ndarray) -> np.ndarray:
        features = Features.of(features)
        rows, cols, values = features.occurrences(self.keys)
        sparse_logits = np.bincount(
            rows, self.key_weights[cols] * values, len(features.dense)
        )
        return features.dense @ self.weights + sparse_logits + self.bias

    def rescaled(self, slope: float, offset: float) -> "SparseLinear":
        return SparseLinear(
            self.weights * slope,
            self.bias * slope + offset,
            self.keys,
            self.key_weights * slope,
        )


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion from a diagonal Hessian and recent (position, gradient) differences."""
    step, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    step /= hessian_diag
    if history:
        delta_x, delta_grad = history[-1]
        step *= delta_x @ delta_grad / (delta_grad @ (delta_grad / hessian_diag))
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step


def _minimise_owlqn(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    l1: np.ndarray,
    x: np.ndarray,
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Minimise a smooth, strictly convex loss plus ``l1 @ abs(x)`` with OWL-QN (Andrew and Gao, 2007)."""
    loss, gradient = loss_and_gradient(x)
    losses = deque([loss + l1 @ np.abs(x)], _LBFGS_HISTORY_SIZE)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while (
        len(losses) < _LBFGS_HISTORY_SIZE
        or losses[0] - losses[-1] > _LOSS_TOLERANCE * len(losses) * losses[-1]
    ):
        pseudo_gradient = np.where(
            x == 0, gradient - np.clip(gradient, -l1, l1), gradient + l1 * np.sign(x)
        )
        orthant = np.sign(np.where(x == 0, -pseudo_gradient, x))
        step = _lbfgs_direction(pseudo_gradient, history, hessian_diag)
        while step @ pseudo_gradient > 1e-9:
            new_x = np.where((l1 > 0) & ((x - step) * orthant <= 0), 0, x - step)
            loss, new_gradient = loss_and_gradient(new_x)
            if (loss := loss + l1 @ np.abs(new_x)) < losses[-1]:
                break
            step /= 2
        else:
            break
        history.append((new_x - x, new_gradient - gradient))
        losses.append(loss)
        x, gradient = new_x, new_gradient
    return x


def _fit_active_set(
    features: Features,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    keys: np.ndarray,
    initial_model: SparseLinear,
) -> tuple[SparseLinear, np.ndarray]:
    """Fit on the dense features and ``keys``, a superset of ``initial_model.keys``. Return the model and its logits."""
    mean = features.dense.mean(axis=0)
    scale = np.maximum(features.dense.std(axis=0), MIN_FEATURE_SCALE)
    design = np.column_stack([(features.dense - mean) / scale, np.ones(len(targets))])
    rows, cols, values = features.occurrences(keys)
    key_scale = features.key_spreads[keys]
    width = design.shape[1]
    values /= key_scale[cols]

    def compute_logits(coefs: np.ndarray) -> np.ndarray:
        return design @ coefs[:width] + np.bincount(
            rows, coefs[width:][cols] * values, len(targets)
        )

    def sum_by_key(terms: np.ndarray) -> np.ndarray:
        return np.bincount(cols, terms, len(keys))

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = compute_logits(coefs)
        residuals = sample_weights * (sigmoid(logits) - targets)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + coefs @ coefs / 2
        )
        return (
            loss,
            np.concatenate([residuals @ design, sum_by_key(residuals[rows] * values)])
            + coefs,
        )

    initial_key_weights = np.zeros(len(keys))
    initial_key_weights[np.searchsorted(keys, initial_model.keys)] = (
        initial_model.key_weights
    )
    coefs = np.concatenate(
        [
            initial_model.weights * scale,
            [initial_model.bias + initial_model.weights @ mean],
            initial_key_weights * key_scale,
        ]
    )
    probabilities = sigmoid(compute_logits(coefs))
    variances = sample_weights * probabilities * (1 - probabilities)
    hessian_diag = (
        np.concatenate([variances @ design**2, sum_by_key(variances[rows] * values**2)])
        + 1
    )
    coefs = _minimise_owlqn(
        loss_and_gradient,
        np.repeat([0, _L1_PENALTY], [width, len(keys)]),
        coefs,
        hessian_diag,
    )
    dense_weights = coefs[: width - 1] / scale
    key_weights = coefs[width:] / key_scale
    bias = float(coefs[width - 1] - dense_weights @ mean)
    return SparseLinear(
        dense_weights, bias, keys[key_weights != 0], key_weights[key_weights != 0]
    ), compute_logits(coefs)


def fit_sparse_logistic(
    features: Features,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    initial_model: SparseLinear | None = None,
) -> SparseLinear:
    """Fit a model on standardised features, with an L2 penalty on all weights and an L1 penalty on the sparse ones.

    Most sparse weights end up at zero, so the solver uses a growing active set. After each solve, it computes the
    gradient for every key and adds the keys with the largest magnitude, until no remaining key would reduce the loss.
    The active set has no size limit. The loss has a unique minimum, so a warm start from ``initial_model`` only
    speeds up convergence.
    """
    model = initial_model or SparseLinear(np.zeros(features.dense.shape[1]), 0.0)
    if not len(targets):
        return model
    active_keys = model.keys
    while True:
        model, logits = _fit_active_set(
            features, targets, sample_weights, active_keys, model
        )
        abs_gradients = (
            np.abs(features.totals(sample_weights * (sigmoid(logits) - targets)))
            / features.key_spreads
        )
        abs_gradients[active_keys] = 0
        candidate_keys = np.flatnonzero(
            abs_gradients > _L1_PENALTY * (1 + _SLOPE_TOLERANCE)
        )
        if not len(candidate_keys):
            return model
        top_indices = np.argsort(-abs_gradients[candidate_keys], kind="stable")[
            : max(_INITIAL_ACTIVE_SET_SIZE, len(active_keys))
        ]
        active_keys = np.union1d(active_keys, candidate_keys[top_indices])
