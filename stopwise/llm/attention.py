"""A single-block causal transformer in NumPy, small enough to run over a whole corpus on CPUs.

Each token attends to itself and the preceding tokens in its window, with a learned relative position bias. Attention
is followed by a feed-forward layer, and both sublayers use a residual connection and layer normalisation. With a
single head, only the product of the query and key projections matters, so they are merged into one matrix.

The next token is predicted with a class-based softmax: one softmax over token classes and one over the tokens within
a class (Goodman, "Classes for fast maximum entropy training", 2001). Their product is a distribution over all tokens.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stopwise.llm.words import sizes_to_bounds, bounds_to_segment_ids

_BATCH_WINDOWS = 512
# NumPy is slow on short rows, so the mask is applied to this many windows at once.
_MASKED_TOGETHER = 15
_LEARNING_RATE = 0.03
_DECAY_STEPS = 100
_ADAM_DECAYS = (0.9, 0.99)
# Adam moments for rare tokens would decay into slow denormal floats, so tiny values are periodically flushed to zero.
_CLEARING_STEPS, _NEGLIGIBLE = 64, 1e-30
_VARIANCE_FLOOR = 1e-3
_MAX_MEMBER_LOGITS = 1 << 20

# Logits are scaled and shifted so that casting them to int32 gives the float32 bit pattern of roughly exp(logit).
LOGIT_SCALE = 2**23 / math.log(2)
LOGIT_SHIFT = 127 * 2**23
_LOGIT_LIMIT = 48 * 2**23


class NetworkConfig(NamedTuple):
    """Network dimensions. Each window has ``context`` tokens, of which only the last ``stride`` produce predictions.

    Token IDs are contiguous within each class; if ``class_sizes`` is empty, each class has one token. Fitting a model
    to a corpus sets ``class_sizes`` and ``embeddings``, the vocabulary size.
    """

    embeddings: int = 0
    width: int = 8
    classes: int = 32
    context: int = 16
    stride: int = 12
    feed_forward: int = 32
    class_sizes: tuple[int, ...] = ()

    def class_bounds(self) -> np.ndarray:
        """Return the first token ID of each class, followed by the total number of tokens."""
        return sizes_to_bounds(np.array(self.class_sizes or [1] * self.classes))


class Windows(NamedTuple):
    """Per-window text index, input tokens, next-token targets for the last ``stride`` positions, and loss mask."""

    texts: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray

    def batches(self) -> Iterator["Windows"]:
        """Yield consecutive mini-batches of roughly equal size."""
        batch_starts = np.linspace(
            0,
            len(self.texts),
            math.ceil(len(self.texts) / _BATCH_WINDOWS),
            endpoint=False,
            dtype=int,
        )
        for start, stop in pairwise(
            [*(batch_starts - batch_starts % _MASKED_TOGETHER).tolist(), None]
        ):
            yield Windows(*(array[start:stop] for array in self))


def build_windows(
    texts: Sequence[np.ndarray], end: int, shape: NetworkConfig
) -> Windows:
    """Split tokenised texts into sliding windows that score every token, plus one ``end`` per text, exactly once.

    ``end`` is also used to pad both sides of each text. Windows are interleaved to spread each text across batches.
    """
    lengths = np.array([len(tokens) for tokens in texts])
    left_padding = shape.context - shape.stride + 1
    window_bounds = sizes_to_bounds(lengths // shape.stride + 1)
    padded_bounds = sizes_to_bounds(
        left_padding + np.diff(window_bounds) * shape.stride
    )
    padded = np.full(padded_bounds[-1], end, dtype=texts[0].dtype)
    for start, tokens in zip((padded_bounds + left_padding).tolist(), texts):
        padded[start : start + len(tokens)] = tokens

    num_batches = math.ceil(window_bounds[-1] / _BATCH_WINDOWS)
    order = np.concatenate(
        [
            np.arange(batch_index, window_bounds[-1], num_batches)
            for batch_index in range(num_batches)
        ]
    )
    text_ids = bounds_to_segment_ids(window_bounds)[order]
    offsets = (order - window_bounds[text_ids]) * shape.stride
    tokens = np.lib.stride_tricks.sliding_window_view(padded, shape.context + 1)[
        padded_bounds[text_ids] + offsets
    ]
    prefix_masks = np.tri(shape.stride + 1, shape.stride, -1, dtype=bool)
    loss_mask = prefix_masks.take(lengths[text_ids] + 1 - offsets, axis=0, mode="clip")
    return Windows(text_ids, tokens[:, :-1], tokens[:, left_padding:], loss_mask)


def exponentials(scaled_logits: np.ndarray) -> np.ndarray:
    """Compute a piecewise linear approximation of exp in place, using one cast per value (Schraudolph, 1999).

    The error is at most 6%. A softmax still sums to one because it is normalised by the same approximate values.
    """
    values = scaled_logits.ravel()
    values.clip(LOGIT_SHIFT - _LOGIT_LIMIT, LOGIT_SHIFT + _LOGIT_LIMIT, out=values)
    np.copyto(values.view(np.int32), values, casting="unsafe")
    return values.reshape(scaled_logits.shape)


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the flat indices of the targets in an array of shape (classes, tokens)."""
    return targets.astype(np.intp).ravel() * targets.size + np.arange(targets.size)


def _sum_by_row(sums: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Overwrite ``sums`` with ``values`` summed by row index. Viewing column pairs as complex halves the work."""
    sums[:] = 0
    complex_dtype = np.result_type(values.dtype, np.complex64)
    for sum_column, value_column in zip(
        sums.view(complex_dtype).T, values.view(complex_dtype).T
    ):
        np.add.at(sum_column, row_indices, value_column)


def _layer_norm(columns: np.ndarray) -> np.ndarray:
    """Normalise each column to zero mean and unit variance in place, and return the inverse standard deviations."""
    mean_weights = np.full(len(columns), 1 / len(columns), columns.dtype)
    columns -= mean_weights @ columns
    inv_std = 1 / np.sqrt(mean_weights @ np.square(columns) + _VARIANCE_FLOOR)
    columns *= inv_std
    return inv_std


def _layer_norm_backward(
    grad: np.ndarray, normalised: np.ndarray, inv_std: np.ndarray
) -> None:
    """Backpropagate ``grad`` through :func:`_layer_norm` in place."""
    mean_weights = np.full(len(grad), 1 / len(grad), grad.dtype)
    grad -= normalised * (mean_weights @ (grad * normalised))
    grad -= mean_weights @ grad
    grad *= inv_std


def _parameter_shapes(shape: NetworkConfig) -> dict[str, tuple[int, ...]]:
    square = (shape.width, shape.width)
    return {
        "embedding": (shape.embeddings, shape.width),
        "query_key": square,
        "value": square,
        "distance_bias": (shape.context,),
        "widen": (shape.feed_forward, shape.width + 1),
        "narrow": (shape.width, shape.feed_forward),
        "output": (shape.classes, shape.width + 1),
        "members": (int(shape.class_bounds()[-1]), shape.width + 1),
    }


def _unflatten_parameters(
    flat: np.ndarray, shape: NetworkConfig
) -> dict[str, np.ndarray]:
    layout = _parameter_shapes(shape)
    parts = np.split(flat, np.cumsum([np.prod(size) for size in layout.values()])[:-1])
    return {
        name: part.reshape(size) for (name, size), part in zip(layout.items(), parts)
    }


def init_parameters(
    shape: NetworkConfig, unigram_probs: np.ndarray, seed: int
) -> np.ndarray:
    """Return a flat vector of small random weights, with output biases set to approximate ``unigram_probs``."""
    num_parameters = sum(np.prod(size) for size in _parameter_shapes(shape).values())
    flat = np.random.default_rng(seed).normal(0, 0.1, num_parameters).astype(np.float32)
    weights = _unflatten_parameters(flat, shape)
    bounds = shape.class_bounds()
    class_probs = np.add.reduceat(unigram_probs, bounds[:-1])
    weights["output"][:, -1] = np.log(class_probs)
    weights["members"][:, -1] = np.log(
        unigram_probs / class_probs[bounds_to_segment_ids(bounds)]
    )
    return flat


class Network:
    """Forward and backward passes of the transformer. Holds its own copy of the parameter vector.

    ``inputs`` has shape (windows, ``context``) and ``targets`` has shape (windows, ``stride``).
    """

    def __init__(self, shape: NetworkConfig, parameters: np.ndarray):
        self.shape = shape
        self.parameters = parameters.copy()
        self._gradient = np.empty_like(parameters)
        self._weights, self._slopes = _unflatten_parameters(
            self.parameters, shape
        ), _unflatten_parameters(self._gradient, shape)
        distances = (
            np.arange(shape.context - shape.stride, shape.context)
            - np.arange(shape.context)[:, None]
        )
        self._causal_mask = distances >= 0
        self._distances = np.maximum(distances, 0)
        self._class_bounds = shape.class_bounds()
        self._class_of = bounds_to_segment_ids(self._class_bounds).astype(
            np.min_scalar_type(shape.classes)
        )
        self._ones = np.ones(len(self._class_of), parameters.dtype)

    def _by_window(self, columns: np.ndarray) -> np.ndarray:
        """View a (features, tokens) array as (windows, features, stride)."""
        return columns.reshape(len(columns), -1, self.shape.stride).transpose(1, 0, 2)

    def _times(
        self, matrices: np.ndarray, columns: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Multiply each window's matrix by that window's columns in one batched matmul."""
        product = (
            np.empty((matrices.shape[1], columns.shape[1]), columns.dtype)
            if out is None
            else out
        )
        np.matmul(matrices, self._by_window(columns), out=self._by_window(product))
        return product

    def _with_queries(self, scale: float = 1.0) -> np.ndarray:
        """Stack the identity on the query projection, so one matmul gives transposed embeddings and queries."""
        matrix = np.eye(
            2 * self.shape.width, self.shape.width, dtype=self.parameters.dtype
        )
        matrix[self.shape.width :] = self._weights["query_key"] * (
            scale * self.shape.width**-0.5
        )
        return matrix

    def _attend(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Apply causal attention to a batch of windows, returning hidden states and intermediates for backpropagation.

        Arrays have one column per scored token so that NumPy operates on long rows, and hidden states end with a row
        of ones for the biases. Softmaxes are left unnormalised because scaling the smaller adjacent arrays is cheaper.
        """
        weights, (_, width, _, context, stride, *_) = self._weights, self.shape
        embedded = weights["embedding"].take(inputs, axis=0)
        scored_embeddings = embedded[:, -stride:].reshape(-1, width)
        query_inputs, queries = (
            self._with_queries(LOGIT_SCALE) @ scored_embeddings.T
        ).reshape(2, width, -1)
        scores = self._times(embedded, queries)
        scores += LOGIT_SHIFT
        attention = exponentials(scores)
        mask = np.exp(weights["distance_bias"])[self._distances] * self._causal_mask
        mask = np.tile(mask, math.gcd(len(inputs), _MASKED_TOGETHER))[:, None]
        grouped_attention = attention.reshape(context, -1, mask.shape[-1])
        grouped_attention *= mask
        inv_sums = 1 / (np.ones(context, attention.dtype) @ attention)
        attended = self._times(embedded.transpose(0, 2, 1), attention)
        attended *= inv_sums

        hidden = np.empty((width + 1, len(inv_sums)), attended.dtype)
        np.matmul(weights["value"], attended, out=hidden[:width])
        hidden[:width] += query_inputs
        hidden[width] = 1
        inv_std = _layer_norm(hidden[:width])
        return (
            hidden,
            inv_std,
            attended,
            inv_sums,
            attention,
            queries,
            query_inputs,
            embedded,
        )

    def _feed_forward(self, hidden: np.ndarray) -> tuple[np.ndarray, ...]:
        """Apply the feed-forward sublayer, returning the final states and intermediates for backpropagation."""
        activations = self._weights["widen"] @ hidden
        activations.clip(0, np.inf, out=activations)
        final = hidden.copy()
        final[:-1] += self._weights["narrow"] @ activations
        return final, _layer_norm(final[:-1]), activations

    def _class_odds(self, final: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exponentiated class logits and their per-token sums."""
        output_weights = self._weights["output"] * LOGIT_SCALE
        output_weights[:, -1] += LOGIT_SHIFT
        exp_logits = exponentials(output_weights @ final)
        return exp_logits, self._ones[: len(exp_logits)] @ exp_logits

    def _member_odds(self, final: np.ndarray, targets: np.ndarray) -> Iterator[tuple]:
        """Compute within-class softmax terms in bounded, single-class chunks. ``targets`` must be sorted by class.

        Yields the chunk slice, the class's token slice, the exponentiated logits, their sums, and flat target indices.
        """
        classes = self._class_of.take(targets)
        scaled = final * LOGIT_SCALE
        target_bounds = np.searchsorted(
            classes, np.arange(self.shape.classes + 1, dtype=classes.dtype)
        )
        member_indices = targets - self._class_bounds.take(classes)
        columns = np.arange(len(targets))
        for (class_start, class_end), (target_start, target_end) in zip(
            pairwise(self._class_bounds.tolist()), pairwise(target_bounds.tolist())
        ):
            if class_end - class_start == 1:
                continue
            max_chunk_size = max(_MAX_MEMBER_LOGITS // (class_end - class_start), 1)
            for start in range(target_start, target_end, max_chunk_size):
                chunk_size = min(max_chunk_size, target_end - start)
                chunk = slice(start, start + chunk_size)
                members = slice(class_start, class_end)
                logits = self._weights["members"][members] @ scaled[:, chunk]
                logits += LOGIT_SHIFT
                exp_logits = exponentials(logits)
                yield chunk, members, exp_logits, self._ones[
                    members
                ] @ exp_logits, member_indices[chunk] * chunk_size + columns[
                    :chunk_size
                ]

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target, conditioned on the preceding input tokens."""
        final = self._feed_forward(self._attend(inputs)[0])[0]
        classes = self._class_of.take(targets).ravel()
        exp_logits, sums = self._class_odds(final)
        log_probs = np.log(exp_logits.take(_flat_target_indices(classes)) / sums)
        order = np.argsort(classes, kind="stable")
        within_class_probs = np.ones_like(log_probs)
        for chunk, _, exp_logits, sums, target_indices in self._member_odds(
            final.take(order, axis=1), targets.take(order)
        ):
            within_class_probs[chunk] = exp_logits.take(target_indices) / sums
        log_probs[order] += np.log(within_class_probs)
        return log_probs.reshape(targets.shape)

    def _back_through_softmaxes(
        self, final: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Store the gradients of both output layers and return the gradient with respect to ``final``."""
        weights = self._weights
        grads = self._slopes
        classes = self._class_of.take(targets).ravel()
        loss_weights = loss_mask.ravel().astype(final.dtype) / int(
            np.count_nonzero(loss_mask)
        )
        order = np.argsort(classes, kind="stable")
        sorted_final = final.take(order, axis=1)
        sorted_loss_weights = loss_weights.take(order)
        grad_sorted_final = np.zeros_like(sorted_final)
        grads["members"][:] = 0
        for chunk, members, exp_logits, sums, target_indices in self._member_odds(
            sorted_final, targets.take(order)
        ):
            exp_logits.ravel()[target_indices] -= sums
            exp_logits *= sorted_loss_weights[chunk] / sums
            grads["members"][members] += exp_logits @ sorted_final[:, chunk].T
            np.matmul(
                weights["members"][members].T,
                exp_logits,
                out=grad_sorted_final[:, chunk],
            )

        exp_logits, sums = self._class_odds(final)
        np.subtract.at(exp_logits.ravel(), _flat_target_indices(classes), sums)
        loss_weights /= sums
        grads["output"][:] = exp_logits @ (final * loss_weights).T
        grad_final = weights["output"][:, :-1].T @ exp_logits
        grad_final *= loss_weights
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        grad_final += grad_sorted_final[:-1].take(inverse_order, axis=1)
        return grad_final

    def _back_through_feed_forward(
        self, hidden: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Store the gradients of all layers after attention and return the gradient with respect to ``hidden``."""
        final, inv_std, activations = self._feed_forward(hidden)
        grad_final = self._back_through_softmaxes(final, targets, loss_mask)
        _layer_norm_backward(grad_final, final[:-1], inv_std)
        self._slopes["narrow"][:] = grad_final @ activations.T
        grad_activations = self._weights["narrow"].T @ grad_final
        grad_activations *= activations > 0
        self._slopes["widen"][:] = grad_activations @ hidden.T
        grad_final += self._weights["widen"][:, :-1].T @ grad_activations
        return grad_final

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the targets selected by ``loss_mask``.

        The returned buffer is overwritten by the next call.
        """
        weights, grads, (_, width, _, context, stride, *_) = (
            self._weights,
            self._slopes,
            self.shape,
        )
        (
            hidden,
            inv_std,
            attended,
            inv_sums,
            attention,
            queries,
            query_inputs,
            embedded,
        ) = self._attend(inputs)
        grad_stacked = np.empty((2 * width, len(inv_std)), hidden.dtype)
        grad_hidden = grad_stacked[:width]
        grad_hidden[:] = self._back_through_feed_forward(hidden, targets, loss_mask)
        _layer_norm_backward(grad_hidden, hidden[:width], inv_std)

        grads["value"][:] = grad_hidden @ attended.T
        grad_attended = weights["value"].T @ grad_hidden
        grad_attended *= inv_sums
        grad_scores = self._times(embedded, grad_attended)
        grad_scores -= np.einsum("wt,wt->t", grad_attended, attended)
        grad_scores *= attention
        grad_position_bias = np.ones(
            len(inputs), grad_scores.dtype
        ) @ grad_scores.reshape(context, -1, stride)
        grads["distance_bias"][:] = np.bincount(
            self._distances.ravel(), grad_position_bias.ravel(), context
        )

        queries *= 1 / LOGIT_SCALE
        grad_embedded = self._by_window(attention) @ self._by_window(
            grad_attended
        ).transpose(0, 2, 1)
        grad_embedded += self._by_window(grad_scores) @ self._by_window(
            queries
        ).transpose(0, 2, 1)
        grad_queries = self._times(
            embedded.transpose(0, 2, 1), grad_scores, out=grad_stacked[width:]
        )
        grads["query_key"][:] = grad_queries @ query_inputs.T * width**-0.5
        grad_query_inputs = grad_embedded[:, -stride:]
        grad_query_inputs += (grad_stacked.T @ self._with_queries()).reshape(
            grad_query_inputs.shape
        )
        _sum_by_row(
            grads["embedding"],
            inputs.astype(np.intp).ravel(),
            grad_embedded.reshape(-1, width),
        )
        return self._gradient


class Adam:
    """In-place Adam optimiser. The learning rate decays with the total step count, including ``steps_before``."""

    def __init__(self, network: Network, steps_before: float):
        self.steps = 0
        self._network = network
        self._steps_before = steps_before
        self._sum, self._squares = np.zeros(
            (2, len(network.parameters)), network.parameters.dtype
        )

    def step(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        gradient = self._network.gradient(inputs, targets, loss_mask)
        self.steps += 1
        beta1, beta2 = _ADAM_DECAYS
        # Moments are stored as decayed sums. Folding their normalisation into the learning rate saves array passes.
        self._sum *= beta1
        self._sum += gradient
        self._squares *= beta2
        self._squares += np.square(gradient, out=gradient)
        learning_rate = (
            _LEARNING_RATE
            * (1 + (self._steps_before + self.steps) / _DECAY_STEPS) ** -0.5
        )
        learning_rate *= (
            (1 - beta1)
            / (1 - beta1**self.steps)
            * ((1 - beta2**self.steps) / (1 - beta2)) ** 0.5
        )
        update = np.sqrt(self._squares, out=gradient)
        update += 1e-5
        np.divide(self._sum, update, out=update)
        update *= learning_rate
        self._network.parameters -= update
        if self.steps % _CLEARING_STEPS == 0:
            for moment in (self._sum, self._squares):
                moment[np.abs(moment) < _NEGLIGIBLE] = 0
