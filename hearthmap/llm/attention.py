"""A small causal self-attention language model over subword ids, with manual backpropagation in NumPy.

Texts are scored in sliding windows that are two strides long and overlap by one stride. Only the second half of each
window is predicted, so every token is scored exactly once with between one and two strides of context. The model is a
single block: masked attention with a learned relative position bias, then a feed-forward layer, both with residual
connections.

A full-vocabulary softmax would dominate the cost, so the output layer is a hierarchical softmax over a Huffman tree,
with one small softmax per node (Morin and Bengio, 2005). Its biases are estimated from bigram counts rather than by
gradient descent, which leaves the network's few weights free to model the longer context.

Every softmax uses a fast exponential that is piecewise linear between powers of two (Schraudolph, 1999) and costs one
integer addition. The model is defined in terms of that function, so probabilities sum to one and gradients are exact.
Activations have shape (position, feature, window), so that NumPy's inner loops run along the large window axis.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hearthmap.llm.arrays import lengths_to_offsets, ragged_range

_BRANCHING_FACTOR = 16
_IDS_PER_BATCH = 16_384

# Biases at the most visited (hot) nodes are conditioned on the previous id. Rare previous ids share the last context.
_NUM_HOT_NODES = 32
_NUM_CONTEXTS = 2048

# Bound on logit magnitude, so that exponentials fit in float32 without subtracting the maximum.
_MAX_LOGIT = 32

# Adding this to the bit pattern of a float32 multiplies it by roughly e. The mask extracts the exponent bits.
_BITS_PER_LOGIT = 2**23 / math.log(2)
_EXPONENT_MASK = 0x7F80_0000

# Probability floor for every branch, including unused ones, so that no logit can underflow the exponent bits.
_MIN_PROBABILITY = 2.0**-64


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. With the defaults, training runs at nearly a million tokens per second per core."""

    width: int = 8
    hidden: int = 16
    stride: int = 8


class WindowBatch(NamedTuple):
    """One column per window: two strides of ``inputs``, the second's next-token ``targets``, and a validity mask."""

    inputs: np.ndarray
    targets: np.ndarray
    is_real: np.ndarray


class HuffmanTree:
    """A Huffman tree over token ids, giving frequent ids the shortest paths. Counts are smoothed by adding 0.5.

    At each ``level`` less than its ``depth``, the path to an id takes ``branch[level, id]`` of ``node[level, id]``.
    ``prior`` holds branch probabilities: one row per cold node, then one row per previous-id context for each hot node.
    """

    def __init__(self, counts: np.ndarray):
        self.n_ids = len(counts)
        n_nodes = max(math.ceil((self.n_ids - 1) / (_BRANCHING_FACTOR - 1)), 1)
        n_leaves = n_nodes * (_BRANCHING_FACTOR - 1) + 1
        heap = sorted(
            zip(
                np.pad(counts + 0.5, (0, n_leaves - self.n_ids)).tolist(),
                range(n_leaves),
            )
        )
        parent, branch = np.zeros((2, n_leaves + n_nodes), np.int32)
        depth = np.zeros(len(parent), np.uint8)
        self.prior = np.zeros((n_nodes, _BRANCHING_FACTOR), np.float32)
        children_by_node = []
        for node in range(n_nodes):
            freqs, children = map(
                list, zip(*[heapq.heappop(heap) for _ in range(_BRANCHING_FACTOR)])
            )
            parent[children], branch[children] = n_leaves + node, np.arange(
                _BRANCHING_FACTOR
            )
            self.prior[node] = np.maximum(
                np.divide(freqs, sum(freqs)), _MIN_PROBABILITY
            )
            heapq.heappush(heap, (sum(freqs), n_leaves + node))
            children_by_node.append(children)
        for node in reversed(range(n_nodes)):
            depth[children_by_node[node]] = depth[n_leaves + node] + 1

        self.depth = depth[: self.n_ids]
        self.node, self.branch = np.zeros((2, self.depth.max(), self.n_ids), np.intp)
        ids = current = np.arange(self.n_ids)
        while len(ids):
            level = depth[current] - 1
            self.node[level, ids], self.branch[level, ids] = (
                parent[current] - n_leaves,
                branch[current],
            )
            ids = ids[level > 0]
            current = parent[current][level > 0]

        self.n_nodes = n_nodes
        self._first_busy = max(n_nodes - _NUM_HOT_NODES, 0)
        self._context = np.minimum(
            np.argsort(np.argsort(-counts, kind="stable")), _NUM_CONTEXTS - 1
        )
        self._parents = list(
            zip((parent[n_leaves:-1] - n_leaves).tolist(), branch[n_leaves:-1].tolist())
        )
        n_rows = np.where(np.arange(n_nodes) < self._first_busy, 1, _NUM_CONTEXTS)
        self.prior = self.prior.repeat(n_rows, axis=0)
        self._first_row = lengths_to_offsets(n_rows)

        # Paths visit hot nodes first. Record each path's last hot step and, if it continues, its last cold step.
        cells = self._first_row[self.node] * _BRANCHING_FACTOR + self.branch
        ids = np.arange(self.n_ids)
        hot_depth = np.minimum((self.node >= self._first_busy).sum(axis=0), self.depth)
        self._last_busy_cell, self._deep_ids = (
            cells[hot_depth - 1, ids],
            ids[hot_depth < self.depth],
        )
        self._last_deep_cell = cells[self.depth - 1, ids][self._deep_ids]

    def steps(
        self, prev_ids: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the node, ``prior`` row and branch of the targets that reach each level.

        ``targets`` must be sorted by descending depth.
        """
        depths = self.depth.take(targets)
        context = self._context.take(prev_ids)
        n_finished = depths[::-1].searchsorted(
            np.arange(depths.max(initial=0), dtype=np.uint8), "right"
        )
        for level, n_active in enumerate((len(targets) - n_finished).tolist()):
            ids = targets[:n_active]
            node = self.node[level].take(ids)
            row = self._first_row.take(node)
            row += context[:n_active] * (node >= self._first_busy) if level else context
            yield node, row, self.branch[level].take(ids)

    def tally(
        self, counts: np.ndarray, ids: np.ndarray, offsets: np.ndarray, begin_id: int
    ) -> None:
        """Accumulate the last hot and cold step of each token's path into ``counts``.

        ``counts`` has the layout of a flattened ``prior``. Texts must be non-empty.
        """
        ids = ids.astype(np.intp)
        prev_ids = np.roll(ids, 1)
        prev_ids[offsets[:-1]] = begin_id
        np.add.at(
            counts,
            self._context.take(prev_ids) * _BRANCHING_FACTOR
            + self._last_busy_cell.take(ids),
            1,
        )
        counts[self._last_deep_cell] += np.bincount(ids, minlength=self.n_ids).take(
            self._deep_ids
        )

    def condition(self, step_counts: np.ndarray) -> None:
        """Propagate the counts from ``tally`` up the tree and update ``prior`` from them with Dirichlet smoothing."""
        counts = step_counts.reshape(self.prior.shape).astype(float)
        counts_by_node = np.split(counts, self._first_row[1:])
        for node, (parent, branch) in enumerate(self._parents):
            if (node < self._first_busy) == (parent < self._first_busy):
                counts_by_node[parent][:, branch] = counts_by_node[node].sum(axis=1)
        counts += _BRANCHING_FACTOR * self.prior
        self.prior = np.maximum(
            counts / counts.sum(axis=1, keepdims=True), _MIN_PROBABILITY
        ).astype(np.float32)


class AttentionModel:
    """A language model over a tree's vocabulary. Weights are one flat vector, and ``parts`` holds named views of it."""

    def __init__(
        self,
        tree: HuffmanTree,
        begin_id: int,
        shape: ModelConfig = ModelConfig(),
        weights: np.ndarray | None = None,
    ):
        self.tree = tree
        self.begin_id = begin_id
        self.shape = shape
        width = shape.width
        hidden = shape.hidden
        stride = shape.stride
        param_shapes = {
            "embedding": (tree.n_ids, width),
            "distance": (2 * stride,),
            "query": (width, width),
            "value": (width, width),
            "up": (width, hidden),
            "down": (hidden, width),
            "gate": (tree.n_nodes, width),
            "output": (len(tree.node), width, _BRANCHING_FACTOR),
        }
        offsets = lengths_to_offsets(list(map(math.prod, param_shapes.values())))
        self.weights = (
            np.zeros(offsets[-1], np.float32)
            if weights is None
            else weights.astype(np.float32)
        )
        self.parts = {
            name: flat.reshape(param_shapes[name])
            for name, flat in zip(param_shapes, np.split(self.weights, offsets[1:]))
        }
        relative_pos = stride + np.arange(stride)[:, None] - np.arange(2 * stride)
        self._is_visible = relative_pos >= 0
        self._distance = np.maximum(relative_pos, 0)
        if weights is None:
            self._initialise()

    def __reduce__(self):
        return type(self), (self.tree, self.begin_id, self.shape, self.weights)

    def with_weights(self, weights: np.ndarray) -> "AttentionModel":
        return AttentionModel(self.tree, self.begin_id, self.shape, weights)

    def window_starts(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and first target position, such that every token is a target exactly once."""
        windows_per_text = -(-np.diff(offsets) // self.shape.stride)
        text_idx = np.repeat(np.arange(len(windows_per_text)), windows_per_text)
        return text_idx, offsets[text_idx] + self.shape.stride * ragged_range(
            0, windows_per_text
        )

    def windows(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        text_idx: np.ndarray,
        starts: np.ndarray,
    ) -> WindowBatch:
        """Build a batch of windows, left-padding each text with ``begin_id``."""
        stride = self.shape.stride
        positions = np.arange(-stride - 1, stride)[:, None] + starts
        tokens = ids.take(positions, mode="clip").astype(np.intp)
        np.copyto(
            tokens[: stride + 1],
            self.begin_id,
            where=positions[: stride + 1] < offsets[text_idx],
        )
        return WindowBatch(
            tokens[:-1],
            tokens[stride + 1 :],
            positions[stride + 1 :] < offsets[text_idx + 1],
        )

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text."""
        text_idx, starts = self.window_starts(offsets)
        window_log_probs = np.empty(len(text_idx))
        batch_size = math.ceil(_IDS_PER_BATCH / self.shape.stride)
        for batch_start in range(0, len(text_idx), batch_size):
            batch_slice = slice(batch_start, batch_start + batch_size)
            windows = self.windows(
                ids, offsets, text_idx[batch_slice], starts[batch_slice]
            )
            order = self._deepest_first(windows)
            state = _flatten_to_rows(self._forward(windows.inputs)["state"]).take(
                order, 0
            )
            probs = np.ones(len(order))
            for *_, exp_logits, target_idx in self._choices(state, windows, order):
                probs[: len(exp_logits)] *= np.divide(
                    exp_logits.take(target_idx), _row_sums(exp_logits), dtype=float
                )
            log_probs = np.zeros(windows.targets.shape)
            log_probs.ravel()[order] = np.log(probs)
            window_log_probs[batch_slice] = log_probs.sum(axis=0)
        return np.bincount(text_idx, window_log_probs, len(offsets) - 1)

    def gradients(
        self, windows: WindowBatch
    ) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return, for each parameter, the rows used by the batch and the loss gradient for those rows."""
        params = self.parts
        cache = self._forward(windows.inputs)
        dense_grads = {}
        x = cache["x"]
        query_input = cache["x"][self.shape.stride :]
        attention = cache["attention"]
        d_residual, dense_grads["output"], d_gate = self._output_gradients(
            cache["state"], windows
        )
        d_residual /= np.square(cache["damping"])
        d_hidden = params["down"] @ d_residual
        d_hidden *= cache["hidden"] > 0
        d_mixed = params["up"] @ d_hidden
        d_mixed += d_residual
        dense_grads["down"], dense_grads["up"] = _linear_weight_gradient(
            cache["hidden"], d_residual
        ), _linear_weight_gradient(cache["mixed"], d_hidden)
        dense_grads["value"] = _linear_weight_gradient(cache["context"], d_mixed)

        d_weighted_sum = params["value"] @ d_mixed
        d_weighted_sum *= cache["scale"]
        d_scores = _causal_dot_products(d_weighted_sum, x)
        d_scores -= np.einsum("pfw,pfw->pw", d_weighted_sum, cache["context"])[:, None]
        d_x = _causal_weighted_sum_transposed(attention, d_weighted_sum)
        d_scores *= _fast_exp_derivative(attention)
        d_scores *= 1 / math.log(2)
        dense_grads["distance"] = np.bincount(
            self._distance.ravel(), _row_sums(d_scores).ravel()
        )
        d_query = _causal_weighted_sum(d_scores, x)
        dense_grads["query"] = _linear_weight_gradient(query_input, d_query)
        d_mixed += params["query"] @ d_query
        d_x += _causal_weighted_sum_transposed(d_scores, cache["query"])
        d_x[self.shape.stride :] += d_mixed

        sparse_grads = {
            "gate": d_gate,
            "embedding": _sum_by_row_index(
                windows.inputs.ravel(), _flatten_to_rows(d_x), self.tree.n_ids
            ),
        }
        return {
            name: (slice(None), gradient) for name, gradient in dense_grads.items()
        } | sparse_grads

    def _output_gradients(
        self, states: np.ndarray, windows: WindowBatch
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return the loss gradients with respect to ``states``, the output weights and the visited nodes' gates."""
        order = self._deepest_first(windows)
        output_transposed = self.parts["output"].mT.copy()
        state = _flatten_to_rows(states).take(order, 0)
        # The extra last row stays zero and serves as the gradient for padding positions.
        d_state = np.zeros((len(order) + 1, self.shape.width), np.float32)
        d_output = np.zeros_like(self.parts["output"])
        gate_grads = [(order[:0], state[:0])]
        for level, (node, gate, gated, exp_logits, target_idx) in enumerate(
            self._choices(state, windows, order)
        ):
            target_exp = exp_logits.take(target_idx)
            scale = 1 / math.log(2) / _row_sums(exp_logits)
            d_logits = _fast_exp_derivative(exp_logits)
            d_logits *= scale.repeat(_BRANCHING_FACTOR).reshape(exp_logits.shape)
            scale -= 1 / math.log(2) / target_exp
            d_logits.ravel()[target_idx] = scale * _fast_exp_derivative(target_exp)
            d_output[level], d_gated = (
                gated.T @ d_logits,
                d_logits @ output_transposed[level],
            )
            if level:
                gate_grads.append((node, d_gated * state[: len(node)]))
                d_gated *= gate
            d_state[: len(node)] += d_gated
        inverse_order = np.full(windows.targets.shape, len(order))
        inverse_order.ravel()[order] = np.arange(len(order))
        d_gate = _sum_by_row_index(
            *map(np.concatenate, zip(*gate_grads)), self.tree.n_nodes
        )
        return d_state.take(inverse_order, 0).mT.copy(), d_output, d_gate

    def _initialise(self) -> None:
        """Initialise the weights. Output weights stay zero, so an untrained model predicts from the counts alone."""
        rng = np.random.default_rng(0)
        base_std = self.shape.width**-0.5
        init_stds = {
            "embedding": 0.1,
            "query": base_std**2,
            "value": base_std,
            "up": base_std,
            "down": 1 / self.shape.hidden,
        }
        for name, std in init_stds.items():
            self.parts[name][:] = rng.normal(0, std, self.parts[name].shape)
        self.parts["distance"][:] = -2 * np.log1p(
            np.abs(np.arange(2 * self.shape.stride) - 1)
        )
        self.parts["gate"][:] = 1

    def _forward(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ``state`` at each target position, along with the activations needed for backpropagation."""
        params = self.parts
        x = params["embedding"].take(inputs, 0).mT.copy()
        query_input = x[self.shape.stride :]
        # With a single head, the key and output projections can be absorbed into the query and value projections.
        query = params["query"].T @ query_input
        scores = _causal_dot_products(query * _BITS_PER_LOGIT, x)
        limit = _MAX_LOGIT * _BITS_PER_LOGIT
        position_weights = (
            _scaled_fast_exp(np.float32(1), params["distance"] * _BITS_PER_LOGIT)[
                self._distance
            ]
            * self._is_visible
        )
        attention = _scaled_fast_exp(
            position_weights[..., None], scores.clip(-limit, limit, out=scores)
        )
        scale = np.reciprocal(attention.sum(axis=1, keepdims=True))
        context = _causal_weighted_sum(attention, x)
        context *= scale
        mixed = params["value"].T @ context
        mixed += query_input
        hidden = params["up"].T @ mixed
        state = params["down"].T @ hidden.clip(0, np.inf, out=hidden)
        state += mixed
        softsign_denom = np.abs(state)
        softsign_denom += 1
        state /= softsign_denom
        attention_cache = {
            "x": x,
            "query": query,
            "attention": attention,
            "scale": scale,
            "context": context,
        }
        return attention_cache | {
            "mixed": mixed,
            "hidden": hidden,
            "damping": softsign_denom,
            "state": state,
        }

    def _deepest_first(self, windows: WindowBatch) -> np.ndarray:
        """Return the flat indices of the non-padding targets, sorted by descending tree depth."""
        depths = (self.tree.depth.take(windows.targets) * windows.is_real).ravel()
        return np.argsort(~depths, kind="stable")[: np.count_nonzero(depths)]

    def _choices(
        self, state: np.ndarray, windows: WindowBatch, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each level's nodes, gates, gated states, unnormalised probabilities and flat target branch indices."""
        steps = self.tree.steps(
            windows.inputs[self.shape.stride :].take(order), windows.targets.take(order)
        )
        scaled_output = self.parts["output"] * _BITS_PER_LOGIT
        row_starts = np.arange(0, len(order) * _BRANCHING_FACTOR, _BRANCHING_FACTOR)
        for level, (node, row, branch) in enumerate(steps):
            # Nodes on the same level share output weights and differ only in their gates, so the root needs no gate.
            gate = self.parts["gate"].take(node, 0) if level else None
            gated = state[: len(node)] * gate if level else state
            exp_logits = _scaled_fast_exp(
                self.tree.prior.take(row, 0), gated @ scaled_output[level]
            )
            yield node, gate, gated, exp_logits, row_starts[: len(node)] + branch


class Adagrad:
    """Updates a model in place, with per-weight learning rates that decay as squared gradients accumulate."""

    def __init__(self, model: AttentionModel, learning_rate: float):
        self._model = model
        self._step_size = learning_rate
        self._squares = {
            name: np.ones_like(param) for name, param in model.parts.items()
        }
        # States lie in (-1, 1), so clipping gates and output weights to this limit keeps logits within _MAX_LOGIT.
        self._limits = dict.fromkeys(
            ("gate", "output"), math.sqrt(_MAX_LOGIT / model.shape.width)
        )

    def step(self, windows: WindowBatch) -> None:
        for name, (rows, gradient) in self._model.gradients(windows).items():
            param = self._model.parts[name]
            limit = self._limits.get(name, _MAX_LOGIT / 2)
            sum_squares = _rows(self._squares[name], rows) + gradient * gradient
            updated = _rows(param, rows) - self._step_size * gradient / np.sqrt(
                sum_squares
            )
            _set_rows(self._squares[name], rows, sum_squares)
            _set_rows(param, rows, updated.clip(-limit, limit))


def _scaled_fast_exp(factors: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Approximate ``factors * exp(logits)`` in place.

    ``logits`` must be contiguous and already multiplied by ``_BITS_PER_LOGIT``.
    """
    bits = logits.view(np.int32)
    bits.ravel()[:] = logits.ravel()
    bits += factors.view(np.int32)
    return logits


def _fast_exp_derivative(values: np.ndarray) -> np.ndarray:
    """Overwrite outputs of ``_scaled_fast_exp`` with their derivatives times log(2).

    This is equivalent to rounding each value down to a power of two.
    """
    bits = values.view(np.int32)
    bits &= _EXPONENT_MASK
    return values


def _causal_dot_products(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Compute query-key dot products for the second half of each window. Entries for future keys are zero."""
    scores = np.zeros((len(queries), len(keys), keys.shape[-1]), np.float32)
    for query, row, end in zip(queries, scores, range(len(queries) + 1, len(keys) + 1)):
        np.einsum("fw,kfw->kw", query, keys[:end], out=row[:end])
    return scores


def _causal_weighted_sum(weights: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each position in the second half of a window, compute the weighted sum of the keys up to and including it."""
    sums = np.empty_like(keys[len(weights) :])
    for row, result, end in zip(weights, sums, range(len(weights) + 1, len(keys) + 1)):
        np.einsum("kw,kfw->fw", row[:end], keys[:end], out=result)
    return sums


def _causal_weighted_sum_transposed(
    weights: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Apply the transpose of ``_causal_weighted_sum``: for each key, the weighted sum of queries that attend to it."""
    sums = np.empty((weights.shape[1], *queries.shape[1:]), np.float32)
    for key_idx, result in enumerate(sums):
        first_query = max(key_idx - len(queries), 0)
        np.einsum(
            "pw,pfw->fw",
            weights[first_query:, key_idx],
            queries[first_query:],
            out=result,
        )
    return sums


def _linear_weight_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    """Return the gradient of a linear layer's weights, summed over all positions and windows."""
    return (inputs @ d_outputs.mT).sum(axis=0)


def _flatten_to_rows(values: np.ndarray) -> np.ndarray:
    """Reshape activations to one row of features per (position, window) pair."""
    return np.ascontiguousarray(values.mT).reshape(-1, values.shape[1])


def _rows(table: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
    return table[rows] if isinstance(rows, slice) else table.take(rows, 0)


def _set_rows(table: np.ndarray, rows: np.ndarray | slice, values: np.ndarray) -> None:
    """Assign ``table[rows] = values``. Indexed rows are copied as single elements, which is several times faster."""
    if not isinstance(rows, slice):
        table, values = (
            array.view((np.void, table.strides[0])).ravel() for array in (table, values)
        )
    table[rows] = values


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis. For short rows, multiplying by a vector of ones is several times faster than ``sum``."""
    return (
        values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], values.dtype)
    ).reshape(values.shape[:-1])


def _sum_by_row_index(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group ``values`` by row index and return the distinct indices with their sums."""
    is_present = np.zeros(n_rows, bool)
    is_present[rows] = True
    unique_rows = np.flatnonzero(is_present)
    group_idx = np.empty(n_rows, np.intp)
    group_idx[unique_rows] = np.arange(len(unique_rows))
    sums = np.zeros((len(unique_rows), values.shape[1]), np.float32)
    group_idx = group_idx.take(rows)
    # np.add.at is only fast on single columns, and faster still with two floats packed into one complex64.
    packed_dtype = np.float32 if values.shape[1] % 2 else np.complex64
    for total, column in zip(sums.view(packed_dtype).T, values.view(packed_dtype).T):
        np.add.at(total, group_idx, column)
    return unique_rows, sums
