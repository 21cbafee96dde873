"""A small causal self-attention language model in numpy: forward pass, backward pass and optimizer.

Texts are split into overlapping windows. Each window predicts `stride` tokens and includes `context` additional
preceding tokens, so every token is predicted exactly once.
"""

from dataclasses import dataclass
from math import ceil, log, prod
from typing import NamedTuple

import numpy as np

from tallyroll.llm.output_tree import TreeTraversal, OutputTree
from tallyroll.llm.row_arithmetic import (
    add_rows,
    outer_sum,
    row_sums,
    scale_rows,
    sum_by_key,
    blocked_matmul,
)
from tallyroll.llm.segments import lengths_to_bounds, run_sums

# Batch size ramps up during training: small batches are more sample-efficient, large ones are cheaper per token.
_FEWEST_TOKENS_PER_STEP = 1024
_MOST_TOKENS_PER_STEP = 16384
_STEP_SHARE = 1 / 64
# Logits are in base 2 because exp2 is the cheapest exponential to compute.
_LN2 = log(2)
_LARGEST_LOGIT = 30


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Each token attends to between `context + 1` and `context + stride` preceding tokens."""

    width: int = 16
    context: int = 8
    stride: int = 16
    branches: int = 16

    def __post_init__(self):
        if self.width % 2 or self.branches < 2:
            raise ValueError(
                "width must be even, and a node needs two branches at least"
            )


class Windows(NamedTuple):
    """Token windows, one per row. The last `stride` inputs each predict a target; `is_real` is False for padding."""

    inputs: np.ndarray
    targets: np.ndarray
    is_real: np.ndarray

    def take(self, indices: np.ndarray) -> "Windows":
        return Windows(*(field.take(indices, axis=0) for field in self))


class AttentionModel:
    """Single-head attention with a learned relative position bias, a residual connection and a tanh activation.

    All weights and their row-wise AdaGrad accumulators are views into a single `state` vector. The last hidden unit
    is constant, so its output tree weights act as biases. These are initialized from the token frequencies.
    """

    def __init__(self, token_counts: np.ndarray, config: ModelConfig = ModelConfig()):
        self.shape = config
        self.start_token = len(token_counts)
        self.tokens_learned = 0
        self._tree = OutputTree(token_counts + 1, config.branches)
        window_size = config.context + config.stride
        self._distances = (
            config.context + np.arange(config.stride) - np.arange(window_size)[:, None]
        )
        shapes = {
            "embedding": (self.start_token + 1, config.width),
            "query": (config.width, config.width),
            "value": (config.width, config.width),
            "distance": (window_size, 1),
            "tree": (len(self._tree.shares), config.width * config.branches),
        }
        shapes |= {f"{name}_squares": (shape[0],) for name, shape in shapes.items()}
        bounds = lengths_to_bounds([prod(shape) for shape in shapes.values()]).tolist()
        self._layout = {
            name: (slice(*bounds[i : i + 2]), shape)
            for i, (name, shape) in enumerate(shapes.items())
        }
        self.state = np.zeros(bounds[-1], np.float32)

        rng = np.random.default_rng(0)
        for name, std in (("embedding", 0.3), ("query", 0.05), ("value", 0.1)):
            self[name][:] = rng.normal(0, std, shapes[name])
        self["distance"][:, 0] = -np.log2(1 + np.arange(window_size))
        self["tree"][:, -config.branches :] = np.log2(
            np.maximum(self._tree.shares, 1e-12)
        )

    def __getitem__(self, name: str) -> np.ndarray:
        state_slice, shape = self._layout[name]
        return self.state[state_slice].reshape(shape)

    def windows(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[Windows, np.ndarray]:
        """Split texts into windows padded with the start token. Return the windows and each text's window bounds."""
        left_pad = self.shape.context + 1
        stride = self.shape.stride
        lengths = np.diff(bounds)
        counts = -(-lengths // stride)
        run_lengths = np.stack(
            [np.full_like(lengths, left_pad), lengths, counts * stride - lengths],
            axis=1,
        )
        is_token = np.repeat(
            np.resize([False, True, False], run_lengths.size + 1),
            np.append(run_lengths, left_pad + stride),
        )
        padded = np.full(
            len(is_token), self.start_token, np.min_scalar_type(self.start_token)
        )
        padded[is_token] = tokens
        window_starts = stride * np.arange(counts.sum()) + left_pad * np.repeat(
            np.arange(len(counts)), counts
        )
        rows = np.lib.stride_tricks.sliding_window_view(padded, left_pad + stride)[
            window_starts
        ]
        inputs = rows[:, :-1].copy()
        targets = rows[:, -stride:].copy()
        return Windows(inputs, targets, targets != self.start_token), lengths_to_bounds(
            counts
        )

    def _attend(self, inputs: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return the hidden state for each target and the activations needed for the backward pass."""
        width = self.shape.width
        keys = self["embedding"].take(inputs, axis=0)
        query_inputs = keys[:, self.shape.context :].reshape(-1, width)
        queries = blocked_matmul(query_inputs, self["query"]).reshape(
            len(inputs), -1, width
        )
        # Use one row per key and one column per target to suit the CPU's SIMD width.
        attention = keys @ np.ascontiguousarray(queries.mT)
        np.exp2(
            attention.clip(-_LARGEST_LOGIT, _LARGEST_LOGIT, out=attention),
            out=attention,
        )
        attention *= np.exp2(self["distance"].take(self._distances)) * (
            self._distances >= 0
        )
        normalizers = 1 / (np.ones(attention.shape[1], attention.dtype) @ attention)
        attn_output = scale_rows((attention.mT @ keys).reshape(-1, width), normalizers)
        hidden = blocked_matmul(attn_output, self["value"])
        hidden += query_inputs
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        return hidden, (
            keys,
            query_inputs,
            queries,
            attention,
            normalizers,
            attn_output,
        )

    def _descend(self, hidden: np.ndarray, batch: Windows) -> TreeTraversal:
        weights = self["tree"].reshape(-1, self.shape.width, self.shape.branches)
        return TreeTraversal(
            self._tree, weights, hidden, batch.targets.ravel().astype(np.intp)
        )

    def token_log_probabilities(self, batch: Windows) -> np.ndarray:
        """Return the natural log probability of each target, or 0 for padding."""
        log_probs = self._descend(
            self._attend(batch.inputs)[0], batch
        ).log_probabilities()
        return log_probs.reshape(batch.targets.shape) * batch.is_real

    def log_probabilities(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text."""
        windows, window_bounds = self.windows(tokens, bounds)
        size = max(1, _MOST_TOKENS_PER_STEP // self.shape.stride)
        batches = (
            Windows(*(field[i : i + size] for field in windows))
            for i in range(0, window_bounds[-1], size)
        )
        window_log_probs = [
            row_sums(self.token_log_probabilities(batch).astype(float))
            for batch in batches
        ]
        return run_sums(np.concatenate([[], *window_log_probs]), window_bounds)

    def gradients(self, batch: Windows) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return sparse gradients of the batch's negative log likelihood as (row indices, values) per weight matrix."""
        width = self.shape.width
        context = self.shape.context
        hidden, (keys, query_inputs, queries, attention, normalizers, attn_output) = (
            self._attend(batch.inputs)
        )
        grad_hidden, grad_tree = self._descend(hidden, batch).gradients(
            batch.is_real.ravel()
        )
        grad_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grad_attn_output = scale_rows(
            blocked_matmul(grad_hidden, self["value"].T), normalizers
        )
        grad_keys = attention @ grad_attn_output.reshape(queries.shape)
        grad_attn_output *= _LN2
        grad_logits = keys @ np.ascontiguousarray(
            grad_attn_output.reshape(queries.shape).mT
        )
        grad_logits -= row_sums(grad_attn_output * attn_output).reshape(
            len(keys), 1, -1
        )
        grad_logits *= attention
        grad_queries = (grad_logits.mT @ keys).reshape(-1, width)
        grad_keys += grad_logits @ queries
        grad_query_inputs = blocked_matmul(grad_queries, self["query"].T)
        grad_query_inputs += grad_hidden
        grad_keys[:, context:] += grad_query_inputs.reshape(queries.shape)
        grad_distance = np.bincount(
            np.maximum(self._distances, 0).ravel(), grad_logits.sum(axis=0).ravel()
        )
        return {
            "embedding": sum_by_key(batch.inputs.ravel(), grad_keys),
            "query": (np.arange(width), outer_sum(query_inputs, grad_queries)),
            "value": (np.arange(width), outer_sum(attn_output, grad_hidden)),
            "distance": (
                np.arange(len(grad_distance)),
                grad_distance[:, None].astype(hidden.dtype),
            ),
            "tree": grad_tree,
        }

    def train(
        self, tokens: np.ndarray, bounds: np.ndarray, learning_rate: float
    ) -> None:
        """Train for one epoch over the shuffled windows of the given texts."""
        windows, window_bounds = self.windows(tokens, bounds)
        remaining = np.random.default_rng(0).permutation(window_bounds[-1])
        while len(remaining):
            batch_tokens = np.clip(
                _STEP_SHARE * self.tokens_learned,
                _FEWEST_TOKENS_PER_STEP,
                _MOST_TOKENS_PER_STEP,
            )
            batch_indices, remaining = np.split(
                remaining, [ceil(batch_tokens / self.shape.stride)]
            )
            batch = windows.take(batch_indices)
            self.tokens_learned += np.count_nonzero(batch.is_real)
            for name, (rows, gradient) in self.gradients(batch).items():
                accumulator = self[f"{name}_squares"]
                accumulator[rows] += np.vecdot(gradient, gradient) / gradient.shape[1]
                add_rows(
                    self[name],
                    rows,
                    scale_rows(
                        gradient, -learning_rate / np.sqrt(1 + accumulator[rows])
                    ),
                )
