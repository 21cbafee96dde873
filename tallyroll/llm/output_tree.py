"""Hierarchical softmax over a large vocabulary, factored along each token's path in a Huffman tree.

The distribution is exactly normalized but needs only a few dozen logits per token. Logits are in base 2.
"""

import heapq
from math import gcd, log

import numpy as np

from tallyroll.llm.row_arithmetic import (
    BLOCK_ROWS,
    add_rows,
    group_indices_by_key,
    row_sums,
    scale_rows,
    sum_by_key,
)
from tallyroll.llm.segments import lengths_to_bounds, concat_ranges

# Number of tokens per block when multiplying hidden states by the weights of a non-root node.
_BLOCK_SIZE = 32
_END_OF_PATH = -1


class OutputTree:
    """Huffman tree over the vocabulary. A branch id is `node * branches + child index`. The root is the last node.

    `paths[depth, token]` is the branch a token takes at that depth, and `shares` holds each branch's fraction of
    its node's total count. An extra token id, `len(counts)`, is reserved for padding.
    """

    def __init__(self, counts: np.ndarray, branches: int):
        self.branches = branches
        heap = [(count, token, [token]) for token, count in enumerate(counts.tolist())]
        heapq.heapify(heap)
        paths_to_root = [[] for _ in counts]
        branch_counts = []
        while len(heap) > 1:
            children = [
                heapq.heappop(heap) for _ in range(2 + (len(heap) - 2) % (branches - 1))
            ]
            for branch, (_, _, tokens) in enumerate(
                children, len(branch_counts) * branches
            ):
                for token in tokens:
                    paths_to_root[token].append(branch)
            branch_counts.append(
                [count for count, _, _ in children] + [0] * (branches - len(children))
            )
            subtree_tokens = [token for _, _, tokens in children for token in tokens]
            heapq.heappush(
                heap,
                (
                    sum(branch_counts[-1]),
                    len(counts) + len(branch_counts),
                    subtree_tokens,
                ),
            )
        paths_to_root.append(paths_to_root[0][-1:])
        max_depth = max(map(len, paths_to_root))
        self.paths = np.array(
            [
                path[::-1] + [_END_OF_PATH] * (max_depth + 1 - len(path))
                for path in paths_to_root
            ],
            np.int32,
        ).T.copy()
        self.shares = np.array(branch_counts) / np.sum(
            branch_counts, axis=1, keepdims=True
        )


class _BranchPredictions:
    """Softmax over branches for blocks of hidden states, where each block belongs to one tree node."""

    def __init__(
        self,
        weights: np.ndarray,
        nodes: np.ndarray,
        hidden: np.ndarray,
        child_indices: np.ndarray,
    ):
        self.nodes = nodes
        self._hidden = hidden
        self._weights = weights.take(nodes, axis=0)
        self._odds = hidden @ self._weights
        self._totals = row_sums(np.exp2(self._odds, out=self._odds))
        self._taken = np.arange(0, self._odds.size, weights.shape[-1]) + child_indices

    def log_probabilities(self) -> np.ndarray:
        return np.log(self._odds.take(self._taken) / self._totals)

    def gradients(self, valid_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients with respect to the hidden states and each block's weights. Overwrites `_odds` in place."""
        scale = np.multiply(valid_mask, log(2), dtype=self._odds.dtype)
        grad_logits = scale_rows(self._odds, scale / self._totals)
        grad_logits.ravel()[self._taken] -= scale
        grad_hidden = grad_logits @ np.ascontiguousarray(self._weights.mT)
        return (
            grad_hidden.reshape(-1, grad_hidden.shape[-1]),
            self._hidden.mT @ grad_logits,
        )


class TreeTraversal:
    """Evaluates the tree paths for a batch of `targets`.

    Each target is predicted from one row of `hidden`. `weights` holds one matrix per node.
    """

    def __init__(
        self,
        tree: OutputTree,
        weights: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
    ):
        hidden_size = hidden.shape[1]
        root = len(weights) - 1
        root_blocks = hidden.reshape(-1, gcd(len(hidden), BLOCK_ROWS), hidden_size)
        root_child_indices = tree.paths[0].take(targets) - root * tree.branches
        self._top = _BranchPredictions(
            weights, np.full(len(root_blocks), root), root_blocks, root_child_indices
        )

        rows, branches = [np.arange(len(targets))], []
        for level_branches in tree.paths[1:]:
            target_branches = level_branches.take(targets.take(rows[-1]))
            active_indices = np.flatnonzero(target_branches != _END_OF_PATH)
            rows.append(rows[-1].take(active_indices))
            branches.append(target_branches.take(active_indices))
            if not len(active_indices):
                break
        rows = rows[1:]
        branches = np.concatenate(branches)

        # Assign each node's tokens to consecutive slots, padded to a multiple of the block size.
        order, bounds, nodes = group_indices_by_key(
            parent_nodes := branches // tree.branches
        )
        block_counts = -(-np.diff(bounds) // _BLOCK_SIZE)
        slots = np.empty_like(order)
        slots[order] = concat_ranges(
            _BLOCK_SIZE * lengths_to_bounds(block_counts)[:-1], np.diff(bounds)
        )
        source_rows, child_indices = np.zeros(
            (2, _BLOCK_SIZE * block_counts.sum()), np.intp
        )
        source_rows[slots], child_indices[slots] = (
            np.concatenate(rows),
            branches - parent_nodes * tree.branches,
        )
        hidden_blocks = hidden.take(source_rows, axis=0).reshape(
            -1, _BLOCK_SIZE, hidden_size
        )
        self._lower = _BranchPredictions(
            weights, np.repeat(nodes, block_counts), hidden_blocks, child_indices
        )
        self._slots_by_depth = [
            *zip(rows, np.split(slots, np.cumsum([*map(len, rows)])))
        ]

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        log_probs = self._top.log_probabilities()
        lower_log_probs = self._lower.log_probabilities()
        for rows, slots in self._slots_by_depth:
            log_probs[rows] += lower_log_probs.take(slots)
        return log_probs

    def gradients(
        self, target_mask: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return the loss gradients with respect to `hidden` and the weights of the visited nodes.

        The loss is the negative log-likelihood of the non-padding targets, where `target_mask` is true.
        """
        slot_mask = np.zeros(_BLOCK_SIZE * len(self._lower.nodes), bool)
        for _, slots in self._slots_by_depth:
            slot_mask[slots] = True
        (grad_hidden, grad_root_weights), (grad_slots, grad_lower_weights) = (
            self._top.gradients(target_mask),
            self._lower.gradients(slot_mask),
        )
        for rows, slots in self._slots_by_depth:
            add_rows(grad_hidden, rows, grad_slots.take(slots, axis=0))
        return grad_hidden, sum_by_key(
            np.append(self._lower.nodes, self._top.nodes),
            np.concatenate([grad_lower_weights, grad_root_weights]),
        )
