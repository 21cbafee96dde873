"""Build the last-token tables described in `byte_pairs`, vectorized across pieces, one byte position per step."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyroll.llm.segments import to_binary_array, lengths_to_bounds, flatten_bytes
from tallyroll.llm.vocabularies import Ranks

_SLOT_BITS = 20
_SCATTER = np.uint64(0x9E3779B97F4A7C15)


class _SortedMap:
    """An immutable integer map with vectorized lookup by binary search."""

    def __init__(self, entries: dict[int, int], default: int):
        self._keys, self._values = np.array(
            [*sorted(entries.items()), (np.iinfo(np.int64).max, default)]
        ).T.copy()

    def get(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


class _DirectMappedCache:
    """A fixed-size cache keyed by non-negative integers. A slot collision evicts the existing entry."""

    def __init__(self, kind: type):
        self._keys = np.full(1 << _SLOT_BITS, -1)
        self._values = np.zeros(1 << _SLOT_BITS, kind)

    def __reduce__(self):
        return _DirectMappedCache, (self._values.dtype.type,)

    def get(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        slots = (keys.view(np.uint64) * _SCATTER >> np.uint64(64 - _SLOT_BITS)).view(
            np.int64
        )
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = compute(unique_keys)[inverse]
            self._keys[slots[misses]] = keys[misses]
            inserted = misses[self._keys[slots[misses]] == keys[misses]]
            self._values[slots[inserted]] = values[inserted]
        return values


class PrefixTables:
    """An array-backed Aho-Corasick automaton over a vocabulary. Each state is a token prefix."""

    def __init__(self, ranks: Ranks, merge_pairs: dict[int, tuple[int, int]]):
        prefixes = dict.fromkeys(
            token[:end] for token in ranks for end in range(len(token) + 1)
        )
        states = {text: state for state, text in enumerate(sorted(prefixes, key=len))}
        self._no_id = max(ranks.values()) + 1
        self._lengths = np.array([len(text) for text in states])
        self._ids = np.array([ranks.get(text, self._no_id) for text in states])
        # Each state has a failure link (its longest proper suffix that is a state) and an output (its longest
        # suffix that is a token reachable by merging).
        children, failures, outputs = {}, [0], [0]
        for text, state in list(states.items())[1:]:
            children[states[text[:-1]] * 256 + text[-1]] = state
            failures.append(
                next(
                    states[text[i:]]
                    for i in range(1, len(text) + 1)
                    if text[i:] in states
                )
            )
            outputs.append(
                state
                if len(text) == 1 or ranks.get(text) in merge_pairs
                else outputs[failures[-1]]
            )
        self._children = _SortedMap(children, 0)
        self._fallbacks = np.array(failures)
        self._endings = np.array(outputs)
        self._shorter_endings = self._endings[self._fallbacks]
        merges = {
            ranks[token[:i]] * self._no_id + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._merges = _SortedMap(merges, self._no_id)
        self._halves = np.array(
            [merge_pairs.get(rank, (-1, -1)) for rank in range(self._no_id)]
        )
        self._steps = _DirectMappedCache(np.int64)
        self._stay_apart = _DirectMappedCache(np.bool_)

    def _step(self, transitions: np.ndarray) -> np.ndarray:
        """Return the next state for each transition, given as `state * 256 + byte`."""
        next_states = np.zeros_like(transitions)
        pending = np.arange(len(transitions))
        while len(pending):
            next_states[pending] = children = self._children.get(transitions)
            pending = pending[children == 0]
            transitions = transitions[children == 0]
            transitions = self._fallbacks[transitions // 256] * 256 + transitions % 256
        return next_states

    def _never_merge(self, pairs: np.ndarray) -> np.ndarray:
        """Vectorized `BytePairCodec._never_merge`. Each token pair is given as two states packed into one integer."""
        left, right = (self._ids[states] for states in np.divmod(pairs, len(self._ids)))
        never_merges = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        rank_limit = self._no_id
        while len(pending):
            never_merges[pending] = no_merge = (
                self._merges.get(left * self._no_id + right) >= rank_limit
            )
            inner_left = self._halves[left, 1]
            inner_right = self._halves[right, 0]
            split_right = (inner_right >= 0) & ((right >= left) | (inner_left < 0))
            remaining = np.flatnonzero(no_merge & (split_right | (inner_left >= 0)))
            unmerged = np.where(
                split_right, (right + 1, left, inner_right), (left, inner_left, right)
            )
            pending, (rank_limit, left, right) = (
                pending[remaining],
                unmerged[:, remaining],
            )
        return never_merges

    def _fill(
        self, data: np.ndarray, starts: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-token table and each piece's final state.

        Index `rows[n] + i` holds the last token of the first `n` bytes of piece `i`.
        """
        last_tokens = np.zeros(rows[-1], np.int64)
        states = np.zeros(len(starts), np.int64)
        for end, count in enumerate(np.diff(rows[1:]), 1):
            states[:count] = self._steps.get(
                states[:count] * 256 + data[starts[:count] + (end - 1)], self._step
            )
            row = last_tokens[rows[end] : rows[end + 1]]
            row[:] = self._endings[states[:count]]
            # Skip tokens that span the whole prefix (no predecessor) and single bytes (no shorter candidate).
            lengths = self._lengths[row]
            pending = np.flatnonzero((lengths > 1) & (lengths < end))
            while len(pending):
                tokens = row[pending]
                previous = last_tokens[rows[end - self._lengths[tokens]] + pending]
                rejected = np.flatnonzero(
                    ~self._stay_apart.get(
                        previous * len(self._ids) + tokens, self._never_merge
                    )
                )
                pending = pending[rejected]
                row[pending] = tokens = self._shorter_endings[tokens[rejected]]
                pending = pending[np.flatnonzero(self._lengths[tokens] > 1)]
        return last_tokens, states

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as packed 32-bit token ids. Pieces must be non-empty and sorted longest first."""
        data, bounds = flatten_bytes(pieces)
        starts, lengths = bounds[:-1], np.diff(bounds)
        rows = lengths_to_bounds(np.cumsum(np.bincount(lengths)[::-1])[::-1])
        last_tokens, states = self._fill(data, starts, rows)
        # A piece found in the vocabulary is a single token, even if merging would not produce it.
        in_vocab = np.flatnonzero(
            (self._lengths[states] == lengths) & (self._ids[states] != self._no_id)
        )
        last_tokens[rows[lengths[in_vocab]] + in_vocab] = states[in_vocab]

        ids = np.full(len(data), -1, np.int32)
        pending = np.arange(len(pieces))
        ends = lengths
        while len(pending):
            tokens = last_tokens[rows[ends] + pending]
            ends = ends - self._lengths[tokens]
            ids[starts[pending] + ends] = self._ids[tokens]
            remaining = np.flatnonzero(ends > 0)
            pending = pending[remaining]
            ends = ends[remaining]
        token_starts = np.flatnonzero(ids >= 0)
        return to_binary_array(ids[token_starts], np.searchsorted(token_starts, bounds))
