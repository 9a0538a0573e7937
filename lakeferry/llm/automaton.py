"""An Aho-Corasick automaton over word ids, stored in flat NumPy arrays."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Id for words that appear in no pattern. It resets the automaton to the root state.
UNKNOWN = -1

_LANE_LENGTH = 128


class WordAutomaton:
    """Finds all occurrences of the patterns ``words[start : start + length]``, using 20 bytes per state.

    States are numbered breadth-first, ordered within each level by parent state and word id. The arcs,
    packed as (parent, word) keys, therefore form one sorted array in which an arc's index is its target state.
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._depth = int(lengths.max(initial=1))
        levels = []
        num_states = 1
        states = np.zeros(len(starts), np.int64)
        for depth in range(self._depth):
            active = np.flatnonzero(lengths > depth)
            arcs, arc_indices = np.unique(
                states[active] << 32 | words[starts[active] + depth],
                return_inverse=True,
            )
            states[active] = num_states + arc_indices
            levels.append(arcs)
            num_states += len(arcs)
        self._arcs = np.concatenate([[-1], *levels, [np.iinfo(np.int64).max]])
        # The final state of each pattern, and the pattern length indexed by final state.
        self.final_states = states.astype(np.int32)
        self.lengths = np.zeros(num_states, np.int32)
        self.lengths[states] = lengths

        # Per state: the failure link (longest proper suffix that is a state) and output link (longest pattern suffix).
        self._fallbacks = np.zeros(num_states, np.int32)
        self._matches = np.zeros(num_states, np.int32)
        level_start = 1
        for depth, arcs in enumerate(levels):
            level_states = np.arange(
                level_start, level_start := level_start + len(arcs)
            )
            if depth:
                self._fallbacks[level_states] = self._step(
                    self._fallbacks[arcs >> 32], arcs & 0xFFFFFFFF
                )
            self._matches[level_states] = np.where(
                self.lengths[level_states] > 0,
                level_states,
                self._matches[self._fallbacks[level_states]],
            )

    def scan(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word position and final state of every match.

        A state depends on at most as many words as the longest pattern contains, so the input is split
        into lanes that overlap enough to preserve that context and are scanned in vectorized lockstep.
        """
        overlap = self._depth - 1
        padded = np.pad(
            words,
            (overlap, _LANE_LENGTH - len(words) % _LANE_LENGTH),
            constant_values=UNKNOWN,
        )
        lanes = sliding_window_view(padded, overlap + _LANE_LENGTH)[::_LANE_LENGTH]
        state_history = [np.zeros(len(lanes), np.int32)]
        for column in np.ascontiguousarray(lanes.T):
            state_history.append(self._step(state_history[-1], column))
        match_states = self._matches[
            np.column_stack(state_history[-_LANE_LENGTH:]).ravel()
        ]
        ends = np.flatnonzero(match_states)
        matches = [(ends, match_states[ends])]
        while len(ends):
            suffix_states = self._matches[self._fallbacks[matches[-1][1]]]
            ends = ends[suffix_states > 0]
            matches.append((ends, suffix_states[suffix_states > 0]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(words != UNKNOWN)
        states = states[pending]
        while len(pending):
            arcs = states.astype(np.int64) << 32 | words[pending]
            targets = self._arcs.searchsorted(arcs)
            has_arc = self._arcs[targets] == arcs
            next_states[pending[has_arc]] = targets[has_arc]
            needs_fallback = ~has_arc & (states > 0)
            pending = pending[needs_fallback]
            states = self._fallbacks[states[needs_fallback]]
        return next_states
