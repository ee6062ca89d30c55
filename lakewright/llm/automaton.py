"""A generalised suffix automaton over the words of benchmark items, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np

from lakewright.llm.words import changes, ragged_indices

# The input is split into lanes of this many symbols, which are matched in vectorised lockstep.
LANE_LENGTH = 64


@dataclass
class SuffixAutomaton:
    """Recognises every substring of the items and tracks which of them are indexed windows.

    Each (state, symbol) transition is encoded in the sorted ``keys``, with its destination in
    ``targets``. The windows of state ``s`` range from ``state_windows[s]`` to
    ``state_windows[s + 1]``. ``watched[s]`` is the output link: the nearest state along the suffix
    links that has any windows, or the root.
    """

    keys: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    longest: np.ndarray
    watched: np.ndarray
    state_windows: np.ndarray
    window_sizes: np.ndarray
    window_items: np.ndarray
    items: np.ndarray

    def match(
        self, symbols: np.ndarray, lookback: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each symbol.

        Lengths are exact up to ``lookback``, since each lane starts that many symbols before its
        own range. A negative symbol matches nothing.
        """
        n_lanes = -(-len(symbols) // LANE_LENGTH)
        padded = np.full(lookback + n_lanes * LANE_LENGTH, -1)
        padded[lookback : lookback + len(symbols)] = symbols
        current = np.zeros((2, n_lanes), np.int64)
        state, length = current
        history = np.empty((lookback + LANE_LENGTH, 2, n_lanes), np.int32)
        for step in range(len(history)):
            symbol = padded[step::LANE_LENGTH][:n_lanes]
            current *= symbol >= 0
            pending = np.flatnonzero(symbol >= 0)
            while len(pending):
                lookup_keys = state[pending] << 32 | symbol[pending]
                key_idx = np.searchsorted(self.keys[:-1], lookup_keys)
                found = self.keys[key_idx] == lookup_keys
                matched, pending = pending[found], pending[~found]
                state[matched] = self.targets[key_idx[found]]
                length[matched] += 1
                state[pending] = self.links[state[pending]]
                length[pending] = self.longest[state[pending]]
            history[step] = current
        states, lengths = (
            history[lookback:].transpose(1, 2, 0).reshape(2, -1)[:, : len(symbols)]
        )
        return states, lengths

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last symbol's position and the window id for each indexed window match."""
        states, lengths = self.match(symbols, int(self.window_sizes.max(initial=0)))
        positions = np.arange(len(symbols))
        states = self.watched[states]
        matches = [np.empty((2, 0), np.int64)]
        while states.any():
            positions = positions[states > 0]
            states = states[states > 0]
            parent_idx, windows = _expand_groups(self.state_windows, states)
            is_full_match = self.window_sizes[windows] <= lengths[positions[parent_idx]]
            matches.append(np.stack([positions[parent_idx], windows])[:, is_full_match])
            states = self.watched[self.links[states]]
        positions, windows = np.hstack(matches)
        return positions, windows

    def items_of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``windows`` and the items containing them."""
        parent_idx, entries = _expand_groups(self.window_items, windows)
        return parent_idx, self.items[entries]


def build_automaton(items: list[list[int]], window_sizes: list[int]) -> SuffixAutomaton:
    """Build the automaton, indexing every window of ``window_sizes[i]`` symbols in ``items[i]``."""
    transitions, links, max_lengths = _build_states(items)
    windows = set()
    for item_idx, (item, size) in enumerate(zip(items, window_sizes)):
        state = 0
        for prefix_length, symbol in enumerate(item, 1):
            state = transitions[state][symbol]
            while max_lengths[links[state]] >= size:
                state = links[state]
            if prefix_length >= size:
                windows.add((state, size, item_idx))
    states, lengths, item_indices = np.array(sorted(windows), np.int32).reshape(-1, 3).T
    group_starts = np.flatnonzero(changes(states, lengths))
    output_links = np.zeros(len(transitions), np.int32)
    output_links[states] = states
    for state in np.argsort(max_lengths)[1:].tolist():
        output_links[state] = output_links[state] or output_links[links[state]]
    encoded_transitions = (
        (state << 32 | symbol, target)
        for state, outgoing in enumerate(transitions)
        for symbol, target in sorted(outgoing.items())
    )
    keys, targets = np.fromiter(encoded_transitions, (np.int64, 2)).T
    return SuffixAutomaton(
        keys=keys.copy(),
        targets=targets.astype(np.int32),
        links=np.array(links, np.int32),
        longest=np.array(max_lengths, np.int32),
        watched=output_links,
        state_windows=np.searchsorted(
            states[group_starts], np.arange(len(transitions) + 1)
        ).astype(np.int32),
        window_sizes=lengths[group_starts],
        window_items=np.append(group_starts, len(states)).astype(np.int32),
        items=item_indices.copy(),
    )


def _build_states(
    items: list[list[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Compute each state's transitions, suffix link and maximum length by online construction."""
    transitions, links, max_lengths = [{}], [-1], [0]

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(link)
        max_lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Return the transition's target, cloning it first if it also represents longer strings."""
        target = transitions[state][symbol]
        if max_lengths[target] == max_lengths[state] + 1:
            return target
        clone = add_state(
            dict(transitions[target]), links[target], max_lengths[state] + 1
        )
        links[target] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = links[state]
        return clone

    for item in items:
        last = 0
        for symbol in item:
            if symbol in transitions[last]:
                last = get_or_clone_target(last, symbol)
                continue
            state, last = last, add_state({}, 0, max_lengths[last] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, symbol)
    return transitions, links, max_lengths


def _expand_groups(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    parent_idx, local_idx = ragged_indices(offsets[groups + 1] - offsets[groups])
    return parent_idx, offsets[groups][parent_idx] + local_idx
