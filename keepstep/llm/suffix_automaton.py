"""A generalized suffix automaton over tokenized benchmark items (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every token substring of ``items``, using fewer than two states per token.

    Item ``i`` matches wherever ``window_sizes[i]`` of its consecutive tokens occur.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for item in items:
            state = 0
            for token in item:
                state = self._extend(state, token)

        # Output states: state -> window size -> indices of the items with a window among the state's substrings.
        self._windows: dict[int, dict[int, set[int]]] = {}
        for item_index, (item, window_size) in enumerate(
            zip(items, window_sizes, strict=True)
        ):
            for state in self._window_states(item, window_size):
                self._windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_index
                )

        # For each state, the nearest output state along its suffix links (including itself), or 0 if there is none.
        self._nearest = [0] * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            self._nearest[state] = (
                state if state in self._windows else self._nearest[self._links[state]]
            )

    def scan(self, tokens: Sequence[int]) -> Iterator[tuple[int, int, int, set[int]]]:
        """Yield (end offset, window size, longest match length at that offset, item indices) per matching window."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        nearest_output = self._nearest
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            output_state = nearest_output[state]
            while output_state:
                for window_size, item_indices in self._windows[output_state].items():
                    if window_size <= match_length:
                        yield end, window_size, match_length, item_indices
                output_state = nearest_output[suffix_links[output_state]]

    def _extend(self, last_state: int, token: int) -> int:
        """Return the state reached by appending ``token`` at ``last_state``, creating it if needed."""
        if token in self._moves[last_state]:
            return self._split(last_state, token)
        new_state = self._add_state({}, 0, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the target of ``state`` on ``token``, cloning it if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _window_states(self, item: Sequence[int], window_size: int) -> Iterator[int]:
        state = 0
        for end, token in enumerate(item, 1):
            state = self._moves[state][token]
            while self._lengths[self._links[state]] >= window_size:
                state = self._links[state]
            if end >= window_size:
                yield state
