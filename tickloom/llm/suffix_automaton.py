"""Generalised suffix automaton: the smallest automaton that accepts all substrings of several sequences.

Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
"""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Substring index over multiple sequences.

    Each state represents the substrings that share the same end positions. Its suffix link points to the
    state of their longest suffix outside that set.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

        self._ends: list[dict[int, list[int]]] = [{} for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state != ROOT:
                    self._ends[state].setdefault(sequence_index, []).append(end)
                    state = self._links[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if symbol in self._moves[state]:
                state = self._moves[state][symbol]
                length = length + 1
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (sequence index, end, length) for every occurrence of a match's longest suffix in each sequence."""
        seen: dict[int, list[int]] = {}
        while length >= min_length:
            for sequence_index, ends in self._ends[state].items():
                if sequence_index not in seen:
                    yield from ((sequence_index, end, length) for end in ends)
            seen = self._ends[state]
            state = self._links[state]
            length = self._lengths[state]

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._moves[last]:
            return self._exact_target(last, symbol)
        new_state = self._add_state({}, ROOT, self._lengths[last] + 1)
        while last >= 0 and symbol not in self._moves[last]:
            self._moves[last][symbol] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_target(last, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of `state` plus `symbol`, cloning the target if needed."""
        target = self._moves[state][symbol]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
