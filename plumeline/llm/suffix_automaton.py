"""The minimal automaton accepting every substring of a set of sequences (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """A generalised suffix automaton, with at most two states per token. The initial state is 0.

    A state represents the substrings with the same end positions. The longest has `length` tokens,
    and the suffix link, `link`, points to the state of the longest suffix with more end positions.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        edges = self.edges
        link = self.link
        length = self.length
        state = match_length = 0
        for token in tokens:
            while state and token not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def window_states(self, sequence: Iterable[int], window_size: int) -> Iterator[int]:
        """Yield the state of each window of `window_size` tokens in an already indexed sequence."""
        state = 0
        for prefix_length, token in enumerate(sequence, 1):
            state = self.edges[state][token]
            while self.length[self.link[state]] >= window_size:
                state = self.link[state]
            if prefix_length >= window_size:
                yield state

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.edges[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add({}, 0, self.length[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.edges[state]:
            self.edges[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor of `state` on `token`, cloned unless it is exactly one token longer."""
        successor = self.edges[state][token]
        if self.length[successor] == self.length[state] + 1:
            return successor
        clone = self._add(
            dict(self.edges[successor]), self.link[successor], self.length[state] + 1
        )
        self.link[successor] = clone
        while state >= 0 and self.edges[state].get(token) == successor:
            self.edges[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.edges) - 1
