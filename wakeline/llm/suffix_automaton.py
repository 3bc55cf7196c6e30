"""Generalised suffix automaton (Blumer et al., 1985 and 1987) over multiple integer sequences."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

ROOT = 0


class SuffixAutomaton:
    """An automaton that accepts every substring of the input sequences.

    A state represents the substrings that share the same end positions. The longest has `longest[state]`
    tokens, and the rest are its suffixes that are longer than the longest substring of `link[state]`.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.link = array("i", [-1])
        self.longest = array("i", [0])
        transitions: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(transitions, state, token)
        # Flat arrays take a tenth of the dictionaries' memory on every executor.
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        self._tokens = array(
            "i", (token for edges in transitions for token in sorted(edges))
        )
        self._targets = array(
            "i", (edges[token] for edges in transitions for token in sorted(edges))
        )

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state, length = ROOT, 0
        for token in tokens:
            while (target := self._move(state, token)) is None and state != ROOT:
                state = self.link[state]
                length = self.longest[state]
            if target is not None:
                state, length = target, length + 1
            yield state, length

    def _move(self, state: int, token: int) -> int | None:
        end = self._first_move[state + 1]
        index = bisect_left(self._tokens, token, self._first_move[state], end)
        return (
            self._targets[index]
            if index < end and self._tokens[index] == token
            else None
        )

    def _extend(self, transitions: list[dict[int, int]], last: int, token: int) -> int:
        if token in transitions[last]:
            return self._solid_target(transitions, last, token)
        new_state = self._add_state(transitions, {}, ROOT, self.longest[last] + 1)
        state = last
        while state >= ROOT and token not in transitions[state]:
            transitions[state][token] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._solid_target(transitions, state, token)
        return new_state

    def _solid_target(
        self, transitions: list[dict[int, int]], state: int, token: int
    ) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = transitions[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(
            transitions, dict(transitions[target]), self.link[target], length
        )
        self.link[target] = clone
        while state >= ROOT and transitions[state].get(token) == target:
            transitions[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self,
        transitions: list[dict[int, int]],
        edges: dict[int, int],
        link: int,
        max_length: int,
    ) -> int:
        transitions.append(edges)
        self.link.append(link)
        self.longest.append(max_length)
        return len(transitions) - 1
