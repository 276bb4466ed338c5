"""A generalised suffix automaton over sequences of integers.

It recognises every run of consecutive tokens of every item. Streaming a text
through it gives, at each token, the longest run of any item that ends there.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """``next``: transitions by state; ``link``: suffix links; ``length``: longest run of a state."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, token: int) -> int:
        """The state for ``parent``'s longest run and ``token``, parted from longer runs if needed."""
        child = self.next[parent][token]
        if self.length[child] == self.length[parent] + 1:
            return child
        twin = self._state(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = twin
        while parent >= 0 and self.next[parent].get(token) == child:
            self.next[parent][token] = twin
            parent = self.link[parent]
        return twin

    def add(self, item: Sequence[int]) -> None:
        last = 0
        for token in item:
            if token in self.next[last]:
                last = self._split(last, token)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            at = last
            while at >= 0 and token not in self.next[at]:
                self.next[at][token] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, token)
            last = new

    def matches(self, tokens: Iterable[int]) -> Iterable[tuple[int, int]]:
        """For each token, the state and the length of the longest run of an item that ends there."""
        state = size = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if token in self.next[state]:
                state, size = self.next[state][token], size + 1
            yield state, size

    def shortened(self, state: int, size: int) -> int:
        """The state of the last ``size`` tokens of any longer run of ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state
