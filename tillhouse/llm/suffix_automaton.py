"""A generalised suffix automaton that indexes all substrings of multiple sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Match(NamedTuple):
    """A window of ``length`` tokens, ending at ``end`` (exclusive), that occurs in ``items``.

    ``longest`` is the length of the longest match against any item ending at the same position.
    """

    end: int
    length: int
    longest: int
    items: set


class SuffixAutomaton:
    """Matches ``window``-token n-grams of the indexed items. Shorter items must match in full."""

    def __init__(
        self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, tokens in items:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)

        self._windows: dict[int, dict[int, set]] = defaultdict(dict)
        for item_id, tokens in items:
            self._mark_windows(item_id, tokens, min(window, len(tokens)))
        # Output links: for each state, the nearest state on its suffix link path that ends a window.
        self._marked = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            output_link = self._marked[self._link[state]]
            self._marked[state] = state if state in self._windows else output_link

    def matches(self, tokens: Iterable[int]) -> Iterator[Match]:
        """Yield window matches in ``tokens``, tracking the longest suffix found in any item."""
        transitions = self._moves
        suffix_links = self._link
        output_links = self._marked
        state = longest = _ROOT
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                longest = self._length[state]
            state = transitions[state].get(token, _ROOT)
            longest = longest + 1 if state else 0
            match_state = output_links[state]
            while match_state:
                for length, items in self._windows[match_state].items():
                    if length <= longest:
                        yield Match(end, length, longest, items)
                match_state = output_links[suffix_links[match_state]]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, _ROOT, self._length[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Find or clone the state whose longest string is that of ``state`` plus ``token``."""
        target = self._moves[state][token]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._link) - 1

    def _mark_windows(
        self, item_id: Hashable, tokens: Sequence[int], length: int
    ) -> None:
        state = _ROOT
        for end, token in enumerate(tokens, 1):
            state = self._moves[state][token]
            while self._length[self._link[state]] >= length:
                state = self._link[state]
            if end >= length:
                self._windows[state].setdefault(length, set()).add(item_id)
