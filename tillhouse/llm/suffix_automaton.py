"""A generalised suffix automaton over the words of benchmark items.

The construction follows Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and
Analysis" (1987). The automaton has at most two states per item word, and scans a text in time
linear in its length, regardless of the number of items.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class BenchmarkItem(NamedTuple):
    """A benchmark item's words and its window (n-gram) size."""

    name: str | None
    words: Sequence[int]
    window: int


class Hit(NamedTuple):
    """A matching window from the items in `names`, ending at word index `end` (exclusive).

    `matched` is the length in words of the longest match with any item that ends at that position.
    """

    end: int
    window: int
    matched: int
    names: set[str | None]


class SuffixAutomaton:
    """Recognises every contiguous word sequence in any item. State 0 represents the empty sequence."""

    def __init__(self, items: Sequence[BenchmarkItem]):
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = 0
            for word in item.words:
                state = self._extend(state, word)

        # Maps each state that represents a window to its item names, keyed by window length.
        self._windows: dict[int, dict[int, set[str | None]]] = {}
        for item in items:
            self._mark_windows(item)
        # For each state, the nearest window state on its suffix link chain, or 0 if there is none.
        self._nearest = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._nearest[state] = (
                state if state in self._windows else self._nearest[self._link[state]]
            )

    def hits(self, words: Sequence[int]) -> Iterator[Hit]:
        """Yield every occurrence of a window in `words` by tracking the longest match ending at each word."""
        transitions = self._next
        link = self._link
        longest = self._longest
        nearest = self._nearest
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                match_length = longest[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            window_state = nearest[state]
            while window_state:
                for window, names in self._windows[window_state].items():
                    if window <= match_length:
                        yield Hit(end, window, match_length, names)
                window_state = nearest[link[window_state]]

    def _extend(self, last: int, word: int) -> int:
        """Return the state for the sequence of `last` followed by `word`, creating it if needed."""
        if word in self._next[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        state = last
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor of `state` on `word`, cloning it if it also represents longer sequences."""
        target = self._next[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._next[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, longest: int) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._longest.append(longest)
        return len(self._link) - 1

    def _mark_windows(self, item: BenchmarkItem) -> None:
        state = 0
        for prefix_length, word in enumerate(item.words, 1):
            state = self._next[state][word]
            while self._longest[self._link[state]] >= item.window:
                state = self._link[state]
            if prefix_length >= item.window:
                self._windows.setdefault(state, {}).setdefault(item.window, set()).add(
                    item.name
                )
