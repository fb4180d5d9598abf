"""A word-level generalised suffix automaton over benchmark items (Blumer et al., 1987)."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import accumulate

_ROOT_STATE = 0


class SuffixAutomaton:
    """Matches any contiguous word sequence of any item, and maps windows to the items containing them.

    A window is an n-gram of `window_size` words, or the entire item if it is shorter. A state
    represents the suffixes of its longest sequence that are longer than that of its suffix link.
    After construction, the automaton is stored in flat arrays that use about 50 bytes per word.
    """

    def __init__(
        self, items: Iterable[tuple[Hashable, Sequence[int]]], window_size: int
    ):
        self._window = window_size
        self._next: list[dict[int, int]] = [{}]
        self._link = array("i", [-1])
        self._length = array("i", [0])
        items = list(items)
        for _, words in items:
            state = _ROOT_STATE
            for word in words:
                state = self._extend(state, word)
        self._index_windows(items)

        transitions = [
            edge for outgoing in self._next for edge in sorted(outgoing.items())
        ]
        self._first_move = array("i", accumulate(map(len, self._next), initial=0))
        self._move_words = array("Q", (word for word, _ in transitions))
        self._move_targets = array("i", (target for _, target in transitions))
        del self._next

    def windows_in(self, words: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, window state, longest match length) for each window found in `words`."""
        links, lengths = self._link, self._length
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while (
                target := self._move(state, word)
            ) == _ROOT_STATE and state != _ROOT_STATE:
                state = links[state]
                match_length = lengths[state]
            state = target
            match_length = match_length + 1 if state != _ROOT_STATE else 0

            window_state = self._nearest_window[state]
            while window_state != _ROOT_STATE:
                window_length = min(lengths[window_state], self._window)
                if window_length <= match_length:
                    yield end - window_length, end, window_state, match_length
                window_state = self._nearest_window[links[window_state]]

    def items_of(self, window_states: Iterable[int]) -> set:
        """Return the IDs of the items that contain any of the given windows."""
        offsets = self._first_holder
        postings = self._holders
        item_indices = (
            i
            for state in window_states
            for i in postings[offsets[state] : offsets[state + 1]]
        )
        return {self._item_ids[index] for index in item_indices}

    def _move(self, state: int, word: int) -> int:
        """Return the target of the transition on `word`, or the root state if there is none."""
        stop = self._first_move[state + 1]
        index = bisect_left(self._move_words, word, self._first_move[state], stop)
        return (
            self._move_targets[index]
            if index < stop and self._move_words[index] == word
            else _ROOT_STATE
        )

    def _extend(self, last: int, word: int) -> int:
        if word in self._next[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state(self._length[last] + 1, _ROOT_STATE, {})
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is this state's plus `word`, cloning if needed."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._length.append(length)
        self._link.append(link)
        self._next.append(transitions)
        return len(self._next) - 1

    def _index_windows(self, items: list[tuple[Hashable, Sequence[int]]]) -> None:
        """Find each state's nearest window state along its suffix links, and index items by window."""
        self._item_ids = [item_id for item_id, _ in items]
        end_states = [
            (i, state)
            for i, (_, words) in enumerate(items)
            for state in self._window_ends(words)
        ]
        short_item_states = {
            state for _, state in end_states if self._length[state] < self._window
        }
        self._nearest_window = nearest = array("i", [_ROOT_STATE]) * len(self._next)
        for state in sorted(range(1, len(nearest)), key=self._length.__getitem__):
            link = self._link[state]
            has_window = (
                state in short_item_states
                or self._length[link] < self._window <= self._length[state]
            )
            nearest[state] = state if has_window else nearest[link]
        postings = sorted(
            {(nearest[state], item_index) for item_index, state in end_states}
        )
        self._holders = array("i", (item_index for _, item_index in postings))
        self._first_holder = array(
            "i", (bisect_left(postings, (i,)) for i in range(len(nearest) + 1))
        )

    def _window_ends(self, words: Sequence[int]) -> Iterator[int]:
        """Yield the state reached at the last word of each of an item's windows."""
        state = _ROOT_STATE
        for end, word in enumerate(words, 1):
            state = self._next[state][word]
            if end >= min(self._window, len(words)):
                yield state
