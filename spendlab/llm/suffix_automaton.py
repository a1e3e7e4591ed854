"""A suffix automaton over the words of several items."""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """Recognises every run of consecutive words that occurs in any item.

    ``window`` is the number of consecutive words that counts as an occurrence
    of an item; an item with fewer words counts when it occurs whole.
    """

    def __init__(self, items: Sequence[tuple[object, Sequence[bytes]]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._mark(items)

    def _new(self, length: int, link: int, step: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes, to: int) -> int:
        """A state for the strings of ``to`` that end right after ``state``; its own if none are longer."""
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._new(self.length[state] + 1, self.link[to], dict(self.step[to]))
        self.link[to] = copy
        while state >= 0 and self.step[state].get(word) == to:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new, state = self._new(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.step[state][word])
        return new

    def _mark(self, items: Sequence[tuple[object, Sequence[bytes]]]) -> None:
        """Note at each state which items a match there proves.

        ``top`` leads from a state to the one that stands for the last
        ``window`` words of a match; ``short`` to the nearest state (itself
        included) at which a whole short item ends.
        """
        order = sorted(range(1, len(self.step)), key=self.length.__getitem__)
        self.top = [0] * len(self.step)
        for state in order:
            if self.length[state] >= self.window:
                self.top[state] = self.top[self.link[state]] or state
        self.items: dict[int, set] = {}
        self.whole: dict[int, dict[int, set]] = {}
        for item, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.step[state][word]
                if n >= self.window:
                    self.items.setdefault(self.top[state], set()).add(item)
            if 0 < len(words) < self.window:
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(item)
        self.short = [0] * len(self.step)
        for state in order:
            self.short[state] = state if state in self.whole else self.short[self.link[state]]

    def occurrences(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word spans (start, end) covered by occurrences, in order and disjoint, and the items that occur."""
        step, link, lengths, window = self.step, self.link, self.length, self.window
        top, short, known = self.top, self.short, self.step[0]
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        items: set = set()
        state = matched = 0
        for i, word in enumerate(words, 1):
            if word not in known:  # in no item at all
                state = matched = 0
                continue
            while word not in step[state]:
                state = link[state]
                matched = lengths[state]
            state = step[state][word]
            matched += 1
            covered = 0
            if matched >= window:
                covered = window
                found.add(top[state])
            at = short[state]
            while at:
                for n, own in self.whole[at].items():
                    if n <= matched:
                        covered = max(covered, n)
                        items |= own
                at = short[link[at]]
            if covered:
                start = i - covered
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))
        for at in found:
            items |= self.items[at]
        return spans, items
