"""Remembering what was worked out for a word, as words repeat within and between texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any


class WordMemory(dict):
    """Results by word, worked out for many new words at once.

    At most ``size`` words are held when a batch begins, and as many older
    ones, from which words in use come back.
    """

    #: New words that are worked out at once.
    AT_ONCE = 5_000

    def __init__(self, work_out: Callable[[list[str]], Iterable[Any]], size: int):
        super().__init__()
        self.work_out, self.size = work_out, size
        self.older: dict[str, Any] = {}

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Make sure that every word of ``texts`` has its result."""
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()
        new = []
        for word in set().union(*texts).difference(self):
            if word in self.older:
                self[word] = self.older[word]
            else:
                new.append(word)
        for start in range(0, len(new), self.AT_ONCE):
            part = new[start:start + self.AT_ONCE]
            self.update(zip(part, self.work_out(part)))
