"""Tokenizing texts by their space-separated parts, and remembering the parts.

With the byte-level and word-end vocabularies that this package uses, a token
never runs from a character other than white space into a following space. Cut
before every such space, a text's parts can be tokenized one by one with the
same result as the whole text, and most parts have been seen before.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

_SPACES = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")
# Parts that a worker process remembers before it forgets the half that it met last: frequent parts come early.
REMEMBERED = 500_000


def cut(text: str) -> tuple[list[str], list[str]]:
    """The parts of a text: those to be taken as they are, then those that stand behind a space which is left out here."""
    if _SPACES.search(text):
        return _CUT.split(text), []
    first, *rest = text.split(" ")
    return [first], rest


class Parts:
    """Values of text parts, found by ``compute`` for many new parts at once.

    ``frequent`` holds values of parts behind a space that are never forgotten.
    """

    def __init__(self, compute: Callable[[list[str]], list[Any]], frequent: dict[str, Any] | None = None):
        self.compute, self.frequent = compute, frequent or {}
        self.plain: dict[str, Any] = {}
        self.spaced = dict(self.frequent)

    def values(self, texts: list[str]) -> Iterator[list[Any]]:
        """The values of each text's parts, in order."""
        if len(self.plain) + len(self.spaced) > REMEMBERED + len(self.frequent):
            self.plain = {}
            self.spaced = dict(islice(self.spaced.items(), len(self.frequent) + REMEMBERED // 2))
        parts = [cut(text) for text in texts]
        new_plain = list({p for plain, _ in parts for p in plain if p not in self.plain})
        new_spaced = list(set().union(*(set(spaced).difference(self.spaced) for _, spaced in parts)))
        found = self.compute([*new_plain, *(" " + p for p in new_spaced)])
        self.plain.update(zip(new_plain, found))
        self.spaced.update(zip(new_spaced, found[len(new_plain):]))
        for plain, spaced in parts:
            yield [*map(self.plain.__getitem__, plain), *map(self.spaced.__getitem__, spaced)]
