"""Encode texts piecewise, remembering what frequent pieces encode to.

A byte-level tokenizer never merges across a single space between two other
visible characters: its split pattern starts a new part there, with the space.
So a text can be cut at such spaces, and each distinct piece encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import Broadcast

# A space with a visible character on either side.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED = 400_000
AT_ONCE = 1 << 20


def kept_with_broadcast(make: Callable) -> Callable:
    """Cache what ``make`` builds from a broadcast, once for each Python worker.

    Spark reuses workers for later jobs and takes a broadcast from them that a
    job does not use. What was built from it then goes too, so later jobs don't
    share their memory with it.
    """
    made: WeakKeyDictionary[Broadcast, dict] = WeakKeyDictionary()

    @wraps(make)
    def kept(shared: Broadcast, *args):
        of_shared = made.setdefault(shared, {})
        if args not in of_shared:
            of_shared[args] = make(shared, *args)
        return of_shared[args]

    return kept


class _Places(dict):
    """Pieces to places in a list. A piece met for the first time gets the next place and is kept in ``new``."""

    def __init__(self):
        self.new: list[str] = []
        self.uneven = False

    def __missing__(self, piece: str) -> int:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            self.uneven = True  # a space next to this piece belongs to longer white space
            return -1
        place = self[piece] = len(self)
        self.new.append(piece)
        return place


class PieceEncoder:
    """Whole texts to packed ids, through ``encode``: a list of pieces to the packed ids of each.

    ``opening`` is what texts are taken to follow. ``join`` puts the results of
    a text's pieces together, whatever ``encode`` gives for a piece.

    Memory is bounded: texts are taken in portions of about ``AT_ONCE``
    characters. When the memory holds ``remembered`` pieces, it becomes the older
    one and takes the place of the one before; pieces met again move back.
    """

    def __init__(self, encode: Callable[[list[str]], list], opening: str = "", join: Callable[[list], Any] = b"".join,
                 remembered: int | None = None):
        self.encode, self.opening, self.join = encode, opening, join
        self.remembered = REMEMBERED if remembered is None else remembered
        self.places, self.results = _Places(), []  # pieces that follow a boundary, without their space
        self.older, self.older_results = _Places(), []

    def _learn(self) -> None:
        new = self.places.new
        unknown = [p for p in new if p not in self.older]
        results = iter(self.encode([" " + p for p in unknown]))
        self.results += [self.older_results[self.older[p]] if p in self.older else next(results) for p in new]
        new.clear()

    def _portion(self, texts: list[str]) -> list:
        if len(self.places) > self.remembered:
            self.older, self.older_results = self.places, self.results
            self.places, self.results = _Places(), []
        places, cut = self.places, []
        for text in texts:
            parts = text.split(" ")
            places.uneven = not parts[0] or parts[0][-1].isspace()
            at = list(map(places.__getitem__, parts[1:]))
            end = []
            if places.uneven:
                parts = BOUNDARY.split(text)
                if len(parts) > 1 and parts[-1][-1].isspace():
                    end = [parts.pop()]
                at = list(map(places.__getitem__, parts[1:]))
            cut.append((parts[0], at, end))
        self._learn()
        heads = self.encode([self.opening + head for head, _, _ in cut])
        ends = iter(self.encode([" " + p for _, _, end in cut for p in end]))
        result = self.results.__getitem__
        return [self.join([head, *map(result, at), *(next(ends) for _ in end)])
                for head, (_, at, end) in zip(heads, cut, strict=True)]

    def __call__(self, texts: list[str]) -> list:
        out: list = []
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= AT_ONCE or i == len(texts) - 1:
                out += self._portion(texts[start:i + 1])
                start, size = i + 1, 0
        return out
