"""A priority queue that may outgrow memory."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator


def _read(file) -> Iterator:
    with file:
        while True:
            try:
                yield from pickle.load(file)
            except EOFError:
                return


class SpillingQueue:
    """Gives back its items smallest first. Beyond ``room`` items, sorted runs go to temporary files.

    The files belong to one task and vanish with it; a task that is repeated
    elsewhere fills its own queue again.
    """

    def __init__(self, room: int = 100_000, chunk: int = 1000):
        self.room, self.chunk = room, chunk
        self.items: list = []
        # Next item of each run, with the run's number and the rest of it.
        self.runs: list = []
        self.spilled = 0

    def push(self, item) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.room:
            file = tempfile.TemporaryFile()
            self.items.sort()
            for at in range(0, len(self.items), self.chunk):
                pickle.dump(self.items[at:at + self.chunk], file)
            file.seek(0)
            self.items = []
            self.spilled += 1
            self._advance(self.spilled, _read(file))

    def _advance(self, number: int, rest: Iterator) -> None:
        for item in rest:
            heapq.heappush(self.runs, (item, number, rest))
            return

    def peek(self):
        """The smallest item, or None."""
        first = [queue[0] for queue in (self.items,) if queue] + [queue[0][0] for queue in (self.runs,) if queue]
        return min(first, default=None)

    def pop(self):
        if self.runs and (not self.items or self.runs[0][0] <= self.items[0]):
            item, number, rest = heapq.heappop(self.runs)
            self._advance(number, rest)
            return item
        return heapq.heappop(self.items)
