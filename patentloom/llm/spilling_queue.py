"""A priority queue of integer tuples that spills to disk to bound memory usage."""

import heapq
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import starmap
from tempfile import TemporaryFile
from typing import BinaryIO, Self

Entry = tuple[int, ...]

# The read buffer size of each run, in entries, and the number of same-generation runs that are merged into one.
_ENTRIES_PER_READ = 1024
_FAN_IN = 16


def _get_spill_dir() -> str | None:
    """Return the executor's local spill directory, if any. Runs are task-scoped and are rebuilt on retry."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
    return spill_dir if os.path.isdir(spill_dir) else None


class _SortedRun:
    """A sorted run in an anonymous temporary file. ``head`` is the smallest remaining entry, or None if exhausted."""

    def __init__(
        self, entries: Iterable[Entry], layout: struct.Struct, generation: int
    ):
        self.generation = generation
        self.file: BinaryIO = TemporaryFile(dir=_get_spill_dir())
        self.file.writelines(starmap(layout.pack, entries))
        self.file.seek(0)
        self._entries = self._read(layout)
        self.head: Entry | None = next(self._entries)

    def _read(self, layout: struct.Struct) -> Iterator[Entry]:
        with self.file:
            while block := self.file.read(layout.size * _ENTRIES_PER_READ):
                yield from layout.iter_unpack(block)

    def __lt__(self, other: Self) -> bool:
        return self.head < other.head

    def pop(self) -> Entry | None:
        smallest, self.head = self.head, next(self._entries, None)
        return smallest


class SpillingQueue:
    """A min-priority queue of tuples of ``width`` 64-bit integers that spills to sorted runs on disk.

    Spills whenever ``capacity`` entries are in memory. Use it as a context manager to close any remaining runs.
    """

    def __init__(self, width: int, capacity: int):
        self._layout = struct.Struct(f"<{width}q")
        self._capacity = capacity
        self._heap: list[Entry] = []
        self._runs: list[_SortedRun] = []
        self.spills = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._runs:
            self._runs.pop().file.close()

    def push(self, entry: Entry) -> None:
        """Add an entry."""
        heapq.heappush(self._heap, entry)
        if len(self._heap) >= self._capacity:
            self._spill()

    def pop_below(self, bound: Entry) -> Iterator[Entry]:
        """Remove and yield, in order, the entries that sort before ``bound``."""
        heap, runs = self._heap, self._runs
        while True:
            if runs and runs[0].head < bound and not (heap and heap[0] < runs[0].head):
                run = heapq.heappop(runs)
                smallest = run.pop()
                if run.head is not None:
                    heapq.heappush(runs, run)
                yield smallest
            elif heap and heap[0] < bound:
                yield heapq.heappop(heap)
            else:
                return

    def _spill(self) -> None:
        run = _SortedRun(sorted(self._heap), self._layout, 0)
        self._heap.clear()
        self.spills += 1
        while (
            len(
                same_generation := [
                    other for other in self._runs if other.generation == run.generation
                ]
            )
            + 1
            >= _FAN_IN
        ):
            self._runs[:] = [
                other for other in self._runs if other.generation != run.generation
            ]
            merged = heapq.merge(
                *(iter(input_run.pop, None) for input_run in (run, *same_generation))
            )
            run = _SortedRun(merged, self._layout, run.generation + 1)
        self._runs.append(run)
        heapq.heapify(self._runs)
