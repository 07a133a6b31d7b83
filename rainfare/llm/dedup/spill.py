"""Arrays and queues that spill to task-local temporary files when they exceed their memory budget.

The files are anonymous and live in Spark's local spill directory. They are deleted with the task and need no recovery,
because a failed task is simply retried.
"""

import os
import tempfile
import weakref
from collections import defaultdict, deque
from typing import BinaryIO

import numpy as np

from rainfare.llm.core.arrays import find_runs, stable_argsort


def _open_temp_file(owner: object) -> BinaryIO:
    file = tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )
    weakref.finalize(owner, file.close)
    return file


class Tape:
    """An append-only array that spills to a memory-mapped file when it exceeds ``memory_bytes``."""

    def __init__(self, dtype: type, memory_bytes: int) -> None:
        self._dtype = np.dtype(dtype)
        self._room = max(1, memory_bytes // np.dtype(dtype).itemsize)
        self._held: list[np.ndarray] = [np.zeros(0, dtype)]
        self._file: BinaryIO | None = None
        self.length = 0

    def append(self, values: np.ndarray) -> None:
        self._held.append(np.ascontiguousarray(values, self._dtype))
        self.length += len(values)
        if self.length > self._room:
            self._file = self._file or _open_temp_file(self)
            self._file.writelines(self._held)
            self._held = []

    def append_zeros(self, count: int) -> "Tape":
        for offset in range(0, count, self._room):
            self.append(np.zeros(min(self._room, count - offset), self._dtype))
        return self

    def finish(self) -> np.ndarray:
        if self._file is None:
            chunks, self._held = self._held, []
            return np.concatenate(chunks)
        self._file.flush()
        return np.asarray(np.memmap(self._file, self._dtype, "r+"))


class SpillQueue:
    """A priority queue of 64-bit items with bulk push and pop. Items beyond ``memory_bytes`` spill to disk.

    Priorities are small integers. Items with the same priority are popped in FIFO order, or in LIFO order if
    ``last_first`` is set.
    """

    def __init__(self, memory_bytes: int, last_first: bool = False) -> None:
        self._room = memory_bytes
        self._last_first = last_first
        self._pieces: dict[int, deque[np.ndarray | tuple[int, int]]] = defaultdict(
            deque
        )
        self._file: BinaryIO | None = None

    def push(self, priority: int, items: np.ndarray) -> None:
        items = (items[::-1] if self._last_first else items).copy()
        if items.nbytes <= self._room:
            self._room -= items.nbytes
            self._pieces[priority].append(items)
        else:
            self._file = self._file or _open_temp_file(self)
            self._pieces[priority].append(
                (self._file.seek(0, os.SEEK_END), self._file.write(items))
            )

    def push_each(self, priorities: np.ndarray, items: np.ndarray) -> None:
        order = stable_argsort(priorities)
        priorities = priorities[order]
        items = items[order]
        for start, count in zip(*find_runs(priorities)):
            self.push(int(priorities[start]), items[start : start + count])

    def pop(self, priority: int, enough: float = np.inf) -> np.ndarray:
        """Pop whole pushed chunks of the given priority until at least ``enough`` items are read or none remain."""
        chunks = self._pieces[priority]
        popped = [np.zeros(0, np.int64)]
        while chunks and enough > 0:
            chunk = chunks.pop() if self._last_first else chunks.popleft()
            if isinstance(chunk, tuple):
                self._file.seek(chunk[0])
                chunk = np.frombuffer(self._file.read(chunk[1]), np.int64)
            else:
                self._room += chunk.nbytes
            popped.append(chunk)
            enough -= len(chunk)
        return np.concatenate(popped)

    def holds(self, priority: int) -> bool:
        return bool(self._pieces.get(priority))
