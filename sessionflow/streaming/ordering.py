"""Sort rows of any number in bounded memory.

Rows beyond one run's size are sorted run by run into temporary files and merged. Files of
equal size are merged early, so that few are open at once.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import IO

# Rows sorted in memory at once, rows of a file in memory during a merge, and files merged at once.
RUN_ROWS = 100_000
CHUNK_ROWS = 1_000
FILES = 32


def _written(rows: Iterable[tuple]) -> IO[bytes]:
    out, rows = tempfile.TemporaryFile(), iter(rows)
    while chunk := list(islice(rows, CHUNK_ROWS)):
        pickle.dump(chunk, out)
    return out


def _read(run: IO[bytes]) -> Iterator[tuple]:
    end = run.tell()
    run.seek(0)
    while run.tell() < end:
        yield from pickle.load(run)
    run.close()


def in_order(rows: Iterable[tuple], key: Callable[[tuple], tuple], most: int = RUN_ROWS) -> Iterator[tuple]:
    """``rows`` sorted by ``key``; equal rows keep their order. At most ``most`` are sorted in memory at once."""
    rows = iter(rows)
    runs: list[tuple[int, IO[bytes]]] = []  # how often merged, file
    while run := sorted(islice(rows, most), key=key):
        if not runs and len(run) < most:
            yield from run
            return
        runs.append((0, _written(run)))
        while len(runs) >= FILES and runs[-FILES][0] == runs[-1][0]:
            merged = _written(heapq.merge(*(_read(f) for _, f in runs[-FILES:]), key=key))
            runs[-FILES:] = [(runs[-1][0] + 1, merged)]
    yield from heapq.merge(*(_read(f) for _, f in runs), key=key)
