"""Word boundaries and word hashes of whole Arrow text batches, without a Python loop over words.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  These are single bytes in UTF-8,
so the work runs on the raw bytes of a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Multiplier of the polynomial hash over bytes and its inverse modulo 2**64.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """Words of a batch: row ``r`` owns the words ``first[r]`` to ``first[r + 1]``."""

    codes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
_powers: dict[int, np.ndarray] = {}
# Bytes of text in one slice.  Work on a slice takes about 50 times its size.
SLICE_BYTES = 1 << 20
KEPT_POWERS = SLICE_BYTES


def powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; those for usual slices are kept for later ones."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, KEPT_POWERS), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if n <= KEPT_POWERS:
            _powers[base] = known
    return known[:n]


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the row offsets into them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or rows[0] == rows[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(rows), np.int64)
    return np.frombuffer(data, np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """A 64-bit code of every word; with ``fold_case`` A-Z count as a-z."""
    data, rows = raw_text(texts)
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(rows), np.int64))
    solid = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[rows] = True
    before = np.concatenate(([False], solid[:-1])) & ~edge[:-1]
    after = np.concatenate((solid[1:], [False])) & ~edge[1:]
    begin = np.flatnonzero(solid & ~before)
    end = np.flatnonzero(solid & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[fold_case][data] * powers_of(STEP, n), out=sums[1:])
    codes = (sums[end] - sums[begin]) * powers_of(BACK, n)[begin]
    return Words(mix(codes + (end - begin).astype(np.uint64)), np.searchsorted(begin, rows))


def hash_runs(codes: np.ndarray, length: int) -> np.ndarray:
    """A code of every ``length`` consecutive words, at the run's first word."""
    n = max(0, len(codes) - length + 1)
    runs = np.full(n, length, np.uint64)
    for k in range(length):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + codes[k : k + n]
    return mix(runs)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, rows = raw_text(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(rows, rows[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
