"""Vectorised reading of text columns inside Arrow batches.

A word is a run of UTF-8 bytes other than space and the control characters 9 to 13.
Null texts read as empty. Words and word sequences are identified by 64-bit hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def give_back_memory() -> None:
    """Return the memory that Arrow no longer uses to the system. Python workers live longer than
    their tasks, and other stages of a job need it."""
    pa.default_memory_pool().release_unused()


def frugal(work: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """A function of Arrow columns that gives back unused memory after each batch."""
    @functools.wraps(work)
    def run(*columns: pa.Array) -> pa.Array:
        try:
            return work(*columns)
        finally:
            give_back_memory()
    return run


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


_FOLDED, _PLAIN = _byte_codes(True), _byte_codes(False)
_powers = np.cumprod(np.full(1024, _BASE))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.full(max(n, 2 * len(_powers)), _BASE))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the byte offset at which each text starts."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes, so temporary arrays stay small:
    first row, bytes, offsets. A longer text forms a run of its own."""
    data, offsets = utf8(texts)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word."""
    codes = (_FOLDED if fold_case else _PLAIN)[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    words_at = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), words_at
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(codes[starts[0]:] * _power_table(int(lengths.max()))[place], starts - starts[0])
    return mix(sums), words_at


def shingle_hashes(words: np.ndarray, words_at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words of a text, with the row it belongs to. A text with
    fewer words, but at least one, gives its whole sequence as one shingle."""
    counts = np.diff(words_at)
    rows = np.repeat(np.arange(len(counts)), counts)
    if len(words) >= n:
        total = words[:len(words) - n + 1].copy()
        for k in range(1, n):
            total = total * _STEP + words[k:len(words) - n + 1 + k]
        whole = rows[:len(total)] == rows[n - 1:]
        found, owner = total[whole], rows[:len(total)][whole]
    else:
        found, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        own = []
        for r in short:
            total = np.uint64(0)
            with np.errstate(over="ignore"):
                for w in words[words_at[r]:words_at[r + 1]]:
                    total = total * _STEP + w
            own.append(total)
        found, owner = np.concatenate([found, np.array(own, np.uint64)]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return mix(found), owner
