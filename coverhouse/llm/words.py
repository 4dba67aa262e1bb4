"""Hashes of the words of many texts at once, for tasks that run on Arrow.

The words of an Arrow batch are hashed with a few numpy passes over its UTF-8
bytes, so a task never holds a Python object for each word. Texts are handled
in slices of a few megabytes, whatever the size of a batch or of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= _MIX_A
    x ^= x >> np.uint64(27)
    x *= _MIX_B
    x ^= x >> np.uint64(31)
    return x


def byte_classes(words: str) -> np.ndarray:
    """A table from byte to lower-cased byte, 0 where a byte separates words.

    ``blank``: only space and the control characters tab to carriage return
    separate words. ``letters``: so does every ASCII character that is neither
    a letter nor a digit. Bytes of characters beyond ASCII belong to words.
    """
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    if words == "blank":
        table[[0x20, *range(0x09, 0x0E)]] = 0
    else:
        keep = np.zeros(256, dtype=bool)
        keep[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1),
              *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True
        table[~keep] = 0
    return table


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(max(n, 1), _BASE | 1, dtype=np.uint64))


def _hash_slice(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in a run of bytes."""
    low = table[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([0], low != 0, [0])).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, dtype=np.uint64)
    size = ends - starts
    inside = np.flatnonzero(low)
    place = inside - np.repeat(starts, size)
    value = _CODES[low[inside]] * _powers(int(size.max()))[place]
    first = np.concatenate(([0], np.cumsum(size)[:-1]))
    return starts, ends, mix(np.add.reduceat(value, first))


def hash_bytes(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of one text given as UTF-8 bytes."""
    if len(data) <= SLICE_BYTES:
        return _hash_slice(data, table)
    parts, at = [], 0
    while at < len(data):
        to = min(at + SLICE_BYTES, len(data))
        while to < len(data) and table[data[to]]:  # never cut inside a word
            to += 1
        s, e, h = _hash_slice(data[at:to], table)
        parts.append((s + at, e + at, h))
        at = to
    return tuple(np.concatenate(x) for x in zip(*parts))


def texts_of(column: pa.Array) -> pa.Array:
    """A text column with nulls as empty texts and 64-bit offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def hashed_texts(column: pa.Array, table: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(row, word hashes in text order) of each text of an Arrow column."""
    for row, _, _, hashes in located_texts(column, table):
        yield row, hashes


def located_texts(column: pa.Array, table: np.ndarray
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, word starts, word ends, word hashes) of each text; byte positions
    count from the start of the text."""
    texts = texts_of(column)
    if not len(texts):
        return
    _, where, raw = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        if last == row + 1:
            yield (row, *hash_bytes(data[offsets[row]:offsets[row + 1]], table))
        else:
            # A blank byte between texts keeps their words apart.
            bounds = offsets[row:last + 1] - offsets[row]
            room = np.zeros(int(bounds[-1]) + last - row, dtype=np.uint8)
            room[:] = 0x20
            shift = np.repeat(np.arange(last - row), np.diff(bounds))
            room[np.arange(int(bounds[-1])) + shift] = data[offsets[row]:offsets[last]]
            starts, ends, hashes = _hash_slice(room, table)
            base = bounds[:-1] + np.arange(last - row)
            cut = np.searchsorted(starts, np.concatenate((base, [len(room)])))
            for k in range(last - row):
                part = slice(cut[k], cut[k + 1])
                yield row + k, starts[part] - base[k], ends[part] - base[k], hashes[part]
        row = last


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    if len(words) < size:
        size = len(words)
    weights = _powers(size)
    total = words[:len(words) - size + 1] * weights[0]
    for k in range(1, size):
        total = total + words[k:len(words) - size + 1 + k] * weights[k]
    return mix(total + np.uint64(size))
