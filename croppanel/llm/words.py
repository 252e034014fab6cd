"""Vectorised hashing of the words of a text.

Tasks that look at every word of a corpus work on numpy arrays of 64-bit word
hashes instead of Python strings.  A word is a run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX_1, _MIX_2 = _U64(0xFF51AFD7ED558CCD), _U64(0xC4CEB9FE1A85EC53)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
IS_PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits."""
    values = (values ^ (values >> _U64(33))) * _MIX_1
    values = (values ^ (values >> _U64(29))) * _MIX_2
    return values ^ (values >> _U64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, _U64)
    down = np.ones(1, _U64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(2 * n, 1 << 16)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(size, base, _U64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up, cls.down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``."""
    up, down = _Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, _U64)
    np.cumsum((data.astype(_U64) + _U64(1)) * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_spans(data: np.ndarray, separates: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of bytes that ``separates`` does not mark."""
    edge = np.ones(len(data) + 2, bool)
    edge[1:-1] = separates[data]
    change = np.flatnonzero(edge[1:] != edge[:-1])
    return change[::2], change[1::2]


def blocks(data: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
    """Cut a long text between words, so that memory stays bounded by the block."""
    start = 0
    while len(data) - start > size:
        end = start + size
        while end < len(data) and not IS_SPACE[data[end]]:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text in order, ignoring the case of A-Z."""
    found = []
    for block in blocks(data):
        lowered = ASCII_LOWER[block]
        found.append(span_hashes(lowered, *word_spans(lowered)))
    return found[0] if len(found) == 1 else np.concatenate(found)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, _U64)
    for k in range(width):
        total = total * _MIX_2 + words[k : len(words) - width + 1 + k]
    return mix(total)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copying; null gives no bytes."""
    for array in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        _, offsets, data = array.buffers()
        kind = np.int64 if pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type) else np.int32
        at = np.frombuffer(offsets, kind)[array.offset : array.offset + len(array) + 1]
        content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        missing = array.is_null().to_numpy(zero_copy_only=False)
        for k in range(len(array)):
            yield content[:0] if missing[k] else content[at[k] : at[k + 1]]
