"""Words of many texts at once, as positions and hashes over one array of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 20

#: Bytes that belong to a word: all but ASCII white space, or ASCII letters, digits and all of non-ASCII characters.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_FOLD = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all 64 bits, one to one."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte, equal for A-Z and a-z.
_BYTE_VALUES = mix(_FOLD.astype(np.uint64))
_BASE = 0x2545F4914F6CDD1D


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    grown = [np.full(length, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    for x in grown:
        x[0] = 1
        np.multiply.accumulate(x, out=x)
    return grown[0], grown[1]


class Words:
    """The words of a slice of texts: byte spans, the text each belongs to, and case-folded hashes."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.data, self.offsets = data, offsets - offsets[0]
        self.inside = inside = word_bytes[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begins, ends = (x[np.diff(self.offsets) > 0] for x in (self.offsets[:-1], self.offsets[1:]))
        first[begins], last[ends - 1] = inside[begins], inside[ends - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.counts = np.bincount(self.text, minlength=len(texts))

    def strings(self) -> pa.Array:
        """Each word as a string, A-Z as a-z."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(_FOLD[self.data[self.inside]])])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, A-Z as a-z."""
        power, inverse = _powers(1 << max(20, int(len(self.data)).bit_length()))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * power[:len(self.data)], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * inverse[self.starts])


def word_slices(batch: pa.RecordBatch, column: str, word_bytes: np.ndarray,
                slice_bytes: int = _SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Slices of ``batch`` of about 1 MB of text, each with its words; a text is never split."""
    sizes = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(column)])
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + slice_bytes, "right")))
        part = batch.slice(at, end - at)
        yield part, Words(part.column(column), word_bytes)
        at = end
