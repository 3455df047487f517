"""Vectorised word splitting and rolling hashes over whole Arrow batches of texts.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. All texts of a batch are hashed at once: prefix sums of weighted codes, modulo 2^64, give
the hash of any run of bytes or words in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd bases, so that their powers can be inverted modulo 2^64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F

#: Bytes of text handled at once; bounds the memory of the prefix sums.
CHUNK_BYTES = 1_000_000

_IS_GAP = np.zeros(256, bool)
_IS_GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of each run ``codes[start:end]``; equal runs have equal hashes wherever they stand."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(base, len(codes)), out=sums[1:])
    inverse = powers(pow(base, -1, 1 << 64), len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """The words of several texts laid end to end.

    ``data``: the texts' bytes; ``starts``, ``ends``: each word's place in them; ``first``: index
    of the first word of each text, with the number of all words at the end.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        solid = np.zeros(len(data) + 2, np.int8)
        solid[1:-1] = ~_IS_GAP[data]
        # A text's last word never runs into the next text.
        edges = np.diff(solid)
        self.data = data
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        inner = np.unique(bounds[1:-1])
        inner = inner[(inner > 0) & (inner < len(data))]
        cut = inner[(solid[inner] == 1) & (solid[inner + 1] == 1)]
        self.starts = np.sort(np.concatenate([starts, cut]))
        self.ends = np.sort(np.concatenate([ends, cut]))
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return run_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, BYTE_BASE)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``CHUNK_BYTES``.

    Yields (index of the first text, bytes, bounds of the texts in them). Null counts as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to
