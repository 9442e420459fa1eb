"""Words of many texts as ranges of one byte array, hashed without a loop.

Used inside Spark tasks on Arrow batches.  A block holds the bytes of some
texts end to end, A-Z lowered by default.  A polynomial prefix hash over all bytes gives a
64-bit hash of any range in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x + np.uint64((seed * _BASE + _BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that stand between words: white space, or all ASCII but letters and digits.
WORDS = np.zeros(256, dtype=bool)
WORDS[[32, *range(9, 14)]] = True
LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_CODE = mixed(np.arange(256, dtype=np.uint64)) | np.uint64(1)
_powers = {b: np.ones(1, dtype=np.uint64) for b in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), kept from call to call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class Block:
    """Some texts: ``starts`` and ``ends`` of all words in bytes, and ``first``,
    the number of words before each text and, last, of all."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WORDS, lower: bool = True):
        self.bytes = _LOWER[raw] if lower else raw
        self.offsets = offsets
        word = np.zeros(len(raw) + 2, dtype=bool)
        word[1:-1] = ~gaps[raw]
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        self.ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        self.first = np.searchsorted(self.starts, offsets)
        self._prefix = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_CODE[self.bytes] * _power(_BASE, len(raw)), out=self._prefix[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range; equal for equal bytes wherever they stand."""
        inverse = _power(_INVERSE, len(self._prefix))
        return mixed((self._prefix[ends] - self._prefix[starts]) * inverse[starts])


def blocks(texts: pa.Array, gaps: np.ndarray = WORDS, lower: bool = True) -> Iterator[tuple[int, int, Block]]:
    """Consecutive (from, to, block) over a text array; null is an empty text.

    A block has about 0.5 MB, or one text if that is longer.  Without ``lower``
    the letters A-Z keep their case."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        yield at, to, Block(raw[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], gaps, lower)
        at = to


def shingles(block: Block, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs start.

    A text with fewer words has one run, all of them; one without words none."""
    word = block.hashes(block.starts, block.ends)
    counts = np.diff(block.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(block.first[:-1] - first[:-1], runs)
    last = np.repeat(block.first[1:], runs)
    out = np.repeat(np.minimum(counts, size), runs).astype(np.uint64)
    word = np.concatenate([word, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        out = mixed(out ^ np.where(at + k < last, word[at + k], np.uint64(0)), k + 1)
    return out, first
