"""Word shingles of texts as 64-bit hashes, computed on whole Arrow batches."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from banklens.llm.common import WHITE_SPACE

_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte; upper-case A-Z have those of lower-case letters."""
    values = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
    for upper, lower in zip(string.ascii_uppercase, string.ascii_lowercase, strict=True):
        values[ord(upper)] = values[ord(lower)]
    return values


_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), [ord(c) for c in WHITE_SPACE])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and where each begins (and the last ends). NULL is empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as they were needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.ones((2, max(n, 2 * _BLOCK_BYTES)), np.uint64)
            steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
            self.up, self.down = np.cumprod(steps, axis=1)
        return self.up[:n], self.down[:n]


POWERS = Powers()


def byte_prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any substring follows: ``(sums[end] - sums[start]) * down[start]``."""
    up, _ = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=sums[1:])
    return sums


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in turn, and the index of each text's first word (and the end)."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    word = ~_IS_SPACE[data]
    joint = np.zeros(len(data) + 1, bool)  # a text ends before this byte
    joint[offsets] = True
    before = np.concatenate([[False], word[:-1]]) & ~joint[:-1]
    after = np.concatenate([word[1:], [False]]) & ~joint[1:]
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    hashes, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        first = starts[k]
        to = max(k + 1, int(np.searchsorted(ends, first + _BLOCK_BYTES)))
        sums = byte_prefix_sums(data[first : ends[to - 1]], _VALUES)
        _, down = POWERS.upto(len(sums))
        hashes[k:to] = (sums[ends[k:to] - first] - sums[starts[k:to] - first]) * down[starts[k:to] - first]
        k = to
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text: runs of ``n_words`` words, A-Z lower-cased.

    A text with fewer words has all of them as its one shingle, one without words none.
    """
    words, bounds = word_hashes(texts)
    weights = mix(np.arange(1, n_words + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - n_words + 1), np.uint64)
    for i, weight in enumerate(weights):
        runs += words[i : i + len(runs)] * weight
    runs = mix(runs)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= n_words:
            sets.append(np.unique(runs[start : end - n_words + 1]))
        elif end > start:
            few = words[start:end]
            sets.append(mix((few * weights[: len(few)]).sum(keepdims=True) + np.uint64(len(few))))
        else:
            sets.append(words[:0])
    return sets
