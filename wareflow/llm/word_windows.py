"""Words between ASCII white space, and hashes of windows of them, over many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from wareflow.llm.shared import mix

ODD = np.uint64(0x9E3779B97F4A7C15)


def split_texts(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts in one list, and the number of words of each text.

    Words are the stretches between spaces, tabs, line breaks and form feeds, unchanged.
    A null text has none."""
    found = [text.split() if text else [] for text in texts.cast(pa.binary()).to_pylist()]
    return [word for words in found for word in words], np.fromiter(map(len, found), np.int64, len(found))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word; every distinct word is hashed once."""
    known = {word: xxhash.xxh3_64_intdigest(word) for word in set(words)}
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def widen(windows: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Hashes of all windows of ``wanted`` elements, given those of ``size``.  Each step
    joins two windows to one of up to twice the size."""
    while size < wanted and len(windows):
        step = min(size, wanted - size)
        windows = mix(windows[:-step] * ODD + windows[step:])
        size += step
    return windows


def least_of(values: np.ndarray, wanted: int) -> np.ndarray:
    """The least of every ``wanted`` neighbouring values."""
    size = 1
    while size < wanted and len(values):
        step = min(size, wanted - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values
