"""Word hashes of many texts at once, with NumPy over their joined bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Texts are hashed together in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 1_000_000

_random = np.random.default_rng(20260302)
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[[9, 10, 11, 12, 13, 32]] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Reads ASCII letters in lower case and everything else in ASCII but digits as a space.
LETTERS_AND_DIGITS = bytes(
    c if c >= 128 or chr(c).isalnum() and chr(c) == chr(c).lower() else ord(chr(c).lower()) if chr(c).isalpha() else 32
    for c in range(256))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_groups(texts: list[bytes | None], most: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``most`` bytes together (a longer text comes alone), with their first index."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if held and size + len(text) > most:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse modulo 2**64."""
    step = lambda x: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]), dtype=np.uint64)
    return step(int(_STEP)), step(pow(int(_STEP), -1, 1 << 64))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs of bytes that are not ASCII white space), and where each text's words begin.

    The second array has one more entry than there are texts: text i has the words offsets[i] to offsets[i + 1].
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    if not len(edge):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    starts, ends = edge[0::2], edge[1::2]
    # A word's hash is a polynomial in its bytes, taken from the start of the data and shifted back by the inverse.
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.add.reduceat(_BYTE_VALUE[data] * power[:len(data)], starts)
    hashes = mix(sums * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, np.cumsum([0, *[len(t) + 1 for t in texts]]))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words, across text borders too."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _STEP + words[i:i + count]
    return mix(total)
