"""64-bit hashes of words and of word sequences, computed over UTF-8 bytes with numpy.

A word is a run of bytes outside a set of separators.  Hashing whole texts this
way costs a few nanoseconds per byte and never builds a Python string per word.
Two different words share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = bytes([32, *range(9, 14)])
#: Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BLOCK = 1 << 17  # bytes hashed at once, which bounds the memory for one text
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def byte_codes(separators: bytes = WHITE_SPACE, fold_case: bool = True) -> np.ndarray:
    """A code for each byte, 0 for separators; with ``fold_case`` A-Z count as a-z."""
    codes = mix(np.arange(256, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, _BLOCK), _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), _BLOCK)


def word_hashes(text: bytes | None, codes: np.ndarray) -> np.ndarray:
    """The hash of each word of ``text``, in order; none for a null or blank text."""
    data = np.frombuffer(text or b"", np.uint8)
    edges = np.flatnonzero(np.diff(codes[data] != 0, prepend=False, append=False)) if len(data) else data
    starts, ends = edges[::2], edges[1::2]
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + _BLOCK, side="right")))
        n = int(ends[last - 1] - origin)
        up, down = _block_powers()
        if n > _BLOCK:  # one very long word
            up = _powers(_BASE, n)
        at = (starts[first:last] - origin).astype(np.int64)
        sums = np.add.reduceat(codes[data[origin : origin + n]] * up[:n], at)
        out[first:last] = sums * down[at]  # a word's hash must not depend on its place
        first = last
    return mix(out)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words; a shorter text is one run, an empty one has none.

    A second axis of ``words`` holds texts of equal length side by side.
    """
    length = min(length, len(words))
    if not length:
        return words
    count = len(words) - length + 1
    total = np.full(words[:count].shape, length, np.uint64)
    for k, factor in enumerate(mix(np.arange(length, dtype=np.uint64)) | np.uint64(1)):
        total += words[k : k + count] * factor
    return mix(total)
