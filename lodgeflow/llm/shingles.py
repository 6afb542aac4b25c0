"""Word and shingle hashes of many texts at once, on their UTF-8 bytes.

A word is a run of bytes other than space and tab to carriage return, with A-Z
read as a-z.  A word's hash is a polynomial over random byte codes, taken from
running sums, so a whole batch of texts is hashed by a few array operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

BLOCK = 1 << 18
# Bytes of text that are hashed together.
GROUP_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_POWERS = np.cumprod(np.full(BLOCK, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK, pow(_BASE, -1, 1 << 64), np.uint64))
_STEPS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (one to one)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, starts, ends)`` of the words in an array of UTF-8 bytes."""
    space = _SPACE[data]
    edge = np.diff(np.concatenate(([True], space, [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + BLOCK, "right"))
        if j <= i:  # a word longer than a block
            word = data[base:ends[i]].tobytes().lower()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        piece = data[base:ends[j - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * _POWERS[:len(piece)], out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[at]) * _INVERSES[at]
        i = j
    return mix(out), starts, ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += words[k:k + n] * _STEPS[k]
    return mix(total)


def grouped(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch of texts into groups of bounded size.

    Yields the index of the group's first text, the joined bytes (texts are
    parted by a line feed) and where each text starts, plus one last end.
    """
    first, size, parts = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        if parts and size + len(raw) > GROUP_BYTES:
            yield first, *_joined(parts)
            first, size, parts = i, 0, []
        parts.append(raw)
        size += len(raw)
    if parts:
        yield first, *_joined(parts)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(parts), np.uint8)
    return data, np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))


def texts_words(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; NULL counts as empty."""
    for _, data, bounds in grouped(texts):
        hashes, starts, _ = word_hashes(data)
        cuts = np.searchsorted(starts, bounds)
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            yield hashes[lo:hi]
