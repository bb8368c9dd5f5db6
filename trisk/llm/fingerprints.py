"""Vectorised 64-bit hashes of word windows, for use inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Bytes that separate words become spaces, and A-Z become a-z; all others stay.
SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# As above, but only letters, digits and non-ASCII characters belong to words.
FOLD_ALNUM = bytes(b if b >= 128 or chr(b).isalnum() else 32
                   for b in FOLD)

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
# Long texts are hashed in pieces of this many words, so memory stays bounded.
PIECE = 100_000


@lru_cache(maxsize=32)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.ones(size, np.uint64), np.ones(size, np.uint64)
    up[1:] = _BASE
    down[1:] = pow(_BASE, -1, 2 ** 64)
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words, in order; empty if there are fewer."""
    if len(words) > PIECE + size:
        return np.concatenate([window_hashes(words[i:i + PIECE + size - 1], size)
                               for i in range(0, len(words) - size + 1, PIECE)])
    if len(words) < size:
        return np.empty(0, np.uint64)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _powers(1 << max(12, (len(joined) + 1).bit_length()))
    total = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[joined] * up[:len(joined)], out=total[1:])
    gaps = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], gaps + 1))[:len(words) - size + 1]
    ends = np.concatenate((gaps, [len(joined)]))[size - 1:]
    # The difference of two running sums, scaled back to the window's own start.
    return mixed((total[ends] - total[starts]) * down[starts])


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct window hashes of a text; the whole text counts if it has fewer words."""
    words = (text or b"").translate(FOLD).translate(SPACES).split()
    return np.unique(window_hashes(words, min(size, max(1, len(words)))))
