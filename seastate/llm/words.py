"""Words of a text and hashes of word sequences, as NumPy arrays.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than ASCII
white space (space and 0x09 to 0x0D), so characters beyond ASCII always belong
to words. Hashes are 64 bits wide and depend on content only, never on the
process, so they can be compared between executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes hashed at once; longer texts are cut at white space.
SLICE = 1 << 22
#: Bytes of short texts hashed together.
GROUP = 1 << 15

_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE_SPACE)] = True
_random = np.random.default_rng(20240607)
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[list(WHITE_SPACE)] = 0
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1024, 1 << int(n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def slices(text: bytes):
    """The text in slices of about SLICE bytes, cut at white space."""
    start = 0
    while len(text) - start > SLICE:
        end = start + SLICE
        while end < len(text) and text[end] not in WHITE_SPACE:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def _hash_words(part: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word."""
    starts, _ = word_bounds(part)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    values = (_LOWER_CODES if lower else _CODES)[np.frombuffer(part, np.uint8)[starts[0] :]]
    begins = starts - starts[0]
    gaps = np.diff(begins, append=len(values))
    place = np.arange(len(values)) - np.repeat(begins, gaps)
    values *= powers(_BYTE_BASE, int(gaps.max()))[place]
    return starts, mix(np.add.reduceat(values, begins))


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """A hash for each word in order; ``lower`` treats A-Z as a-z."""
    return np.concatenate([_hash_words(part, lower)[1] for part in slices(text)])


def hash_texts(texts: Iterable[bytes | None], lower: bool = False) -> Iterator[np.ndarray]:
    """``word_hashes`` of each text, many short ones at a time; a null text has
    no words."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1]) + 1
        if size > GROUP:
            yield from _hash_group(group, size, lower)
            group, size = [], 0
    yield from _hash_group(group, size, lower)


def _hash_group(group: list[bytes], size: int, lower: bool) -> Iterator[np.ndarray]:
    if size > SLICE:
        yield from (word_hashes(text, lower) for text in group)
    elif group:
        starts, hashes = _hash_words(b"\n".join(group), lower)
        ends = np.cumsum([len(text) + 1 for text in group])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash for each run of ``k`` consecutive words; none for fewer."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_WORD_BASE, len(words)), dtype=np.uint64, out=sums[1:])
    back = powers(pow(_WORD_BASE, -1, 2**64), n)
    return mix((sums[k:] - sums[:-k]) * back)


def covered(starts: np.ndarray, k: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in one of the windows of length ``k``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + k, n), -1)
    return np.cumsum(steps[:-1]) > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true flags."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]
