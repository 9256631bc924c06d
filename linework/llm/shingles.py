"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed at once; a longer text is hashed by itself.
_CHUNK_BYTES = 2_000_000
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_GOLDEN = 0x9E3779B97F4A7C15


def mix(x: np.ndarray | int) -> np.ndarray:
    """Spread 64-bit numbers so that every input bit reaches every output bit; one to one."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _series(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd random numbers."""
    with np.errstate(over="ignore"):
        return mix(np.arange(seed, seed + n, dtype=np.uint64) * np.uint64(_GOLDEN)) | np.uint64(1)


_BYTES = _series(256, 1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_PLACES = _series(1 << 16, 1_000)
_STEPS = _series(SHINGLE_WORDS + 1, 500)


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = np.fromiter((len(t.as_buffer()) if t.is_valid else 0 for t in texts), np.int64, len(texts))
    start, size = 0, 0
    for i, n in enumerate(sizes):
        if size and size + n > _CHUNK_BYTES:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield texts.slice(start)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and the number of words in each text."""
    parts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)  # a blank ends each text's last word
    visible = np.flatnonzero(~_BLANK[data])
    ends = np.cumsum([len(p) + 1 for p in parts])
    if not len(visible):
        return np.zeros(0, np.uint64), np.zeros(len(parts), np.int64)
    first = np.flatnonzero(np.r_[True, np.diff(visible) > 1])
    lengths = np.diff(np.r_[first, len(visible)])
    place = np.arange(len(visible)) - np.repeat(first, lengths)
    factor = _PLACES[place & 0xFFFF] if lengths.max() <= 1 << 16 else mix(place.astype(np.uint64) + np.uint64(_GOLDEN)) | np.uint64(1)
    hashes = mix(np.add.reduceat(_BYTES[data[visible]] * factor, first) ^ lengths.astype(np.uint64))
    return hashes, np.diff(np.searchsorted(visible[first], np.r_[0, ends]))


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingle hashes of each text, as ``(hashes, bounds)`` for a run of texts at a time.

    Text i of a run has the hashes from ``bounds[i]`` to ``bounds[i + 1]``, sorted. Words are runs of
    characters other than blanks, with A-Z in lower case. A text of one to four words has its whole
    sequence as its only shingle; one without words, or NULL, has none.
    """
    with np.errstate(over="ignore"):
        for chunk in _chunks(texts):
            words, counts = _word_hashes(chunk)
            text = np.repeat(np.arange(len(counts)), counts)
            n = max(len(words) - SHINGLE_WORDS + 1, 0)
            sums = sum((words[i:i + n] * _STEPS[i] for i in range(SHINGLE_WORDS)), np.zeros(n, np.uint64))
            inside = text[:n] == text[SHINGLE_WORDS - 1:SHINGLE_WORDS - 1 + n]
            hashes, owner = mix(sums[inside]), text[:n][inside]
            short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
            if len(short):
                ends = np.cumsum(counts)
                whole = [mix(sum(int(words[ends[i] - counts[i] + k]) * int(_STEPS[k]) for k in range(counts[i])) % 2**64
                             ^ int(counts[i])) for i in short]
                hashes, owner = np.r_[hashes, np.array(whole, np.uint64)], np.r_[owner, short]
                order = np.argsort(owner, kind="stable")
                hashes, owner = hashes[order], owner[order]
            bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
            for a, b in zip(bounds[:-1], bounds[1:]):
                hashes[a:b].sort()
            new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(hashes)]
            yield hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
