"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE = 5
_CHUNK = 1 << 20  # bytes of text hashed in one go
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.random.default_rng(8).integers(1, 1 << 63, SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * _CHUNK)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def _word_hashes(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's place of every word."""
    raw = np.frombuffer(joined, np.uint8)
    edge = np.diff(np.concatenate(([True], _IS_SPACE[raw], [True])).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    power, inverse = _power_tables(len(raw) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * power[: len(raw)], dtype=np.uint64)))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64)), start


def _chunks(texts: Sequence[bytes]) -> Iterator[Sequence[bytes]]:
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > _CHUNK:
            yield texts[first:i]
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield texts[first:]


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes.

    Words are compared with A-Z lower-cased. A text of fewer words than a
    shingle has its whole word sequence as one; one without words has none.
    """
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass").lower() for t in texts]
    for part in _chunks(raw):
        h, start = _word_hashes(b"\n".join(part))
        ends = np.searchsorted(start, np.cumsum([len(t) + 1 for t in part]))
        grams = np.zeros(max(0, len(h) - SHINGLE + 1), np.uint64)
        for k in range(SHINGLE):
            grams += h[k: k + len(grams)] * _STEP[k]
        grams = mix(grams)
        at = 0
        for end in ends:
            if end - at >= SHINGLE:
                own = np.sort(grams[at: end - SHINGLE + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif end > at:
                yield mix((h[at:end] * _STEP[: end - at]).sum(keepdims=True) + _STEP[SHINGLE:] * np.uint64(end - at))
            else:
                yield np.zeros(0, np.uint64)
            at = end
