"""64-bit hashes of words and word shingles, over whole Arrow string batches.

Words are runs of bytes other than space and tab to carriage return; A-Z count
as a-z. The hashes are computed for a slice of many texts at once, so no
Python code runs per word, and they are the same in every process. A slice
holds about a megabyte of text (or one longer text, hashed in pieces cut
between words), so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2^64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]
_CODE[_SPACE] = 0
_TABLES = {"up": _powers(_BASE, SLICE_BYTES + 1), "down": _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES + 1)}


def word_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes at which each word of concatenated texts begins and ends."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    first = np.zeros(n + 1, dtype=bool)
    first[bounds] = True
    return np.flatnonzero(inside[1:] & (first | ~inside[:-1])), np.flatnonzero(inside[:-1] & (first | ~inside[1:]))


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of concatenated texts, and where each text's words begin."""
    n = len(data)
    if n >= len(_TABLES["up"]):
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1)
    starts, ends = word_places(data, bounds)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * _TABLES["up"][:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _TABLES["down"][starts])
    return hashes, np.searchsorted(starts, bounds)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into slices of about ``SLICE_BYTES``; nulls count as
    empty. Yields (first row, UTF-8 bytes, where each row begins and ends)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, word hashes, where each row's words begin and end)."""
    for at, data, bounds in text_slices(texts):
        if len(data) <= SLICE_BYTES:
            yield (at, *_hash_words(data, bounds))
            continue
        parts, done = [], 0
        while done < len(data):  # one long text: cut at white space
            cut = min(done + SLICE_BYTES, len(data))
            while cut < len(data) and not _SPACE[data[cut]]:
                cut += 1
            parts.append(_hash_words(data[done:cut], np.array([0, cut - done]))[0])
            done = cut
        words = np.concatenate(parts)
        yield at, words, np.array([0, len(words)])


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, in order."""
    n = len(words) - size + 1
    out = np.full(max(n, 0), np.uint64(size), dtype=np.uint64)
    for i in range(size if n > 0 else 0):
        out = out * np.uint64(_BASE) + words[i : i + n]
    return mix(out)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``size`` words of each text. A text with
    fewer words has its whole sequence as one shingle; one without, none."""
    runs = sequence_hashes(words, size)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(runs[start : end - size + 1]))
        else:
            sets.append(sequence_hashes(words[start:end], end - start) if end > start else runs[:0])
    return sets
