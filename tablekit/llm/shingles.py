"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)
#: Texts are hashed together up to about this many bytes, which bounds the memory of a step.
BLOCK_BYTES = 1 << 20
_GAP = re.compile(rb"[\x20\x09-\x0D]")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole result (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word, from sums of bytes times powers of a base modulo 2**64."""
    gap = np.concatenate(([True], (buf == 32) | ((buf >= 9) & (buf <= 13)), [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(buf) + 1, _BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    powers.fill(_INVERSE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    return starts, mix((sums[ends] - sums[starts]) * powers[starts])


def text_words(text: str | None) -> np.ndarray:
    """The hash of each word of a text, upper and lower case apart, in steps of bounded memory."""
    data = (text or "").encode("utf-8", "surrogatepass")
    parts, start = [], 0
    while start < len(data):
        gap = _GAP.search(data, start + BLOCK_BYTES)
        end = gap.start() if gap else len(data)
        parts.append(_word_hashes(np.frombuffer(data, np.uint8, end - start, start))[1])
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``size`` words, in rising order of hash.

    Words are runs of anything but white space; A to Z count as lower case. A text with fewer
    words is one shingle, and one without words has none.
    """
    block: list[bytes] = []
    held = 0
    for text in texts:
        block.append((text or "").encode("utf-8", "surrogatepass").lower())
        held += len(block[-1]) + 1
        if held >= BLOCK_BYTES:
            yield from _block_sets(block, size)
            block, held = [], 0
    if block:
        yield from _block_sets(block, size)


def _block_sets(block: list[bytes], size: int) -> Iterator[np.ndarray]:
    starts, words = _word_hashes(np.frombuffer(b"\n".join(block), np.uint8))
    limits = np.searchsorted(starts, np.cumsum([0, *[len(b) + 1 for b in block]]))
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * _STEP + words[k : k + len(runs)]
    runs = mix(runs)
    for first, end in zip(limits[:-1], limits[1:], strict=True):
        if end - first >= size:
            yield np.unique(runs[first : end - size + 1])
        elif end > first:
            whole = np.uint64(end - first)
            for word in words[first:end]:
                whole = np.uint64((int(whole) * int(_STEP) + int(word)) & 0xFFFFFFFFFFFFFFFF)
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)
