"""Word and shingle hashes of whole texts, computed with numpy over UTF-8 bytes.

A word's hash is a polynomial of its bytes modulo 2^64, taken for all words of
a text at once from one running sum. Texts are read in pieces of about a
megabyte that end between words, so memory stays bounded for any length.
"""

from __future__ import annotations

import numpy as np

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
"""Translation table that lower-cases A-Z and leaves every other byte alone."""

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
"""Bytes between words made of anything but white space."""

PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
"""Bytes between words made of letters, digits and non-ASCII characters."""

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for n bytes at least."""
    if not _powers or len(_powers["up"]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(text: bytes, between: np.ndarray = SPACES, stem: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, A-Z lower-cased.

    With `stem`, there are two rows of hashes: of the words, and of their first
    `stem` bytes.
    """
    text = text.translate(LOWER)
    if len(text) <= 2 * PIECE:
        return _spans(text, between, stem, 0)
    parts, at = [], 0
    while at < len(text):
        end = min(at + PIECE, len(text))
        while end < len(text) and not between[text[end]]:
            end += 1
        parts.append(_spans(text[at:end], between, stem, at))
        at = end
    return tuple(np.concatenate(column, axis=-1) for column in zip(*parts))


def _spans(text: bytes, between: np.ndarray, stem: int, offset: int):
    data = np.frombuffer(text, np.uint8)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = between[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    until = np.stack([ends, np.minimum(ends, starts + stem)]) if stem else ends
    return mixed((total[until] - total[starts]) * down[starts]), starts + offset, ends + offset


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `length` words.

    Fewer words than that make one shingle of the whole sequence; no words
    make none.
    """
    if not len(words):
        return words
    length = min(length, len(words))
    runs = len(words) - length + 1
    combined = words[:runs] + np.uint64(length)
    for i in range(1, length):
        combined = mixed(combined) + words[i:i + runs]
    return np.unique(mixed(combined))
