"""Numbers for the windows of token sequences: hashes, content-chosen anchors and runs.

Two windows of ``length`` tokens are compared by hash.  To avoid one row per
window, each window is filed under its anchor: the token k-mer in it with the
smallest hash.  Equal windows have equal anchors at equal offsets, wherever
they stand, and neighbouring windows mostly share their anchor, so they form
runs that can be compared as one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
# Inverse of _ODD modulo 2**64.
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that every input bit matters for every output bit."""
    codes = codes ^ (codes >> np.uint64(33))
    codes = codes * np.uint64(0xFF51AFD7ED558CCD)
    codes ^= codes >> np.uint64(33)
    codes *= np.uint64(0xC4CEB9FE1A85EC53)
    codes ^= codes >> np.uint64(33)
    return codes


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Sequence:
    """A run of token codes whose sub-sequences can be hashed in constant time."""

    def __init__(self, tokens: np.ndarray):
        self.size = len(tokens)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(tokens * _powers(_ODD, self.size), out=self.sums[1:])
        self.shift = _powers(_INVERSE, self.size + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def all_hashes(self, length: int) -> np.ndarray:
        """The hash of each sub-sequence of ``length`` tokens, by start."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.shift[:self.size - length + 1])


@dataclass(frozen=True)
class Runs:
    """Neighbouring windows with a common anchor: first window, number of windows, anchor and content."""

    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def window_runs(sequence: Sequence, begins: np.ndarray, ends: np.ndarray, length: int, kmer: int,
                allowed: np.ndarray | None = None) -> Runs:
    """The runs of all windows inside the documents from ``begins`` to ``ends``, which are laid end to end.

    With ``allowed`` (by first token) only those windows count.
    """
    inside = np.zeros(sequence.size + 1, np.int64)
    holds = ends - begins >= length
    np.add.at(inside, begins[holds], 1)
    np.add.at(inside, ends[holds] - length + 1, -1)
    valid = np.cumsum(inside) > 0
    starts = np.flatnonzero(valid & allowed if allowed is not None else valid)
    if not len(starts):
        return Runs(*(np.empty(0, np.int64),) * 2, *(np.empty(0, np.uint64),) * 2)
    codes = sequence.all_hashes(kmer)
    anchors = _least_places(codes, length - kmer + 1)[starts]
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, anchor = starts[new], anchors[new]
    count = np.diff(np.append(new, len(starts)))
    content = sequence.hashes(first, first + count - 1 + length)
    return Runs(first, count, codes[anchor], mix(content + (anchor - first).astype(np.uint64) * _ODD + count.astype(np.uint64)))


def _least_places(codes: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` neighbouring codes, the place of the smallest (the first of equal ones)."""
    places = np.uint64((1 << len(codes).bit_length()) - 1)
    least = (codes & ~places) | np.arange(len(codes), dtype=np.uint64)
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    return (least & places).astype(np.int64)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_GAPS = np.zeros(256, bool)
_GAPS[[32, 9, 10, 11, 12, 13]] = True


def byte_tokens(text: bytes) -> np.ndarray:
    return _BYTE_CODES[np.frombuffer(text, np.uint8)]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a text that begins and ends with white space."""
    gaps = _GAPS[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(gaps[1:] != gaps[:-1]) + 1
    return edges[::2], edges[1::2]


def word_tokens(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code for every word, and where it starts and ends (see ``word_bounds``)."""
    starts, ends = word_bounds(text)
    return Sequence(byte_tokens(text)).hashes(starts, ends), starts, ends
