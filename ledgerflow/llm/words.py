"""Words of many texts at once: their positions and 64-bit hashes as arrays, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACES = "\t\n\v\f\r "
#: The characters with the Unicode property White_Space.
UNICODE_SPACES = ASCII_SPACES + "\x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"
#: Texts are handled in groups of about so many characters; a longer text is a group of its own.
GROUP_CHARS = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(size: int) -> np.ndarray:
    global _powers
    if len(_powers) < size:
        table = np.full(max(size, 1024), _BASE, np.uint64)
        table[0] = 1
        _powers = np.multiply.accumulate(table)
    return _powers


@lru_cache(maxsize=8)
def char_table(chars: str) -> np.ndarray:
    """Boolean table by code point; its last entry (False) stands for every higher code point."""
    table = np.zeros(max(map(ord, chars)) + 2, bool)
    table[[ord(c) for c in chars]] = True
    return table


class Texts:
    """Some texts joined into one array of code points. A missing text counts as empty."""

    def __init__(self, texts: Sequence[str | None]):
        texts = [t or "" for t in texts]
        self.joined = "".join(texts)
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), "<u4")
        self.bounds = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=self.bounds[1:])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def among(self, chars: str) -> np.ndarray:
        """Which characters are one of ``chars``."""
        table = char_table(chars)
        return table[np.minimum(self.codes, len(table) - 1)]

    def _first(self) -> np.ndarray:
        first = np.zeros(len(self.codes) + 1, bool)
        first[self.bounds] = True
        return first

    def words(self, spaces: str = ASCII_SPACES) -> Spans:
        """The longest runs without a space."""
        inside, first = ~self.among(spaces), self._first()
        before = np.empty_like(inside)
        before[:1], before[1:] = False, inside[:-1]
        starts = np.flatnonzero(inside & (~before | first[:-1]))
        after = np.empty_like(inside)
        after[-1:], after[:-1] = False, inside[1:]
        ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        return Spans(self, starts, ends)

    def spaced_words(self) -> Spans:
        """Each word with the white space before it; the spans cover the texts without gaps.

        White space at the end of a text is a span of its own.
        """
        space, first = self.among(UNICODE_SPACES), self._first()[:-1]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        starts = np.flatnonzero(cut | first)
        return Spans(self, starts, np.append(starts[1:], len(self.codes)) if len(starts) else starts)

    def whole(self) -> Spans:
        """Each text as one span."""
        return Spans(self, self.bounds[:-1], self.bounds[1:])

    def lines(self) -> Spans:
        """The parts between line feeds; a text without any is one line."""
        feeds = np.flatnonzero(self.codes == 10)
        starts = np.concatenate([self.bounds[:-1], feeds + 1])
        ends = np.concatenate([self.bounds[1:], feeds])
        return Spans(self, np.sort(starts), np.sort(ends))


class Spans:
    """Parts of texts in ascending order, from ``starts`` to before ``ends``."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts, self.starts, self.ends = texts, starts, ends

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """Text i has the spans from offsets[i] to before offsets[i + 1]."""
        return np.searchsorted(self.starts, self.texts.bounds)

    @cached_property
    def text(self) -> np.ndarray:
        """For each span the index of its text."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        """Equal for equal parts; empty spans have the hash of nothing."""
        lengths = self.ends - self.starts
        out = np.zeros(len(self), np.uint64)
        full = np.flatnonzero(lengths)
        if len(full):
            starts, ends = self.starts[full], self.ends[full]
            reach = np.append(starts[1:], ends[-1]) - starts
            at = np.arange(starts[0], ends[-1]) - np.repeat(starts, reach)
            values = np.zeros(len(at) + 1, np.uint64)
            np.multiply(self.texts.codes[starts[0] : ends[-1]] + np.uint64(1), _power_table(int(reach.max()) + 1)[at], out=values[:-1])
            cuts = np.empty(2 * len(full), np.int64)
            cuts[::2], cuts[1::2] = starts - starts[0], ends - starts[0]
            out[full] = np.add.reduceat(values, cuts)[::2]
        return mix(out + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct hashes, where each first occurs, and for each span the index of its hash."""
        codes, hashes = pd.factorize(self.hashes)
        first = np.empty(len(hashes), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        return hashes, first, codes

    def strings(self, which: np.ndarray) -> list[str]:
        joined = self.texts.joined
        return [joined[a:b] for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist(), strict=True)]

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each ``size`` consecutive spans of a text, and the index of the first span of each."""
        firsts = np.arange(max(0, len(self) - size + 1))
        firsts = firsts[self.text[firsts] == self.text[firsts + size - 1]] if len(firsts) else firsts
        out = np.zeros(len(firsts), np.uint64)
        for k in range(size):
            out = (out + self.hashes[firsts + k]) * _BASE
            out ^= out >> np.uint64(32)
        return mix(out), firsts


def groups(texts: Sequence[str | None], chars: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into slices of about ``chars`` characters."""
    start = total = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > start and total + size > chars:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(texts):
        yield start, len(texts)


def text_groups(column: pa.Array, chars: int = GROUP_CHARS) -> Iterator[tuple[int, int, list[str | None]]]:
    """Slices of a column of texts of about ``chars`` bytes, made into Python strings one slice at a time."""
    cuts = np.append(0, np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64))
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(cuts, cuts[start] + chars, "right")) - 1)
        yield start, end, column.slice(start, end - start).to_pylist()
        start = end


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists ``flat[starts[i]:starts[i] + lengths[i]]`` of the given indexes; returns them and their ends."""
    sizes = lengths[which]
    ends = np.cumsum(sizes)
    if not len(which):
        return flat[:0], ends
    return flat[np.repeat(starts[which] - ends + sizes, sizes) + np.arange(ends[-1])], ends
