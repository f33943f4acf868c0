"""Words of whole Arrow text columns as numpy arrays, without one Python object per word.

Words are runs of UTF-8 bytes outside a set of ASCII separators, after A-Z became
a-z. A text of any length is taken whole; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def byte_class(inside: bytes | range | list[int]) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(inside)] = True
    return table


#: Everything but blanks: ``[^\x20\x09-\x0D]``.
NOT_BLANK = ~byte_class([0x20, *range(0x09, 0x0E)])
#: Digits, a-z and everything beyond ASCII: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]``.
ALPHANUMERIC = byte_class([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... restarting for each group of the given sizes."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Words:
    """The words of several texts: byte ranges in ``data`` and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry per text, and the number of words at the end
    offsets: np.ndarray  # first byte of each text, and the number of bytes at the end

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, taken eight bytes at a time."""
        padded = np.concatenate((self.data, np.zeros(8, dtype=np.uint8)))
        eight = np.ndarray(len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        lengths = self.ends - self.starts
        value = lengths.astype(np.uint64)
        at, left, rows = self.starts, lengths, slice(None)
        while len(at):
            unused = np.uint64(8) * (np.uint64(8) - np.minimum(left, 8).astype(np.uint64))
            value[rows] = mixed(value[rows] * _STEP + (eight[at] << unused))
            more = np.flatnonzero(left > 8)
            rows = more if isinstance(rows, slice) else rows[more]
            at, left = at[more] + 8, left[more] - 8
        return value

    def joined(self) -> Words:
        """The same words with exactly one space after each, so that runs of words are slices."""
        keep = np.zeros(len(self.data) + 1, dtype=np.int8)
        keep[self.starts] = 1
        keep[self.ends + 1] -= 1  # a word that begins right there stays kept
        data = self.data[np.cumsum(keep[:-1], dtype=np.int8).view(bool)]
        lengths = self.ends - self.starts
        ends = np.cumsum(lengths + 1) - 1
        data[ends] = 0x20
        offsets = np.concatenate(([0], ends + 1))[self.first]
        return Words(data, ends - lengths, ends, self.first, offsets)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with a space after each, and each text's first byte with the total at the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    spaced = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    _, offsets, data = spaced.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[: len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8)[: offsets[-1]], offsets


def split_words(texts: pa.Array, kinds: np.ndarray, lower: bool = True) -> Words:
    """Words of ``texts``: runs of bytes of one kind; kind 0 (false) separates, and a space is of it."""
    data, offsets = text_buffers(texts)
    if lower:
        data = LOWER[data]
    kind = np.concatenate((kinds[:1] * 0, kinds[data]))
    edges = np.flatnonzero(kind[1:] != kind[:-1])
    starts = edges[kind[edges + 1] != 0]
    return Words(data, starts, edges[kind[edges] != 0], np.searchsorted(starts, offsets), offsets)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Row ranges of about ``SLICE_BYTES`` of text each; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield slice(begin, row)
            begin, held = row, 0
        held += int(size)
    if begin < len(sizes):
        yield slice(begin, len(sizes))


def runs(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words of one text, and each text's first run."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    at = np.repeat(first[:-1], counts) + within(counts)
    value = np.zeros(len(at), dtype=np.uint64)
    for step in range(length):
        value = value * _STEP + hashes[at + step]
    return mixed(value), np.concatenate(([0], np.cumsum(counts)))
