"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of word bytes in the UTF-8 text, with A-Z lower-cased. Every word gets a
64-bit hash, computed for a whole Arrow column at once from prefix sums of a polynomial hash, so no
Python object is made per word. Work is done in blocks, so memory stays small for texts of any
length. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_BLOCK = 1 << 18

#: Everything but blanks and control white space (space, tab, LF, VT, FF, CR) belongs to a word.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits and every non-ASCII character belong to a word.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_EXACT_VALUES = mix(np.arange(1, 257, dtype=_U) * _ODD)
_VALUES = _EXACT_VALUES.copy()
_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]
_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    global _powers
    if _powers is None or len(_powers[0]) < size:
        base, inverse = int(_ODD), pow(int(_ODD), -1, 1 << 64)
        tables = []
        for b in (base, inverse):
            steps = np.full(size, b, _U)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, row offsets into them) of a string column, nulls as empty texts."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    bounds = (np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1] if len(texts)
              else np.zeros(1, kind)).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 8 << 20
                ) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of a slice take ``limit`` bytes, or are a single row."""
    for batch in batches:
        _, bounds = text_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _block_end(word: np.ndarray, raw: np.ndarray, bounds: np.ndarray, start: int, size: int) -> int:
    """Where the block from ``start`` can end without cutting a word."""
    while start + size < len(raw):
        at = start + size
        edge = int(bounds[np.searchsorted(bounds, at, "right") - 1])
        gaps = np.flatnonzero(~word[raw[max(start, at - 4096):at]])
        cut = max(start, at - 4096) + int(gaps[-1]) + 1 if len(gaps) else start
        if max(edge, cut) > start:
            return max(edge, cut)
        size *= 2
    return len(raw)


class Words(NamedTuple):
    """The words of a column: their hashes, byte ranges in the texts, and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: pa.Array, word: np.ndarray, cut: tuple[np.ndarray, np.ndarray] | None = None,
               fold: bool = True) -> Words:
    """All words in order. ``first`` has one entry per row and one more at the end.

    ``word`` says for each byte value whether it belongs to a word. ``cut`` has two such tables; a
    word also ends between a byte of the first and a byte of the second. ``fold`` lower-cases A-Z.
    """
    raw, bounds = text_buffers(texts)
    values = _VALUES if fold else _EXACT_VALUES
    hashes, starts, ends, start = [], [], [], 0
    while start < len(raw):
        end = _block_end(word, raw, bounds, start, _BLOCK)
        block = raw[start:end]
        powers, inverses = _power_tables(max(_BLOCK, len(block)))
        inside = word[block]
        edge = np.zeros(len(block) + 1, bool)
        edge[bounds[np.searchsorted(bounds, start):np.searchsorted(bounds, end, "right")] - start] = True
        edge[0] = edge[-1] = True
        if cut is not None:
            edge[1:-1] |= cut[0][block[:-1]] & cut[1][block[1:]]
        after_gap, before_gap = edge[:-1].copy(), edge[1:].copy()
        after_gap[1:] |= ~inside[:-1]
        before_gap[:-1] |= ~inside[1:]
        first, last = np.flatnonzero(inside & after_gap), np.flatnonzero(inside & before_gap)
        sums = np.zeros(len(block) + 1, _U)
        np.cumsum(values[block] * powers[:len(block)], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * inverses[first] + (last - first).astype(_U)))
        starts.append(first + start)
        ends.append(last + start + 1)
        start = end
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, _U), none, none, np.zeros(len(bounds), np.int64))
    begin = np.concatenate(starts)
    return Words(np.concatenate(hashes), begin, np.concatenate(ends), np.searchsorted(begin, bounds))


def hash_words(texts: pa.Array, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and the index of each row's first word (one more at the end)."""
    found = find_words(texts, word)
    return found.hashes, found.first


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words. The last ``width - 1`` words start none.

    Runs that cross from one row to the next are included; callers leave them out by row bounds.
    """
    if len(hashes) < width:
        return np.zeros(0, _U)
    total = np.zeros(len(hashes) - width + 1, _U)
    for i in range(width):
        total = (total + hashes[i:len(hashes) - width + 1 + i]) * _ODD
    return mix(total + _U(width))
