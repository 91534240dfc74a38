"""Whole texts as numpy arrays: word spans, word hashes and word shingles of many texts at once.

A task receives Arrow batches of texts. The helpers here cut a batch into slices of about a
megabyte, see each slice as one byte array and hash every word in a few vectorised passes, so the
memory a task needs does not grow with the number of texts. A word is a run of bytes above the
ASCII blanks; callers lower-case texts beforehand where case must not matter. In scripts that write no
blanks between words every character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets between them; NULL is empty."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def portions(batches: Iterator[pa.RecordBatch], column: int, limit: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts of about ``limit`` bytes of text, so results stay small too."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        offsets = np.concatenate(([0], np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)))
        for first, last in slices(offsets, limit):
            yield batch.slice(first, last - first)


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes each; a longer text has a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * _STEP
    values = values ^ (values >> np.uint64(29))
    values = values * _BASE
    return values ^ (values >> np.uint64(32))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more at the end)."""
    return spans(data, data > 32, offsets)


def standing_alone(data: np.ndarray) -> np.ndarray:
    """Where the characters of scripts without blanks begin, all of three bytes in UTF-8.

    These are Chinese and Japanese (U+3000 to U+9FFF), Thai and Lao (U+0E00 to U+0EFF), Burmese (U+1000 to
    U+109F) and Khmer (U+1780 to U+17FF).
    """
    alone = (data >= 0xE3) & (data <= 0xE9)
    other = np.flatnonzero((data[:-1] == 0xE0) | (data[:-1] == 0xE1))
    if len(other):
        lead, second = data[other], data[other + 1]
        alone[other] = np.where(lead == 0xE0, (second >= 0xB8) & (second <= 0xBB),
                                (second >= 0x80) & (second <= 0x82) | (second == 0x9E) | (second == 0x9F))
    return alone


def spans(data: np.ndarray, inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_spans`` where ``inside`` tells which bytes belong to words."""
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[lasts] = inside[lasts]
    alone = np.flatnonzero(standing_alone(data))
    if len(alone):
        cuts = np.concatenate((alone, alone + 3))
        cuts = cuts[cuts < len(data)]
        cuts = cuts[inside[cuts]]
        starts[cuts] = True
        before = cuts[cuts > 0] - 1
        ends[before[inside[before]]] = True
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, inside: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data), dtype=np.int64)
    word = np.zeros(len(data), np.int64)
    word[begin[1:]] = np.diff(begin)
    within = place - begin[0] - np.cumsum(word)
    longest = int((end - begin).max())
    powers = np.cumprod(np.full(longest + 1, _BASE, np.uint64))
    inside = data > 32 if inside is None else inside
    values = np.where(inside, _BYTE_CODES[data] * powers[np.clip(within, 0, longest)], np.uint64(0))
    return mix(np.add.reduceat(values, begin))


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs begin (one more at the end).

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    text = np.repeat(np.arange(len(counts)), runs)
    at = first[:-1][text] + np.arange(begin[-1]) - begin[:-1][text]
    last = first[1:][text]
    total = np.zeros(len(at), np.uint64)
    for step in range(size):
        there = at + step
        word = np.where(there < last, words[np.minimum(there, len(words) - 1)] if len(words) else 0, np.uint64(0))
        total = total * _STEP + word.astype(np.uint64)
    return mix(total), begin


def shingle_runs(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``shingle_hashes`` of all texts, a slice at a time."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        part, inner = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        begin, end, first_word = word_spans(part, inner)
        yield shingle_hashes(word_hashes(part, begin, end), first_word, words)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The ascending distinct shingle hashes of each text."""
    for hashes, runs in shingle_runs(texts, words):
        for a, b in zip(runs, runs[1:]):
            yield np.unique(hashes[a:b])


def set_digest(shingles: np.ndarray) -> bytes:
    """A digest that only equal shingle sets share."""
    return np.array([len(shingles), shingles.sum(), np.bitwise_xor.reduce(mix(shingles))], np.uint64).tobytes()
