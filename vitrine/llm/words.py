"""Words of texts, as Spark columns and as hash arrays inside tasks.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z. In UTF-8 every byte of a non-ASCII character is 0x80 or more, so the
array form can work on raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True

#: An odd multiplier has an inverse modulo 2**64, so a word's hash does not depend on where it stands.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 1 << 20


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def ascii_lower_word(word: Column) -> Column:
    """The same for a single word: most have no capitals, and are told apart faster than rewritten."""
    return F.when(F.lower(word) == word, word).otherwise(ascii_lower(word))


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), F.lit(0))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 2 << 20, most_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds ``most_rows`` and ``most_bytes`` of text, or one longer text."""
    lengths = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), start + most_rows, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and bounds: text i has hashes[bounds[i]:bounds[i + 1]].

    Long buffers are hashed in steps cut between words, so memory beyond
    the result stays at a few megabytes.
    """
    data, offsets = text_bytes(texts)
    hashes, places, at = [], [], 0
    up = down = np.zeros(0, np.uint64)
    while at < len(data):
        end = min(at + _STEP, len(data))
        while end < len(data) and _IS_WORD[data[end - 1]]:
            gaps = np.flatnonzero(~_IS_WORD[data[end : end + 4096]])
            end = end + int(gaps[0]) + 1 if len(gaps) else min(end + 4096, len(data))
        part = data[at:end]
        inside = _IS_WORD[part]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        firsts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        starts[firsts] = inside[firsts]
        begin = np.flatnonzero(starts)
        if len(begin):
            if len(up) < len(part):
                up, down = _powers(len(part), _BASE), _powers(len(part), _INVERSE)
            values = np.where(inside, _FOLD[part], 0).astype(np.uint64) * up[: len(part)]
            hashes.append(mix(np.add.reduceat(values, begin) * down[begin]))
            places.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n consecutive words from each position on; texts are not kept apart."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j, weight in enumerate(_powers(n + 1, _BASE)[1:]):
        total += hashes[j : j + count] * weight
    return mix(total)
