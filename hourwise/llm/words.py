"""Words of many texts at once, as arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``). Working on the shared byte buffer of an Arrow column
avoids one Python object per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Byte masks that keep the first k bytes of a little-endian 8-byte piece.
KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    data: np.ndarray      # UTF-8 bytes of all texts, end to end (lower-cased if asked)
    offsets: np.ndarray   # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray    # byte position of each word
    ends: np.ndarray
    bounds: np.ndarray    # text i has words bounds[i] .. bounds[i + 1] - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` folds A-Z only."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes of all spans at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    pieces = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    rows, at = np.flatnonzero(left > 0), starts
    at, left = starts[rows], left[rows]
    while len(rows):
        out[rows] = mix(out[rows] ^ (pieces[at] & KEEP[np.minimum(left, 8)]))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


def word_hashes(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.starts, words.ends)


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, with new text bounds.

    A text with fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    new = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(new[-1]) - new[text] + bounds[text]
    length = np.minimum(counts, size)[text]
    out = mix(length.astype(np.uint64))
    for k in range(size):
        live = slice(None) if not len(length) or length.min() > k else np.flatnonzero(length > k)
        out[live] = mix(out[live] ^ hashes[at[live] + k])
    return out, new


def code_points(data: np.ndarray) -> np.ndarray:
    """Running count of code points: entry i counts those starting before byte i."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
