"""Drop lines that other documents repeat, keeping each in its first document.

Every distinct line hash of a key range goes into a minimal perfect hash, which
numbers the hashes without storing them. The numbers index compact arrays: a short
fingerprint, a saturating count of documents and the smallest document id. The
packs of documents probe these arrays (see ``packs``); no row per line is joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm import packs
from hourwise.llm.words import code_points, hash_spans, mix, split_words

LINES = 0
UNIQUE, FIRST_HERE, REPEATED = 0, 1, 2
COUNTS = "n_lines bigint, n_dropped bigint"


class PerfectHash:
    """Number n distinct 64-bit keys from 0 to n - 1 in about three bits a key.

    Keys are thrown at a bit array; those that land alone keep their bit, the
    others go on to the next, smaller array. A key's number is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray, slack: float = 2.0):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        base = 0
        while len(keys):
            size = -(-int(slack * len(keys) + 64) // 64) * 64
            at = self._slot(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            ranks = np.concatenate([[0], np.cumsum(alone.reshape(-1, 64).sum(1))[:-1]]) + base
            self.levels.append((np.packbits(alone, bitorder="little"), ranks.astype(np.int64)))
            base += int(alone.sum())
            keys = keys[~alone[at]]
        self.size = base

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ np.uint64(0xA0761D6478BD642F * (level + 1) % (1 << 64)))
                % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys that meet no bit. Others need a fingerprint check."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self.levels):
            at = self._slot(keys[left], level, len(bits) * 8)
            hit = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            found, place = at[hit], left[hit]
            word = bits.view("<u8")[found >> 6]
            below = word & ((np.uint64(1) << (found & 63).astype(np.uint64)) - np.uint64(1))
            out[place] = ranks[found >> 6] + np.bitwise_count(below)
            left = left[~hit]
        return out


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


class LineIndex:
    """Fingerprint, document count (up to 255) and first document of each line of a shard."""

    def __init__(self, keys: np.ndarray, docs: np.ndarray, first: np.ndarray, last: np.ndarray):
        distinct, place = np.unique(keys, return_inverse=True)
        self.number = PerfectHash(distinct)
        slot = self.number(distinct)
        self.prints = np.empty(len(distinct), np.uint32)
        self.prints[slot] = fingerprint(distinct)
        at = slot[place]
        self.first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(self.first, at, first)
        end = np.full(len(distinct), np.iinfo(np.int64).min)
        np.maximum.at(end, at, last)
        counts = np.bincount(at, docs, len(distinct))
        # Rows that share one id are one document, wherever they lie.
        self.counts = np.where(self.first == end, 1, np.minimum(counts, 255)).astype(np.uint8)

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold each line and the first of them; 0 documents for unknown lines."""
        at = self.number(keys)
        known = (at >= 0) & (self.prints[at] == fingerprint(keys))
        return np.where(known, self.counts[at], 0), self.first[at]


def _lines(table: pa.Table, min_chars: int):
    """Byte span, text number and key of every line; short lines have no key (``long`` false)."""
    words = split_words(table["text"], lower=True)
    feeds = np.flatnonzero(words.data == 10)
    # A text's lines start where it starts and after each of its line feeds.
    starts = np.concatenate([words.offsets[:-1], feeds + 1])
    owner = np.concatenate([np.arange(len(words.offsets) - 1),
                            np.searchsorted(words.offsets, feeds, "right") - 1])
    order = np.lexsort((owner, starts))
    starts, owner = starts[order], owner[order]
    new_text = np.diff(owner, append=-1) != 0
    ends = np.where(new_text, words.offsets[owner + 1], np.append(starts[1:], 0) - 1)
    a, b = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = b > a
    key_start, key_end = starts.copy(), starts.copy()
    key_start[full], key_end[full] = words.starts[a[full]], words.ends[b[full] - 1]
    points = code_points(words.data)
    long = points[key_end] - points[key_start] >= min_chars
    keys = np.zeros(len(starts), np.uint64)
    keys[long] = hash_spans(words.data, key_start[long], key_end[long])
    return starts, ends, owner, long, keys


def dedup_lines(docs: DataFrame, key: str, text: str, min_chars: int = 10) -> DataFrame:
    """Remove from every text the lines that an earlier document holds.

    Lines end at a line feed. Two lines are equal when they are after stripping
    ASCII white space at both ends and folding A-Z. A line of at least ``min_chars``
    code points that two or more documents hold stays only in the one with the
    smallest ``key``, with all its repeats there. Kept lines are joined as they were.

    Returns all columns of ``docs`` with the new text, plus ``n_lines`` and
    ``n_dropped`` (replacing columns of these names). A null or empty text is one
    empty line and comes back as it was. Rows with the same ``key`` are one
    document. Rows with a null ``key`` pass unchanged and make no other line a repeat.
    """
    docs = docs.drop("n_lines", "n_dropped")
    columns = docs.columns
    at_key, at_text = columns.index(key), columns.index(text)
    stock = packs.pack(docs, "lines")

    def view(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        ids = table.column(at_key).cast(pa.int64())
        return (pa.table({"text": table.column(at_text)}), ids.fill_null(0).to_numpy(),
                ids.is_valid().to_numpy())

    def local_lines(table: pa.Table):
        """Distinct long lines of the pack with their documents, and each line's place there."""
        texts, ids, named = view(table)
        starts, ends, owner, long, keys = _lines(texts, min_chars)
        long &= named[owner]
        distinct, place = np.unique(keys[long], return_inverse=True)
        doc = ids[owner[long]]
        order = np.lexsort((doc, place))
        p, d = place[order], doc[order]
        new = np.ones(len(p), bool)
        new[1:] = (p[1:] != p[:-1]) | (d[1:] != d[:-1])
        cut = np.searchsorted(p, np.arange(len(distinct) + 1))
        facts = np.column_stack([np.bincount(p[new], minlength=len(distinct)),
                                 d[cut[:-1]], d[cut[1:] - 1]]).astype(np.int64)
        return starts, ends, owner, long, place, doc, distinct, facts

    def questions(table: pa.Table):
        *_, distinct, facts = local_lines(table)
        yield LINES, distinct, facts

    def verdicts(space: int, keys: list[np.ndarray], facts: list[np.ndarray]):
        every = np.concatenate(facts)
        index = LineIndex(np.concatenate(keys), *every.T)
        out = []
        for k, f in zip(keys, facts):
            docs_with, first = index.probe(k)
            out.append(np.where(docs_with < 2, UNIQUE, np.where(first == f[:, 1], FIRST_HERE,
                                                                REPEATED)))
        return out, []

    def rewrite(table: pa.Table, answers: dict[int, np.ndarray]) -> pa.Table:
        starts, ends, owner, long, place, doc, _, facts = local_lines(table)
        verdict = answers.get(LINES, np.zeros(0, np.int64))[place]
        drop = np.zeros(len(starts), bool)
        drop[long] = (verdict == REPEATED) | ((verdict == FIRST_HERE) & (doc != facts[place, 1]))
        n = table.num_rows
        dropped = np.bincount(owner, drop, n).astype(np.int64)
        first = np.searchsorted(owner, np.arange(n + 1))
        texts = table.column(at_text).to_pylist()
        for i in np.flatnonzero(dropped):
            kept = ~drop[first[i]:first[i + 1]]
            texts[i] = "\n".join(x for x, keep in zip(texts[i].split("\n"), kept) if keep)
        out = table.set_column(at_text, columns[at_text], pa.array(texts, pa.string()))
        return (out.append_column("n_lines", pa.array(np.diff(first).astype(np.int64)))
                   .append_column("n_dropped", pa.array(dropped)))

    shards = packs.shard_count(stock)
    answers = packs.answer(packs.ask(stock, questions, shards), verdicts, shards)
    schema = docs.withColumns({"n_lines": F.lit(0).cast("bigint"),
                               "n_dropped": F.lit(0).cast("bigint")}).schema
    return packs.map_packs(packs.answered_packs(stock, answers), rewrite, schema)
