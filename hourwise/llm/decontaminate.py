"""Find benchmark items inside documents by SimHash fingerprints.

Both sides are cut into windows of five-word shingles. A window's fingerprint takes,
bit by bit, the majority of its shingles' hashes, so similar windows differ in few
bits. Four indexes, one per quarter of the fingerprint, return every item window
within ``RADIUS`` bits: fingerprints that differ in at most three bits agree in a
whole quarter. The candidates are then compared exactly, over the item's full length.

The window's size follows the item's: it is the largest of ``SIZES`` for which any
passage at 0.8 similarity or more holds one untouched document window. Up to a quarter
of such a passage can be new, if the shingles that it replaces weigh little. Item windows
start at every shingle, document windows only at every ``step``-th.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hourwise.llm.packs import bounded_batches
from hourwise.llm.words import shingle_hashes, split_words, word_hashes

WORDS = 5
# Shingles in a window, distance between document windows, and least shingles of an item.
SIZES = ((7, 2, 20), (3, 1, 3), (1, 1, 1))
RADIUS, QUARTERS = 3, 4
MAX_ITEMS = 500_000


def fingerprints(shingles: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each position; ``size`` is 1, 3 or 7.

    The bits of all shingles are counted in parallel: each plane holds one binary
    digit of 64 counters. For these sizes the top digit is the majority.
    """
    planes = [np.zeros(len(at), np.uint64) for _ in range(size.bit_length())]
    for k in range(size):
        carry = shingles[at + k]
        for i, plane in enumerate(planes):
            planes[i], carry = plane ^ carry, plane & carry
    return planes[-1]


def window_starts(bounds: np.ndarray, size: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """First shingle of each whole window inside each text, and the text's number."""
    counts = np.maximum((np.diff(bounds) - size) // step + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return bounds[text] + place * step, text


def plain(texts: pa.Array) -> pa.Array:
    """Lower-cased letters and digits, with one space for everything between them."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " ")


class ItemIndex:
    """Fingerprints of all item windows of one size, looked up by any equal quarter."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray, items: np.ndarray, size: int):
        starts, text = window_starts(bounds, size, 1)
        chosen = np.isin(text, items)
        self.item = text[chosen]
        self.offset = starts[chosen] - bounds[self.item]
        self.prints = fingerprints(shingles, starts[chosen], size)
        self.tables = []
        for q in range(QUARTERS):
            part = self._quarter(self.prints, q)
            order = np.argsort(part, kind="stable")
            self.tables.append((order, np.searchsorted(part[order], np.arange((1 << 16) + 1))))

    @staticmethod
    def _quarter(prints: np.ndarray, q: int) -> np.ndarray:
        return ((prints >> np.uint64(16 * q)) & np.uint64(0xFFFF)).astype(np.int64)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (given, stored) pair of fingerprints within the radius."""
        found = []
        for q, (order, cuts) in enumerate(self.tables):
            part = self._quarter(prints, q)
            count = cuts[part + 1] - cuts[part]
            given = np.flatnonzero(count)
            count, first = count[given], cuts[part[given]]
            at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            given, stored = np.repeat(given, count), order[at]
            close = np.bitwise_count(prints[given] ^ self.prints[stored]) <= RADIUS
            found.append(np.column_stack([given[close], stored[close]]))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pairs[:, 0], pairs[:, 1]


class Benchmark:
    """Shingles of all items with their weights, and the indexes of their windows."""

    def __init__(self, texts: list[str | None]):
        plain_texts = plain(pa.array(texts, pa.string()))
        words = split_words(plain_texts)
        self.shingles, self.bounds = shingle_hashes(word_hashes(words), words.bounds, WORDS)
        counts = np.diff(self.bounds)
        # Equal texts count as one holder, so that repeating an item changes no weight.
        same = pc.utf8_trim_whitespace(plain_texts).fill_null("").dictionary_encode().indices
        pairs = np.unique(np.column_stack([
            self.shingles, np.repeat(same.to_numpy(), counts).astype(np.uint64)]), axis=0)
        self.known, holders = np.unique(pairs[:, 0], return_counts=True)
        self.weights = 1.0 / holders
        self.indexes, rest = [], counts > 0
        for size, step, least in SIZES:
            items = np.flatnonzero(rest & (counts >= least))
            rest[items] = False
            if len(items):
                self.indexes.append(
                    (size, step, ItemIndex(self.shingles, self.bounds, items, size)))

    def weight(self, shingles: np.ndarray, unknown: float = 1.0) -> float:
        """Total weight: a shingle that k texts share counts 1 / k, one of no item ``unknown``."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return float(np.where(self.known[at] == shingles, self.weights[at], unknown).sum())

    def similarity(self, item: int, passage: np.ndarray) -> float:
        """Weight of the shared shingles over the weight of all.

        Shingles of no item weigh as much as the item's own do on average: a change
        then costs the same whether or not other items share the changed text.
        """
        own = np.unique(self.shingles[self.bounds[item]:self.bounds[item + 1]])
        passage = np.unique(passage)
        shared = self.weight(np.intersect1d(own, passage, assume_unique=True))
        total = self.weight(own)
        return shared / (total + self.weight(passage, total / len(own)) - shared)

    def matches(self, texts: pa.Array, least: float) -> list[tuple[int, int, int, float]]:
        """(text, item, first word, similarity) of every passage that reaches ``least``."""
        words = split_words(plain(texts))
        shingles, bounds = shingle_hashes(word_hashes(words), words.bounds, WORDS)
        out = []
        for size, step, index in self.indexes:
            starts, text = window_starts(bounds, size, step)
            given, stored = index.near(fingerprints(shingles, starts, size))
            places = np.unique(np.column_stack([
                text[given], index.item[stored],
                starts[given] - bounds[text[given]] - index.offset[stored]]), axis=0)
            for t, item, first in places.tolist():
                a = bounds[t] + max(first, 0)
                b = min(bounds[t] + first + self.bounds[item + 1] - self.bounds[item],
                        bounds[t + 1])
                score = self.similarity(item, shingles[a:b])
                if score >= least:
                    out.append((t, item, max(first, 0), score))
        return out


def find_items(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str,
               item_text: str, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` that repeat a benchmark item.

    Returns ``key``, ``item``, ``first_word`` (from 0) and ``similarity``, the shared
    weight over all weight of both sides' shingles, for each passage as long as the
    item that reaches ``similarity``. Words are runs of letters and digits in any
    case, so shouting or added punctuation hides nothing. Null and blank texts match nothing on either side; items of fewer than
    five words match only texts that consist of them. Repeated rows match each
    for themselves. Every task holds the benchmark, so it may have ``MAX_ITEMS`` items.
    """
    bounded_batches(docs.sparkSession)
    rows = items.select(F.col(item_key).alias("id"), F.col(item_text).alias("text")).limit(
        MAX_ITEMS + 1).collect()
    if len(rows) > MAX_ITEMS:
        raise ValueError(f"more than {MAX_ITEMS} benchmark items; search for them in parts")
    ids = [r.id for r in rows]
    bench = docs.sparkSession.sparkContext.broadcast(Benchmark([r.text for r in rows]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = bench.value.matches(batch["text"], similarity)
            text, item, first, score = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(text, pa.int64())),
                 pa.array([ids[i] for i in item], item_type), pa.array(first, pa.int64()),
                 pa.array(score, pa.float64())], ["key", "item", "first_word", "similarity"])

    item_type = to_arrow_type(items.schema[item_key].dataType)
    kinds = [docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()]
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kinds[0]}, item {kinds[1]}, first_word bigint, similarity double")
            .withColumnRenamed("key", key))
