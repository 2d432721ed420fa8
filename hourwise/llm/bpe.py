"""Byte-pair encoding and decoding with a public vocabulary, in numpy.

The distinct words of a batch of texts are encoded together. Their symbols lie in
one flat array. Each round looks up all neighbouring pairs by binary search among
the sorted pair keys of the merge table and applies each word's lowest-ranked merge
at all its places. The number of rounds follows the longest merge chain of a word,
not the number of words. A very long word would need very many rounds, so its merges
come one by one from a heap.

The vocabulary is a ``tokenizers`` JSON file of a word-based model: NFC, white space
runs as one space, lower case, words by a pattern, bytes as printable characters,
and a suffix on each word's last symbol.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from hourwise.llm.packs import bounded_batches

KNOWN_WORDS = 500_000       # distinct words a task keeps encoded before it starts afresh
LONG_WORD = 1000            # bytes from which a word is merged by itself
NONE = np.int64(1 << 62)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for characters from 256 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Vocabulary:
    """Symbols, merges and patterns of one vocabulary file, ready for batches of texts."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {**{i: t for t, i in ids.items()}, **{i: t for t, i in special.items()}}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(split["pattern"]["Regex"])
        self.content, self.pattern, self.assigned = content, split["pattern"]["Regex"], set()
        chars = byte_characters()
        self.inner = np.array([ids.get(c, -1) for c in chars])
        self.last = np.array([ids.get(c + suffix, -1) for c in chars])
        self.width = len(names) + 1
        # Short keys search faster; they hold any pair of a vocabulary below 65,536 symbols.
        self.key_type = np.uint32 if self.width < 1 << 16 else np.int64
        left, right, made = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]).T
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks, self.made = keys[order].astype(self.key_type), order, made[order]

    def split(self, text: str) -> list[str]:
        """The words of a text, and special tokens as they stand."""
        if self.cut is None or "<|" not in text:
            return self._split(text)
        out = []
        for part in self.cut.split(text):
            out.extend([part] if part in self.special else self._split(part))
        return out

    @cached_property
    def newest(self):
        """Normalizer and splitter with the Unicode version of the tokenizers library."""
        return (Tokenizer.from_str(self.content).normalizer,
                pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True))

    def _split(self, text: str) -> list[str]:
        if not text.isascii():
            new = set(text) - self.assigned
            unassigned = {c for c in new if unicodedata.category(c) == "Cn"}
            self.assigned |= new - unassigned
            if unassigned:
                # Unicode versions differ only on characters that the older one does not know.
                normalizer, splitter = self.newest
                return [w for w, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]
            # Lower-casing goes character by character: no special form of sigma at word ends.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words.findall(text.lower())

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words, end to end, and the bounds of each word's ids."""
        raw = [w.encode("utf-8") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        if len(data):
            symbols[np.cumsum(sizes) - 1] = self.last[data[np.cumsum(sizes) - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        word, symbols = word[symbols >= 0], symbols[symbols >= 0]
        done_words, done_symbols = [], []
        for i in np.flatnonzero(sizes >= LONG_WORD):
            a, b = np.searchsorted(word, [i, i + 1])
            done_symbols.append(self.merge_long(symbols[a:b]))
            done_words.append(np.full(len(done_symbols[-1]), i))
        short = sizes[word] < LONG_WORD
        word, symbols = word[short], symbols[short]
        while len(symbols):
            keys = (symbols[:-1] * self.width + symbols[1:]).astype(self.key_type)
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = (self.pairs[at] == keys) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], NONE), NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(rank, first)
            counts = np.diff(np.append(first, len(word)))
            finished = np.repeat(least == NONE, counts)
            merge = (rank == np.repeat(least, counts)) & ~finished
            # In a run of equal symbols every other pair merges, from the left.
            place = np.arange(len(merge))
            start = merge & ~np.append(False, merge[:-1])
            merge &= (place - np.maximum.accumulate(np.where(start, place, 0))) % 2 == 0
            chosen = np.flatnonzero(merge)
            symbols[chosen] = self.made[at[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            done_words.append(word[finished])
            done_symbols.append(symbols[finished])
            keep &= ~finished
            word, symbols = word[keep], symbols[keep]
        if not done_words:
            return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(len(words) + 1))


    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Rank and result of the merge of each pair key."""
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.made.tolist())))

    def merge_long(self, word: np.ndarray) -> np.ndarray:
        """Token ids of one word; a heap names its next merge, by rank and then from the left."""
        symbols, end = word.tolist(), len(word)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))

        def merge_at(place: int) -> tuple[int, int] | None:
            if place < 0 or symbols[place] < 0 or after[place] == end:
                return None
            return self.merges.get(symbols[place] * self.width + symbols[after[place]])

        waiting = [(m[0], place) for place in range(end) if (m := merge_at(place))]
        heapify(waiting)
        while waiting:
            rank, place = heappop(waiting)
            merge = merge_at(place)
            if merge is None or merge[0] != rank:       # a neighbour has merged since
                continue
            gone = after[place]
            symbols[place], symbols[gone] = merge[1], -1
            after[place] = after[gone]
            if after[place] < end:
                before[after[place]] = place
            for changed in (before[place], place):
                if merge := merge_at(changed):
                    heappush(waiting, (merge[0], changed))
        return np.array([s for s in symbols if s >= 0], np.int64)


class _Numbering(dict):
    """Numbers words in the order they first come."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbering()
        self.ids, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        known = len(self.numbers)
        found = [list(map(self.numbers.__getitem__, self.vocabulary.split(t or ""))) for t in texts]
        new = list(self.numbers)[known:]
        ids, bounds = self.vocabulary.encode_words(new)
        for i, w in enumerate(new):
            if w in self.vocabulary.special:      # one symbol, whatever its letters would give
                ids = np.concatenate([ids[:bounds[i]], [self.vocabulary.special[w]],
                                      ids[bounds[i + 1]:]])
                bounds = np.where(np.arange(len(bounds)) > i,
                                  bounds + 1 - (bounds[i + 1] - bounds[i]), bounds)
        self.bounds = np.concatenate([self.bounds, bounds[1:] + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        words = np.fromiter(chain.from_iterable(found), np.int64, sum(map(len, found)))
        count = self.bounds[words + 1] - self.bounds[words]
        ends = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(ends[-1]) + np.repeat(self.bounds[words] - ends[:-1], count)
        texts_end = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(ends[texts_end].astype(np.int32)),
                                        pa.array(self.ids[at].astype(np.int32)))


def encode_texts(docs: DataFrame, text: str, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as an array column, replacing one of that name.

    ``vocabulary`` is the content of the vocabulary file. A null or blank text has
    no tokens. Bytes without a symbol in the vocabulary are skipped. Special tokens
    written out in a text become their own ids.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.drop(ids)
    place = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(shared.value))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, encoder.encode(batch.column(place).to_pylist())],
                [*batch.schema.names, ids])

    schema = docs.withColumn(ids, F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(run, schema)


def decode_texts(docs: DataFrame, ids: str, vocabulary: str, text: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids, replacing a column of that name.

    The vocabulary has no decoder, so its symbols are written as they are, one space
    between them. Null arrays give empty texts; ids outside the vocabulary fail.
    """
    docs = docs.drop(text)
    place = docs.columns.index(ids)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Vocabulary(shared.value).names
        for batch in batches:
            lists = batch.column(place)
            symbols = pa.ListArray.from_arrays(
                pc.subtract(lists.offsets, lists.offsets[0]), names.take(lists.flatten()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.binary_join(symbols, " ")], [*batch.schema.names, text])

    docs = docs.withColumn(ids, F.coalesce(F.col(ids), F.array().cast("array<int>")))
    return docs.mapInArrow(run, docs.withColumn(text, F.lit("")).schema)
