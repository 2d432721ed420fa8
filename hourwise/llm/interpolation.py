"""Language-model scores by deleted interpolation.

A word's probability mixes three estimates: its share after the word before it,
its share of all words, and an even share of the vocabulary. How far the longer
context is trusted depends on how often that context was seen, so each bucket of
context frequency has its own mixture weights. They are learned by
expectation-maximisation on held-out counts: every training text is scored with
its own counts deleted from the corpus counts.

All counts cover the whole training part. They live in key-sharded tables and
reach the texts through packs (see ``packs``); only a histogram of estimates,
whose size is fixed, reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm import packs
from hourwise.llm.words import mix, split_words, word_hashes
from hourwise.operators.sizing import stored

END = np.uint64(0x51ED270B27B4F3CF)   # stands for the end of a text
WORDS, PAIRS = 0, 1                   # key spaces
BUCKETS = 48                          # by the power of two of the context's count
GRID = 24                             # cells per estimate, two per power of ten
SCORES = ("n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


def _tokens(table: pa.Table, pair_mask: np.uint64):
    """Word key, preceding word's pair key and text number of every token; a text ends in END."""
    words = split_words(table["text"], lower=True)
    texts = len(words.bounds) - 1
    ends = words.bounds[1:] + np.arange(texts)
    token = np.full(len(words.starts) + texts, END)
    inside = np.ones(len(token), bool)
    inside[ends] = False
    token[inside] = word_hashes(words)
    before = np.concatenate([[END], token[:-1]]) if len(token) else token
    pair = mix(before * np.uint64(0x9E3779B97F4A7C15) ^ token) & pair_mask
    return token, before, pair, np.repeat(np.arange(texts), np.diff(words.bounds) + 1)


def _merge_counts(space: int, keys: list[np.ndarray], facts: list[np.ndarray]):
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate([f[:, 0] for f in facts]), len(distinct))
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    tally = [int((totals > 0).sum()), int(totals.sum())] if space == WORDS else [0, 0]
    return np.split(totals[place].astype(np.int64), cuts), tally


def _own_counts(place: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often the token's own text holds the same key."""
    _, inverse, counts = np.unique(place * (int(text.max(initial=0)) + 1) + text,
                                   return_inverse=True, return_counts=True)
    return counts[inverse]


def _looked_up(table: pa.Table, answers: dict[int, np.ndarray], mask: np.uint64):
    """Corpus counts of each token's word, context and pair, with their places among the keys."""
    token, before, pair, text = _tokens(table, mask)
    words, at_word = np.unique(token, return_inverse=True)
    _, at_pair = np.unique(pair, return_inverse=True)
    at_before = np.searchsorted(words, before)
    return (answers[WORDS][at_word], answers[WORDS][at_before], answers[PAIRS][at_pair],
            at_word, at_before, at_pair, text)


def learn_weights(cells: list[tuple[int, float, float, float]], even: float,
                  rounds: int = 60) -> np.ndarray:
    """Mixture weights per context bucket: (pair, word, even share), by EM.

    ``cells`` hold a bucket, a number of held-out tokens and their mean pair and
    word estimates; ``even`` is the even share of the vocabulary.
    """
    weights = np.tile([0.0, 0.9, 0.1], (BUCKETS, 1))
    if not cells:
        return weights
    bucket = np.array([c[0] for c in cells])
    n = np.array([c[1] for c in cells])
    parts = np.column_stack([[c[2] for c in cells], [c[3] for c in cells],
                             np.full(len(cells), even)])
    weights[np.unique(bucket)] = 1 / 3
    weights[0] = [0.0, 0.5, 0.5]      # an unseen context has no pair estimate
    for _ in range(rounds):
        share = weights[bucket] * parts
        share *= (n / share.sum(1))[:, None]
        for b in np.unique(bucket):
            # One token of each kind keeps every weight above zero.
            got = share[bucket == b].sum(0) + [b > 0, 1, 1]
            weights[b] = got / got.sum()
    return weights


def score_texts(docs: DataFrame, key: str, text: str, training: str) -> DataFrame:
    """Score every text with a model of those whose ``training`` column is true.

    Returns ``key``, ``held_out`` and the columns of ``SCORES``. Words are split at
    ASCII white space with A-Z lower-cased, and each text ends in one more token.
    ``base_score`` is the add-one unigram score, ``score`` that of the mixture, both
    in log10. A null text is empty and still has its end token; a null ``training``
    is false; repeated rows are scored and counted each for themselves. Without any
    training text every token gets the even share.
    """
    stock = packs.pack(docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"),
        F.coalesce(F.col(training), F.lit(False)).alias("training")), "texts")
    shards = packs.shard_count(stock)
    mask = packs.short_keys(shards)

    def questions(table: pa.Table):
        token, _, pair, owner = _tokens(table, mask)
        counted = table["training"].to_numpy()[owner].astype(np.float64)
        for space, keys in ((WORDS, token), (PAIRS, pair)):
            distinct, place = np.unique(keys, return_inverse=True)
            yield space, distinct, np.bincount(
                place, counted, len(distinct)).astype(np.int64)[:, None]

    answers = packs.answer(packs.ask(stock, questions, shards), _merge_counts, shards)
    ready = stored(packs.answered_packs(stock, answers), "scored-packs")
    total = (ready.select(F.explode("answers").alias("a")).where("a.tally is not null")
                  .agg(F.sum(F.col("a.tally")[0]), F.sum(F.col("a.tally")[1])).first())
    types, tokens = int(total[0] or 0), int(total[1] or 0)
    even = 1.0 / (types + 1)

    def estimates(table: pa.Table, answers: dict[int, np.ndarray]) -> pa.Table:
        """Sum held-out tokens into cells of like context count and like estimates."""
        word, context, pair, at_word, at_before, at_pair, owner = _looked_up(table, answers, mask)
        own = table["training"].to_numpy()[owner]
        # A context occurs as often in its text as it occurs as a word there.
        local = owner * len(answers[WORDS])
        seen, counts = np.unique(local + at_word, return_counts=True)
        word = word - counts[np.searchsorted(seen, local + at_word)]
        context = context - counts[np.searchsorted(seen, local + at_before)]
        pair = pair - _own_counts(at_pair, owner)
        word, context, pair = word[own], context[own], pair[own]
        p_pair = np.where(context > 0, pair / np.maximum(context, 1), 0.0)
        p_word = word / max(tokens, 1)
        bucket = np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)
        cell = bucket
        for p in (p_pair, p_word):
            rank = np.where(p > 0, 1 + np.minimum(-2 * np.log10(np.maximum(p, 1e-300)), GRID - 2), 0)
            cell = cell * GRID + rank.astype(np.int64)
        distinct, place = np.unique(cell, return_inverse=True)
        return pa.table({"cell": distinct, "n": np.bincount(place, minlength=len(distinct)) * 1.0,
                         "p_pair": np.bincount(place, p_pair, len(distinct)),
                         "p_word": np.bincount(place, p_word, len(distinct))})

    cells = (packs.map_packs(ready, estimates,
                             "cell bigint, n double, p_pair double, p_word double")
                  .groupBy("cell").agg(F.sum("n"), F.sum("p_pair"), F.sum("p_word")).collect())
    weights = learn_weights([(r[0] // GRID ** 2, r[1], r[2] / r[1], r[3] / r[1]) for r in cells],
                            even)

    def scores(table: pa.Table, answers: dict[int, np.ndarray]) -> pa.Table:
        word, context, pair, *_, owner = _looked_up(table, answers, mask)
        w = weights[np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)]
        p = (w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(tokens, 1)
             + w[:, 2] * even)
        base = np.log10((word + 1) / (tokens + types + 1))
        n = table.num_rows
        return pa.table({
            "key": table["key"], "held_out": pc.invert(table["training"]),
            "n_tokens": np.bincount(owner, minlength=n),
            "n_known": np.bincount(owner, word > 0, n).astype(np.int64),
            "train_tokens": np.full(n, tokens),
            "base_score": np.bincount(owner, base, n), "score": np.bincount(owner, np.log10(p), n)})

    kind = docs.schema[key].dataType.simpleString()
    return packs.map_packs(ready, scores, f"key {kind}, held_out boolean, {SCORES}"
                           ).withColumnRenamed("key", key)
