"""Reject texts on which a public tokenizer behaves unlike on others of their language.

Four measures say how well a vocabulary fits a text: characters per token, the share
of tokens that spell out single bytes, the share of tokens without a letter or digit, and
the entropy of the tokens used. Noise, markup and text in another language than stated
shift them. Each is judged by its distance from the median of the text's language; texts
of few tokens scatter more, so distances of the first three grow with the square root of
the length, and entropy is compared among texts of like length. The medians cover all
texts that pass the basic rules. A language with few texts is judged by its script, and a
script with few texts by all texts, so that a text is never its own measure.

Noise often shifts several measures a little rather than one a lot. Short tokens, a poor
vocabulary and many marks therefore count together, as one distance.

The basic rules come first: enough words, and not mostly repeated phrases.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.packs import bounded_batches
from hourwise.llm.words import (Words, code_points, hash_spans, shingle_hashes, split_words,
                                word_hashes)
from hourwise.operators.sizing import small_side, stored

MIN_WORDS = 50
MAX_REPEATED = 50           # hundredths of the words
# Greatest distance in robust standard deviations. Three independent normal measures lie
# farther out together in one of a million clean texts (chi-square, three degrees).
WIDTH = 5.54
# Least deviation of each measure, for languages whose texts hardly differ.
LEAST_SPREAD = {"chars_per_token": 0.5, "byte_share": 0.1, "mark_share": 0.1,
                "entropy": 0.05}
LEAST_TEXTS = 30            # texts that a language or script needs to be judged by its own
# First and last UTF-8 lead byte of the letters of each script beyond ASCII.
SCRIPTS = {"latin": (0xC3, 0xCA), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4),
           "hebrew": (0xD6, 0xD7), "arabic": (0xD8, 0xDB), "brahmic": (0xE0, 0xE0),
           "east asian": (0xE3, 0xED)}
SCRIPT_OF_BYTE = np.zeros(256, np.int64)
for _number, (_first, _last) in enumerate(SCRIPTS.values(), 1):
    SCRIPT_OF_BYTE[_first:_last + 1] = _number
SCRIPT_OF_BYTE[list(string.ascii_letters.encode())] = 1        # latin
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
FITS = ("chars_per_token", "byte_share", "entropy")
MEASURES = (*FITS, "mark_share")


def is_mark(piece: str) -> bool:
    """Whether a vocabulary entry consists of punctuation and symbols only."""
    piece = piece.replace("\u2581", "")          # stands for the space before a word
    return piece != "" and all(unicodedata.category(c)[0] in "PS" for c in piece)


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key, whether its text holds it more than once, and whether it did before."""
    order = np.lexsort((np.arange(len(keys)), keys, owner))
    same = np.zeros(len(keys) + 1, bool)
    k, o = keys[order], owner[order]
    same[1:-1] = (k[1:] == k[:-1]) & (o[1:] == o[:-1])
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order], again[order] = same[:-1] | same[1:], same[:-1]
    return twice, again


def basic_counts(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of the basic rules for each text."""
    texts = len(words.offsets) - 1
    n_words = np.diff(words.bounds)
    owner = np.repeat(np.arange(texts), n_words)
    points = code_points(words.data)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[words.data])])

    feeds = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.offsets[:-1][np.diff(words.offsets) > 0], feeds + 1]))
    starts = np.unique(starts[starts < len(words.data)])
    ends = np.append(starts[1:], len(words.data))
    ends = ends - (words.data[ends - 1] == 10) if len(ends) else ends
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    line_owner = np.searchsorted(words.offsets, starts[full], "right") - 1
    _, again = _repeats(hash_spans(words.data, starts[full], ends[full]), line_owner)

    threes, bounds = shingle_hashes(hashes, words.bounds, 3)
    three_owner = np.repeat(np.arange(texts), np.diff(bounds))
    twice, _ = _repeats(threes, three_owner)
    at = (np.arange(len(threes)) - bounds[three_owner] + words.bounds[three_owner])[twice]
    repeated = np.zeros(len(hashes) + 2, bool)
    for k in range(3):
        repeated[at + k] = True
    return {
        "n_words": n_words,
        "word_chars": np.bincount(owner, points[words.ends] - points[words.starts], texts),
        "n_symbols": np.diff(symbols[words.offsets]),
        "n_dup_lines": np.bincount(line_owner, again, texts),
        "n_repeat_words": np.bincount(owner, repeated[:len(hashes)], texts),
    }


def token_fit(words: Words, hashes: np.ndarray, chars: np.ndarray,
              model: sentencepiece.SentencePieceProcessor, is_byte: np.ndarray,
              marks: np.ndarray) -> dict[str, np.ndarray]:
    """Token count and the four measures of each text; each distinct word is tokenized once."""
    texts = len(words.offsets) - 1
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    distinct = [words.data[a:b].tobytes().decode("utf-8", "replace")
                for a, b in zip(words.starts[first], words.ends[first])]
    found = model.encode(distinct, num_threads=1) if distinct else []
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter((i for f in found for i in f), np.int64, int(sizes.sum()))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    count = sizes[place]
    at = np.arange(count.sum()) + np.repeat(bounds[place] - np.cumsum(count) + count, count)
    owner = np.repeat(np.repeat(np.arange(texts), np.diff(words.bounds)), count)
    tokens = ids[at]
    n = np.bincount(owner, minlength=texts)
    keys = np.sort(owner * len(is_byte) + tokens)
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    times = np.diff(np.append(cuts, len(keys)))
    text = keys[cuts] // len(is_byte)
    spread = np.bincount(text, times * np.log2(times), texts)
    some = np.maximum(n, 1)
    return {"n_tokens": n, "chars_per_token": chars / some,
            "byte_share": np.bincount(owner, is_byte[tokens], texts) / some,
            "mark_share": np.bincount(owner, marks[tokens], texts) / some,
            "entropy": np.log2(some) - spread / some}


def main_scripts(words: Words) -> np.ndarray:
    """Script of most letters of each text."""
    kinds = SCRIPT_OF_BYTE[words.data]
    names = np.array(["none", *SCRIPTS])
    most = [np.bincount(kinds[a:b], minlength=len(names))[1:]
            for a, b in zip(words.offsets, words.offsets[1:])]
    return np.array([names[1 + m.argmax() if m.any() else 0] for m in most], object)


def _middle(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def within_bands(measured: DataFrame) -> DataFrame:
    """Add ``fits``: whether the measures lie near enough to those of like texts.

    Like texts are those of the same ``language``; where these are fewer than
    ``LEAST_TEXTS``, those of the same ``script``; and where these are too few as well, all.
    Rows where ``base_failed`` holds neither shape the bands nor get a verdict.
    """
    length = F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))
    rows = measured.withColumn("length", length)
    passed = rows.where("not base_failed")
    language = F.coalesce(F.concat(F.lit("language "), "language"), F.lit("no language"))
    script, every = F.concat(F.lit("script "), "script"), F.lit("all")

    def texts_with(column: str) -> Column:
        return F.sum("count").over(Window.partitionBy(column))

    groups = small_side(passed.groupBy("language", "script").count().select(
        language.alias("of_language"), F.col("script").alias("of_script"),
        F.when(texts_with("language") >= LEAST_TEXTS, language)
         .when(texts_with("script") >= LEAST_TEXTS, script).otherwise(every).alias("band")))
    members = passed.withColumn("band", F.explode(F.array(language, script, every))).join(
        small_side(groups.select("band").distinct()), "band", "left_semi")
    middles = small_side(members.groupBy("band").agg(
        *(_middle(F.col(m)).alias(f"mid_{m}") for m in MEASURES if m != "entropy")))
    like = small_side(members.groupBy("band", "length").agg(
        _middle(F.col("entropy")).alias("mid_entropy")))

    def off(m: str) -> Column:
        gap = F.col(m) - F.col(f"mid_{m}")
        return gap if m == "entropy" else gap * F.sqrt("n_tokens")

    spreads = small_side(members.join(middles, "band").join(like, ["band", "length"])
                         .groupBy("band").agg(*(
                             F.greatest(1.4826 * _middle(F.abs(off(m))), F.lit(LEAST_SPREAD[m]))
                             .alias(f"spread_{m}") for m in MEASURES)))
    judged = (rows.join(groups, (language == F.col("of_language"))
                        & (F.col("script") == F.col("of_script")), "left")
              .join(middles, "band", "left").join(like, ["band", "length"], "left")
              .join(spreads, "band", "left"))
    far = {m: off(m) / F.col(f"spread_{m}") for m in MEASURES}
    # Long tokens are a fault of their own; a rich vocabulary and few marks are none.
    faults = [-far["chars_per_token"], -far["entropy"], far["mark_share"]]
    together = sum((F.pow(F.greatest(f, F.lit(0.0)), F.lit(2)) for f in faults), F.lit(0.0))
    fits = ((together <= WIDTH ** 2) & (far["chars_per_token"] <= WIDTH)
            & (F.abs(far["byte_share"]) <= WIDTH))
    return judged.withColumn("fits", fits).select(*measured.columns, "fits")


def judge_quality(docs: DataFrame, key: str, text: str, language: str, model: bytes) -> DataFrame:
    """Counts, tokenizer measures and verdict of every text.

    Returns ``key``, the columns of ``COUNTS`` and ``FITS``, ``base_failed`` (fewer than
    ``MIN_WORDS`` words, or over half of them in three-word phrases that the text
    repeats) and ``kept``. ``model`` is the content of a sentencepiece model with byte
    fallback. A null language is one of its own. Null and blank
    texts have no words and fail. Repeated rows are judged alike.
    """
    spark = bounded_batches(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])
        marks = np.array([is_mark(pieces.id_to_piece(i)) for i in range(pieces.vocab_size())])
        for batch in batches:
            words = split_words(batch["text"])
            hashes = word_hashes(words)
            found = basic_counts(words, hashes)
            found |= token_fit(words, hashes, found["word_chars"], pieces, is_byte, marks)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["language"], pa.array(main_scripts(words), pa.string()),
                 *(pa.array(found[c].astype(np.int64)) for c in COUNTS),
                 *(pa.array(found[m].astype(np.float64)) for m in MEASURES)],
                ["key", "language", "script", *COUNTS, *MEASURES])

    kind = docs.schema[key].dataType.simpleString()
    measured = stored(
        docs.select(F.col(key).alias("key"), F.col(language).cast("string").alias("language"),
                    F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, language string, script string, "
                        + ", ".join([f"{c} bigint" for c in COUNTS]
                                    + [f"{m} double" for m in MEASURES]))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))),
        "quality")
    return within_bands(measured).select(
        F.col("key").alias(key), *COUNTS, *FITS, "base_failed",
        (~F.col("base_failed") & F.coalesce("fits", F.lit(False))).alias("kept"))
