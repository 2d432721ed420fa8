"""Judge URLs by rules and, where none fits, by two character language models.

One variable-order Markov model learns the accepted URLs, another the rejected
ones. A symbol's probability after the two symbols before it falls back smoothly on
the one before it and on none. A URL's score is the mean log ratio of both models per
symbol, so long URLs have no advantage; the threshold is calibrated on URLs kept
out of the counts. Only DataFrame functions are used.

The alphabet is fixed, so the table of log ratios has ``SYMBOLS ** 3`` rows on any
input, and this bound is what makes its broadcast safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hourwise.operators.sizing import stored

# Symbols 1 to 63; everything else, and the space around a URL, is symbol 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789-._~:/?#[]@!$&'()*+,;=%\\|^ "
SYMBOLS = 64
FALLBACK = 2.0      # pseudo-count with which a shorter context enters a longer one
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

Rule = tuple[str, str, str]     # verdict, host, path


def fold(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, UPPER.lower())


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return fold(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: Sequence[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits columns host and path; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        _, host, path = rule
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(path))
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def symbol_triples(url: Column) -> Column:
    """One number per symbol of a URL, and one for its end: the symbol after the two before it."""
    codes = F.transform(F.split(F.concat(fold(F.coalesce(url, F.lit(""))), F.lit("\x00")), ""),
                        lambda c: F.instr(F.lit(ALPHABET), c))
    padded = F.concat(F.array(F.lit(0), F.lit(0)), codes)
    return F.transform(F.array(padded), lambda p: F.transform(
        F.sequence(F.lit(0), F.size(p) - 3),
        lambda i: p[i] * SYMBOLS * SYMBOLS + p[i + 1] * SYMBOLS + p[i + 2]))[0]


def log_ratios(labelled: DataFrame) -> DataFrame:
    """Log probability ratio, accepted over rejected, of every possible triple.

    ``labelled`` has columns triple and accepted. Without any row of a class its
    model is even over the alphabet.
    """
    spark = labelled.sparkSession
    counts = labelled.groupBy("triple").agg(
        F.count_if(F.col("accepted")).alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    grid = (spark.range(SYMBOLS ** 3).select(F.col("id").cast("int").alias("triple"))
            .join(counts, "triple", "left").fillna(0, ["yes", "no"])
            .withColumn("c", F.col("triple") % SYMBOLS)
            .withColumn("b", (F.col("triple") / SYMBOLS).cast("int") % SYMBOLS)
            .withColumn("a", (F.col("triple") / SYMBOLS ** 2).cast("int")))

    def total(kind: str, *by: str) -> Column:
        return F.sum(kind).over(W.partitionBy(*by))

    for kind in ("yes", "no"):
        grid = (grid.withColumn("n_c", total(kind, "c")).withColumn("n_bc", total(kind, "b", "c"))
                    .withColumn("n_b", total(kind, "b")).withColumn("n_ab", total(kind, "a", "b")))
        # Each context (a, b) meets every symbol c once, so these n_c sum to all symbols.
        none = (F.col("n_c") + 0.5) / (total("n_c", "a", "b") + 0.5 * SYMBOLS)
        one = (F.col("n_bc") + FALLBACK * none) / (F.col("n_b") + FALLBACK)
        two = (F.col(kind) + FALLBACK * one) / (F.col("n_ab") + FALLBACK)
        grid = grid.withColumn(f"p_{kind}", two)
    return grid.select("triple", F.log(F.col("p_yes") / F.col("p_no")).alias("ratio"))


def with_score(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score``, the mean log ratio of each row's ``triples``.

    The model has one ratio per possible triple, so it travels as a single array
    in which each triple is a position; no row is copied or moved.
    """
    ratios = model.agg(F.array_sort(F.collect_list(F.struct("triple", "ratio"))).alias("all"))
    return rows.withColumn("ratios", ratios.select("all.ratio").scalar()).withColumn(
        "score", F.aggregate("triples", F.lit(0.0), lambda sum_, t: sum_ + F.col("ratios")[t])
        / F.size("triples")).drop("ratios")


def judge_urls(pages: DataFrame, url: str, rules: Sequence[Rule]) -> DataFrame:
    """Allow or block every row of ``pages`` by its URL.

    A rule (verdict, host, path) fits its host and all subdomains when the URL's
    path starts with the rule's; the longest wins. URLs under a rule train the two
    models, which judge all others. Adds ``host``, ``path``, ``rule``, ``score`` and
    ``verdict``, replacing columns of these names. A null URL, or one without
    ``://``, has an empty host and path, fits no rule and is scored like any text.
    Repeated rows stay. With no labelled URL at all everything scores 0 and is allowed.
    """
    address = F.col(url)
    known = (pages.withColumn("host", host_of(address)).withColumn("path", path_of(address))
                  .withColumn("rule", _first_rule(rules, lambda r: r[1] + r[2])))
    judged = stored(known.select(
        F.struct("*").alias("row"),
        _first_rule(rules, lambda r: r[0]).alias("ruling"),
        (F.pmod(F.xxhash64(address), F.lit(8)) == 0).alias("kept_out"),
        symbol_triples(address).alias("triples")), "urls")
    labelled = judged.where("ruling is not null").withColumn("accepted", F.col("ruling") == "allow")
    model = stored(log_ratios(labelled.where("not kept_out").select(
        F.explode("triples").alias("triple"), "accepted")), "url-model")
    tests = with_score(labelled.where("kept_out"), model)
    cut = F.lit(threshold(tests.select("accepted", "score")))
    return with_score(judged, model).select("row.*", "score", F.coalesce(
        F.col("ruling"), F.when(F.col("score") >= cut, "allow").otherwise("block")
    ).alias("verdict"))


def threshold(tests: DataFrame, width: float = 0.02) -> float:
    """The score from which accepting errs least, both classes weighing the same.

    It lies midway between the scores on both sides of the best cut.
    """
    bins = (tests.groupBy(F.greatest(F.lit(-20), F.least(F.lit(20), F.floor(
                F.col("score") / width) * width)).alias("from_score"))
            .agg(F.count_if("accepted").alias("yes"),
                 F.count_if(~F.col("accepted")).alias("no")).orderBy("from_score").collect())
    yes, no = sum(b.yes for b in bins), sum(b.no for b in bins)
    if not yes or not no:
        return 0.0
    best, cut, missed, blocked, below = 1.0, float(bins[0].from_score), 0, 0, bins[0].from_score
    for b in bins:
        error = missed / yes + (no - blocked) / no
        if error < best:
            best, cut = error, (float(b.from_score) + float(below)) / 2
        below = b.from_score
        missed, blocked = missed + b.yes, blocked + b.no
    return cut
