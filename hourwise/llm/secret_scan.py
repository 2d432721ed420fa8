"""Find credentials in texts with an inverted index of trigrams, by DataFrame functions only.

Each rule is a regular expression. From it follow the trigrams that every match must
hold: one set for each way in which the rule can match. The index lists, for each of these
trigrams, the texts that hold it. Intersecting the lists leaves few candidates for a
rule, and only they are searched with its expression. A rule without mandatory trigrams
searches every text.

Trigrams are lower-cased in both rules and texts. Texts are named by a hash, so equal
texts share their entries; two texts with one hash would only add a candidate.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as part_of
from re import _parser as expressions

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm.licenses import let
from hourwise.operators.sizing import small_side, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    A match that is too short is dropped, but the search goes on behind it.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
]
# Token formats that their issuers publish.
ISSUED_RULES = [
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private-key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("url-password", r"://[A-Za-z0-9._%+-]{1,64}:[^\s/:@]{1,128}@"),
]
RULES = BASE_RULES + ISSUED_RULES

MANY = 64         # more ways to match than this are not told apart
BLOCK = 256       # matches whose positions are summed up in one step


def _texts(part) -> set[str] | None:
    """Every lower-case text that a part of an expression matches; None if they are many."""
    kind, value = part
    if kind is part_of.LITERAL:
        return {chr(value).lower()}
    if kind is part_of.IN and all(k is part_of.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is part_of.SUBPATTERN:
        return _joined(value[3])
    if kind is part_of.BRANCH:
        ways = [_joined(way) for way in value[1]]
    elif kind is part_of.MAX_REPEAT and value[1] <= 2:
        ways = [_joined(list(value[2]) * n) for n in range(value[0], value[1] + 1)]
    else:
        return None
    return None if None in ways else set().union(*ways)


def _joined(parts) -> set[str] | None:
    """Every text that the parts match one after another; None if they are many."""
    found = {""}
    for part in parts:
        texts = _texts(part)
        if texts is None or len(found) * len(texts) > MANY:
            return None
        found = {a + b for a, b in product(found, texts)}
    return found


def _demands(parts) -> list[set[str]]:
    """Sets of texts; every match holds at least one text of each set."""
    sets, run = [], {""}
    for part in parts:
        texts = _texts(part)
        if texts is not None and len(run) * len(texts) <= MANY:
            run = {a + b for a, b in product(run, texts)}
            continue
        sets.append(run)
        run = texts or {""}
        if texts is None and part[0] is part_of.SUBPATTERN:
            sets += _demands(part[1][3])
        elif texts is None and part[0] is part_of.MAX_REPEAT and part[1][0] > 0:
            sets += _demands(part[1][2])
    return [*sets, run]


def _cover(text: str) -> frozenset[str]:
    """Trigrams that together cover the text; all others would hardly name fewer texts."""
    return frozenset(text[min(i, len(text) - 3):][:3] for i in range(0, len(text), 3)
                     if len(text) >= 3)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match of ``pattern`` holds all of at least one set.

    Empty if a match may do without any trigram.
    """
    query = [frozenset()]
    for texts in _demands(expressions.parse(pattern)):
        ways = {_cover(t) for t in texts}
        if len(query) * len(ways) <= MANY:
            query = [a | b for a, b in product(query, ways)]
    least = [q for q in set(query) if not any(other < q for other in query)]
    return [] if frozenset() in least else sorted(least, key=sorted)


def _rows(spark: SparkSession, rows: list[Column]) -> DataFrame:
    return spark.range(1).select(F.inline(F.array(*rows)))


def _name(text: Column) -> Column:
    return F.xxhash64(text)


def trigram_index(docs: DataFrame, text: str, trigrams: list[str]) -> DataFrame:
    """The index: one row per trigram of ``trigrams`` and distinct text that holds it.

    Returns ``trigram`` and ``doc``, the text's hash, written out in the order of trigrams.
    """
    held = let(F.lower("text"), lambda low: F.filter(
        F.array(*map(F.lit, trigrams)), lambda t: F.contains(low, t)))
    entries = (docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
               .select(_name(F.col("text")).alias("doc"), F.explode(held).alias("trigram")))
    return stored(entries.distinct().sortWithinPartitions("trigram", "doc"), "trigram-index")


def candidates(index: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """Texts that hold all trigrams of a set of a rule: ``doc`` and its rules as bits.

    ``queries`` has the trigram query of each rule by the rule's number. Lists are
    intersected by counting how many of a set's trigrams list a text.
    """
    sets = [(rule, trigrams) for rule, query in queries.items() for trigrams in query]
    wanted = _rows(index.sparkSession, [
        F.struct(F.lit(t).alias("trigram"), F.lit(n).alias("set"), F.lit(len(trigrams)).alias("size"),
                 F.lit(1 << rule).cast("bigint").alias("rule"))
        for n, (rule, trigrams) in enumerate(sets) for t in sorted(trigrams)])
    return (index.join(F.broadcast(wanted), "trigram")
            .groupBy("doc", "set", "size", "rule").count().where("count = size")
            .groupBy("doc").agg(F.bit_or("rule").alias("rules")))


def _spans(pieces: Column, rule: Rule, rank: int) -> Column:
    """Places of matches, given each match's length and that of the gap before it.

    Places follow from running sums. They are taken block by block, as adding to a long
    array copies it.
    """
    empty = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + piece["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(
            piece["value"] >= rule.least, F.array_append(done["spans"], span))
            .otherwise(done["spans"]).alias("spans"))

    def block(done: Column, first: Column) -> Column:
        start = F.struct(done["at"].alias("at"), empty.alias("spans"))
        return let(F.aggregate(F.slice(pieces, first, BLOCK), start, step), lambda part: F.struct(
            part["at"].alias("at"), F.array_append(done["blocks"], part["spans"]).alias("blocks")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"),
                     F.array(empty).alias("blocks"))
    return F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK)), start, block,
                       lambda done: F.flatten(done["blocks"]))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of ``rule`` from left to right; null if there are none."""
    def lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s).cast("bigint"))

    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("value"),
        # The last part of a split follows the last match.
        lengths(F.split(text, rule.pattern, -1)).alias("gap"))
    return F.when(text.rlike(rule.pattern), let(
        F.filter(pieces, lambda p: p["size"].isNotNull()), lambda p: _spans(p, rule, rank)))


def scan_secrets(docs: DataFrame, text: str, rules: list[Rule] = RULES,
                 into: str = "secrets") -> DataFrame:
    """Add the secrets in ``text`` to every row of ``docs``, as the array ``into``.

    Each is a struct of ``start`` and ``end`` (code points from 0, end exclusive), the
    rule's place in ``rules`` as ``rank`` and its ``kind``, in order of start and rank.
    Matches of one rule never overlap; those of several may. Null and empty texts hold
    none. Repeated rows each keep their own; an older column named ``into`` is replaced.
    Up to 63 rules.
    """
    queries = {n: trigram_query(rule.pattern) for n, rule in enumerate(rules)}
    known = sorted({t for query in queries.values() for trigrams in query for t in trigrams})
    rows = docs.select(F.struct(*(c for c in docs.columns if c != into)).alias("row"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    if known:
        found = candidates(trigram_index(docs, text, known), queries)
        rows = rows.withColumn("doc", _name(F.col("text"))).join(small_side(found), "doc", "left")
    else:
        rows = rows.withColumn("rules", F.lit(0).cast("bigint"))
    spans = [F.coalesce(F.when(F.col("rules").bitwiseAND(1 << n) != 0 if queries[n] else F.lit(True),
                               _matches(F.col("text"), rule, n)),
                        F.array()) for n, rule in enumerate(rules)]
    return rows.select("row.*", F.array_sort(F.flatten(F.array(*spans))).alias(into))
