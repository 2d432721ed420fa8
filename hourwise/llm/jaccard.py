"""Exact Jaccard joins over word n-grams, for near-duplicate groups.

Overlaps are counted by multiplying the sparse document by n-gram matrix with its
transpose, block by block, and pairs that cannot reach the threshold by their sizes
are never counted. Three steps keep that product small without losing a link:

1. Texts with the same set of n-grams are one row of the matrix.
2. Two sets that link share an n-gram among the first ``n - ceil(t * n) + 1`` of each,
   in any one order of all n-grams. The order is by number of documents, so these
   prefixes hold what sets a text apart, and common passages come last. N-grams of one
   document only can link nothing and are left out. Sets that share a prefix n-gram,
   directly or over others, form a cluster; links never leave it.
3. Within a cluster rows are multiplied against those not yet linked, and linked
   rows leave the matrix. A group of copies is thus found in a few products and not
   pair by pair. Large clusters are cut into blocks, and every two blocks meet once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm import packs
from hourwise.llm.components import connect
from hourwise.llm.words import mix, shingle_hashes, split_words, word_hashes
from hourwise.operators.sizing import small_side, stored

BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, rising, with the bounds of each text's set."""
    words = split_words(texts, lower=True)
    hashes, bounds = shingle_hashes(word_hashes(words), words.bounds, size)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new],
                                                                  minlength=len(bounds) - 1))])


def document_counts(space: int, keys: list[np.ndarray], facts: list[np.ndarray]):
    """In how many texts of the corpus each n-gram of each pack lies."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate([f[:, 0] for f in facts]), len(distinct))
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return np.split(totals[place].astype(np.int64), cuts), []


def prefixes(sets: np.ndarray, bounds: np.ndarray, counts: np.ndarray, percent: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each set of which any linked set must share one, with set numbers.

    ``counts`` says in how many texts each n-gram lies.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Sets are in rising order of hash, so a stable sort by count keeps one global order.
    order = np.lexsort((counts, owner))
    place = np.arange(len(sets)) - bounds[owner]
    keep = sizes - (sizes * percent + 99) // 100 + 1
    chosen = (place < keep[owner]) & (counts[order] > 1)
    return sets[order][chosen], owner[chosen]


def _signature(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set: equal sets have equal names. Empty sets have 0."""
    padded = np.concatenate([mix(sets), [np.uint64(0)]])
    total = np.add.reduceat(padded, np.minimum(bounds[:-1], len(sets)), dtype=np.uint64)
    sizes = np.diff(bounds)
    return np.where(sizes > 0, mix(total ^ sizes.astype(np.uint64)), np.uint64(0)).view(np.int64)


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest row reachable from each row over links of at least ``percent``.

    Rows are multiplied against the rows that no product has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    rows = len(sets)
    root = np.full(rows, -1)
    columns = np.unique(np.concatenate(sets), return_inverse=True)[1] if rows else sizes
    shared = np.bincount(columns, minlength=1) > 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(rows), sizes)
    alive = np.ones(rows, bool)

    def transpose():
        """Documents of each n-gram, among the rows still alive."""
        live = alive[owner] & shared[columns]
        order = np.argsort(columns[live], kind="stable")
        docs = owner[live][order]
        return docs, np.searchsorted(columns[live][order], np.arange(len(shared) + 1))

    docs, starts = transpose()
    indexed = rows
    for seed in range(rows):
        if root[seed] >= 0:
            continue
        root[seed], alive[seed] = seed, False
        queue = [seed]
        while queue:
            row = queue.pop()
            if alive.sum() * 2 < indexed:      # forget rows that have been reached
                docs, starts = transpose()
                indexed = int(alive.sum())
            mine = columns[bounds[row]:bounds[row + 1]]
            first, count = starts[mine], starts[mine + 1] - starts[mine]
            if not count.any():
                continue
            at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            overlap = np.bincount(docs[at], minlength=rows)
            near = np.flatnonzero(alive & (overlap > 0))
            near = near[(100 * np.minimum(sizes[near], sizes[row])
                         >= percent * np.maximum(sizes[near], sizes[row]))]
            both = overlap[near]
            hit = near[100 * both >= percent * (sizes[near] + sizes[row] - both)]
            root[hit], alive[hit] = seed, False
            queue.extend(hit.tolist())
    return root


def near_duplicates(docs: DataFrame, key: str, text: str, percent: int = 80,
                    size: int = 5) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles link.

    Two documents link when their sets' intersection holds at least ``percent``
    hundredths of the union. Returns ``key``, ``n_shingles`` (distinct) and
    ``component_id``, the smallest ``key`` reachable over links, itself included.

    Words are split at ASCII white space with A-Z lower-cased; fewer than ``size``
    words are one shingle. Texts that are null, empty or blank have no shingle and
    link with nothing. Repeated rows give repeated results; a key names one text. A row
    with a null key joins the component of an equal text that has a key, else null.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    stock = packs.pack(docs, "texts")
    shards = packs.shard_count(stock)
    mask = packs.short_keys(shards)

    def questions(table: pa.Table):
        sets, _ = shingle_sets(table["text"], size)
        distinct, counts = np.unique(sets & mask, return_counts=True)
        yield 0, distinct, counts[:, None]

    def describe(table: pa.Table, answers: dict[int, np.ndarray]) -> pa.Table:
        sets, bounds = shingle_sets(table["text"], size)
        counts = answers.get(0, sets)[np.unique(sets & mask, return_inverse=True)[1]]
        chosen, owner = prefixes(sets, bounds, counts, percent)
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=table.num_rows))])
        return pa.table({
            "key": table["key"], "n_shingles": np.diff(bounds).astype(np.int64),
            "node": _signature(sets, bounds), "prefix": pa.ListArray.from_arrays(
                pa.array(ends.astype(np.int32)), pa.array(chosen.view(np.int64)))})

    answers = packs.answer(packs.ask(stock, questions, shards), document_counts, shards)
    kind = docs.schema["key"].dataType.simpleString()
    known = stored(packs.map_packs(
        packs.answered_packs(stock, answers), describe,
        f"key {kind}, n_shingles bigint, node bigint, prefix array<bigint>"), "prefixes")
    nodes = known.where("n_shingles > 0").groupBy("node").agg(
        F.min("key").alias("first"), F.first("n_shingles").alias("n"))

    clusters = connect(_meetings(known)).withColumnsRenamed({"id": "node", "component": "cluster"})
    members = stored(nodes.join(clusters, "node"), "cluster-members")
    links = connect(_links(docs, members, percent, size))
    names = (nodes.join(links.withColumnRenamed("id", "node"), "node", "left")
             .select("node", "first", F.coalesce("component", "node").alias("group")))
    least = names.groupBy("group").agg(F.min("first").alias("component_id"))
    named = names.join(least, "group").where("component_id is distinct from first").select(
        "node", "component_id")
    copies = nodes.select("node", "first")
    return (known.drop("prefix").join(copies, "node", "left").join(named, "node", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.coalesce("component_id", "first", "key").alias("component_id")))


def local_stars(node: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Join sets that share an n-gram, as rows (key, a, b).

    Around each n-gram the least set is the hub of all others, which gives pairs a != b
    under the key b. The hub itself, as a == b under the n-gram, has yet to meet the hubs
    of other batches. So however many sets hold an n-gram, a batch passes on only one.
    """
    order = np.lexsort((node, gram))
    node, gram = node[order], gram[order]
    new = np.ones(len(gram), bool)
    new[1:] = gram[1:] != gram[:-1]
    hub = node[np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0))]
    pairs = np.unique(np.column_stack([node, hub, node])[hub != node], axis=0)
    return np.concatenate([np.column_stack([gram, node, node])[new], pairs])


def _meetings(known: DataFrame) -> DataFrame:
    """Pairs (a, b) that join all sets which share a prefix n-gram."""
    names = ["gram", "a", "b"]

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["prefix"]).to_numpy(zero_copy_only=False)
            rows = local_stars(np.repeat(batch["node"].to_numpy(), lengths),
                               batch["prefix"].flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], names)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_before, hub_before = None, None
        for batch in batches:
            gram, a, b = (batch[name].to_numpy() for name in names)
            hubs = a == b
            found = [np.column_stack([a, b])[~hubs]]
            gram, node = gram[hubs], b[hubs]
            if len(gram):
                new = np.append(True, gram[1:] != gram[:-1])
                hub = node[np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0))]
                if gram[0] == gram_before:
                    hub = np.where(gram == gram_before, hub_before, hub)
                gram_before, hub_before = gram[-1], hub[-1]
                found.append(np.unique(np.column_stack([hub, node])[hub != node], axis=0))
            pairs = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs.T], names[1:])

    return (known.select("node", "prefix").mapInArrow(within, "gram bigint, a bigint, b bigint")
            .repartition("gram").sortWithinPartitions("gram", "a")
            .mapInArrow(across, "a bigint, b bigint"))


def _links(docs: DataFrame, members: DataFrame, percent: int, size: int) -> DataFrame:
    """Pairs (a, b) that span the linked sets of every cluster."""
    weight = members.groupBy("cluster").agg(
        (F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = members.join(weight, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Every two blocks of a cluster meet in one group; a cluster of one block is one group.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (docs.join(small_side(placed.withColumnRenamed("first", "key")), "key")
            .select("text", "node", "cluster", "block", "blocks", other.alias("other"))
            .where("blocks = 1 or block != other or (block = 0 and other = 0)")
            .withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other")))

    def run(group: pa.Table) -> pa.Table:
        group = group.take(np.unique(group["node"].to_numpy(), return_index=True)[1])
        sets, bounds = shingle_sets(group["text"], size)
        node = group["node"].to_numpy()
        root = linked_rows(np.split(sets, bounds[1:-1]), percent)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": node[root[moved]], "b": node[moved]})

    return (rows.select("text", "node", "cluster", "low", "high")
            .groupBy("cluster", "low", "high").applyInArrow(run, "a bigint, b bigint"))
