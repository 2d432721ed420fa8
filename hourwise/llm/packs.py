"""Documents in packs, and questions that packs put to key-sharded corpus tables.

Some operators need, for every word or line of a document, what the whole corpus
holds about it. Joining one row per word would move the corpus many times over.
Here documents travel in packs of some megabytes. A pack asks about each of its
distinct keys once, in compressed arrays; the shard that owns a key range merges
the arrays of all packs and answers in the order asked. A key that every document
holds therefore costs its shard one entry per pack, and no step holds more than a
pack or a shard, whose sizes do not depend on the size of the corpus.

The number of packs and that of shards both grow with the corpus, and a row for each
pair of them would be too many for a large one. Beyond ``DIRECT_SHARDS`` the exchange
takes two steps: a pack addresses regions of about sqrt(shards) shards each, and a relay
per region and bundle of packs sorts the questions of its bundle by shard. The answers
come back the same way. A pack then costs about sqrt(shards) rows instead of one per shard,
and a relay holds a few packs' worth of questions at any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.operators.sizing import stored

PACK_BYTES = 4 << 20      # text bytes after which a pack is closed
SHARD_BYTES = 12 << 20    # text bytes for which one more shard is made
# Shards that packs address one by one. A row costs some 40 bytes beside its keys, so up to
# here (about 50 GB of text) rows add a tenth to the exchange; relays would double it.
DIRECT_SHARDS = 4096
PACKED = "pack bigint, size bigint, rows binary"
ASKED = ("space int, shard int, bundle int, packs array<bigint>, sizes array<int>, "
         "keys binary, facts binary")
ANSWERED = "space int, shard int, pack bigint, answer binary, tally array<bigint>"
ASKED_ARROW = pa.schema([("space", pa.int32()), ("shard", pa.int32()), ("bundle", pa.int32()),
                         ("packs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                         ("keys", pa.binary()), ("facts", pa.binary())])
ANSWERED_ARROW = pa.schema([("space", pa.int32()), ("shard", pa.int32()), ("pack", pa.int64()),
                            ("answer", pa.binary()), ("tally", pa.list_(pa.int64()))])

Question = tuple[int, np.ndarray, np.ndarray]


def bounded_batches(spark: SparkSession) -> SparkSession:
    """Hand Python workers batches of bounded size, however long single texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20))
    return spark


def pack(df: DataFrame, label: str = "packs") -> DataFrame:
    """Store the rows of ``df``, all columns kept, as compressed packs."""
    bounded_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def close():
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            table = pa.Table.from_batches(held).combine_chunks()
            with pa.ipc.new_stream(sink, table.schema, options=options) as out:
                out.write_table(table)
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([size], pa.int64()),
                 pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["pack", "size", "rows"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= PACK_BYTES:
                yield close()
                number, held, size = number + 1, [], 0
        if held:
            yield close()

    return stored(df.mapInArrow(run, PACKED), label)


def unpack(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(rows)).read_all()


def shard_count(packs: DataFrame) -> int:
    total = packs.agg(F.sum("size")).first()[0] or 0
    return int(total // SHARD_BYTES) + 1


def short_keys(shards: int) -> np.uint64:
    """Mask that keeps 40 bits of a key beyond those that name its shard.

    Short keys travel in half the bytes. About one key in a hundred thousand then
    shares its counts with another, so they suit statistics, not identities.
    """
    return np.uint64((1 << 64) - (1 << max(0, 24 - shards.bit_length())))


def to_planes(values: np.ndarray) -> bytes:
    """Compressed 64-bit values, byte plane by byte plane: unused high bytes cost nothing."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(planes.tobytes(), 1)


def from_planes(raw: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def shard_edges(shards: int) -> np.ndarray:
    """First key of every shard but the first; shards share the key range evenly."""
    return np.array([-(-(s << 64) // shards) for s in range(1, shards)], dtype=np.uint64)


def region_width(shards: int) -> int:
    """How many neighbouring shards packs address as one region."""
    return 1 if shards <= DIRECT_SHARDS else math.isqrt(shards - 1) + 1


def _question_row(space: int, shard: int, bundle: int, packs: list[int],
                  keys: list[np.ndarray], facts: list[np.ndarray]) -> dict:
    joined = np.concatenate(keys)
    return {"space": space, "shard": shard, "bundle": bundle, "packs": packs,
            "sizes": [len(k) for k in keys],
            "keys": to_planes(np.diff(joined, prepend=np.uint64(0))),
            "facts": to_planes(np.ascontiguousarray(np.concatenate(facts).T).ravel())}


def _question_parts(row: dict) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys and facts of each pack in a row of questions."""
    keys = np.cumsum(from_planes(row["keys"], np.uint64), dtype=np.uint64)
    facts = from_planes(row["facts"]).reshape(-1, len(keys)).T
    cuts = np.cumsum(row["sizes"])[:-1]
    return np.split(keys, cuts), np.split(facts, cuts)


def ask(packs: DataFrame, questions: Callable[[pa.Table], Iterable[Question]],
        shards: int) -> DataFrame:
    """Rows of questions by key space and shard.

    ``questions`` returns, per key space, its distinct keys in rising order and
    the facts that the pack itself knows (an int64 array with one row per key).
    """
    edges, width = shard_edges(shards), region_width(shards)
    region_edges = edges[width - 1::width]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch["pack"].to_pylist(), batch["rows"]):
                # The task's number plus that of its pack: both spread over the bundles.
                bundle = ((number >> 32) + (number & 0xFFFFFFFF)) % width
                for space, keys, facts in questions(unpack(rows.as_py())):
                    cuts = [0, *np.searchsorted(keys, region_edges).tolist(), len(keys)]
                    yield pa.RecordBatch.from_pylist(
                        [_question_row(space, s, bundle, [number], [keys[a:b]], [facts[a:b]])
                         for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], ASKED_ARROW)

    def relay(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        region = rows[0]["shard"]
        inner = edges[region * width:(region + 1) * width - 1]
        found: dict[int, tuple[list, list, list]] = {}
        for row in rows:
            (keys,), (facts,) = _question_parts(row)
            cuts = [0, *np.searchsorted(keys, inner).tolist(), len(keys)]
            for s, (a, b) in enumerate(zip(cuts, cuts[1:]), region * width):
                if b > a:
                    for held, part in zip(found.setdefault(s, ([], [], [])),
                                          (row["packs"][0], keys[a:b], facts[a:b])):
                        held.append(part)
        return pa.Table.from_pylist(
            [_question_row(rows[0]["space"], s, rows[0]["bundle"], *parts)
             for s, parts in found.items()], ASKED_ARROW)

    asked = packs.select("pack", "rows").mapInArrow(run, ASKED)
    if width == 1:
        return asked
    return asked.groupBy("space", "shard", "bundle").applyInArrow(relay, ASKED)


Merge = Callable[[int, list[np.ndarray], list[np.ndarray]], tuple[list[np.ndarray], list[int]]]


def answer(asked: DataFrame, merge: Merge, shards: int) -> DataFrame:
    """Let each shard merge the facts of all packs and answer every pack.

    ``merge(space, keys, facts)`` gets one array of each per pack. It returns one
    int64 answer array per pack, aligned with its keys, and totals of the shard.
    The result has a row per pack and shard, or region of shards.
    """
    width = region_width(shards)

    def run(group: pa.Table) -> pa.Table:
        rows, keys, facts = group.select(["packs", "sizes"]).to_pylist(), [], []
        for k, f, row in zip(group["keys"], group["facts"], rows):
            for held, parts in zip((keys, facts), _question_parts(
                    {"keys": k.as_py(), "facts": f.as_py(), "sizes": row["sizes"]})):
                held.extend(parts)
        answers, tally = merge(group["space"][0].as_py(), keys, facts)
        answers = iter(answers)
        joined = [to_planes(np.concatenate([next(answers) for _ in row["packs"]]).astype(np.int64))
                  for row in rows]
        return pa.Table.from_arrays(
            [*(group[c] for c in ("space", "shard", "bundle", "packs", "sizes")),
             pa.array(joined, pa.binary()),
             pa.array([tally] + [None] * (len(rows) - 1), pa.list_(pa.int64()))],
            ["space", "shard", "bundle", "packs", "sizes", "answer", "tally"])

    def relay(group: pa.Table) -> pa.Table:
        """Put together what the shards of a region answer to each pack of a bundle."""
        found: dict[int, list[np.ndarray]] = {}
        tallies = []
        for row in sorted(group.to_pylist(), key=lambda r: r["shard"]):
            parts = np.split(from_planes(row["answer"]), np.cumsum(row["sizes"])[:-1])
            for number, part in zip(row["packs"], parts):
                found.setdefault(number, []).append(part)
            if row["tally"]:
                tallies.append(row["tally"])
        first = group.slice(0, 1).to_pylist()[0]
        total = np.sum(tallies, axis=0).tolist() if tallies else None
        return pa.Table.from_pylist(
            [{"space": first["space"], "shard": first["shard"] // width, "pack": number,
              "answer": to_planes(np.concatenate(parts)), "tally": None if n else total}
             for n, (number, parts) in enumerate(found.items())], ANSWERED_ARROW)

    answers = asked.groupBy("space", "shard").applyInArrow(
        run, "space int, shard int, bundle int, packs array<bigint>, sizes array<int>, "
             "answer binary, tally array<bigint>")
    if width == 1:
        return answers.select("space", "shard", F.col("packs")[0].alias("pack"), "answer", "tally")
    region = F.floor(F.col("shard") / width)
    return answers.groupBy("space", region, "bundle").applyInArrow(relay, ANSWERED)


def answered_packs(packs: DataFrame, answers: DataFrame) -> DataFrame:
    """Each pack with the list of its answers."""
    lists = answers.groupBy("pack").agg(
        F.collect_list(F.struct("space", "shard", "answer", "tally")).alias("answers"))
    return packs.join(lists, "pack", "left")


def map_packs(packs: DataFrame, work: Callable[[pa.Table, dict[int, np.ndarray]], pa.Table],
              schema) -> DataFrame:
    """Apply ``work`` to the rows of each pack and its answers by key space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, answers in zip(batch["rows"], batch["answers"]):
                found: dict[int, list[np.ndarray]] = {}
                for a in sorted(answers.as_py() or [], key=lambda a: (a["space"], a["shard"])):
                    found.setdefault(a["space"], []).append(from_planes(a["answer"]))
                yield from work(unpack(rows.as_py()),
                                {k: np.concatenate(v) for k, v in found.items()}).to_batches()

    return packs.select("rows", "answers").mapInArrow(run, schema)
