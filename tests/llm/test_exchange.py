"""The exchange between packs and shards, addressed directly and through relays."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from hourwise.llm import interpolation, jaccard, line_dedup, packs


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of which many share words, lines and whole passages."""
    rng = random.Random(5)
    stock = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    passages = [" ".join(rng.choices(stock, k=60)) for _ in range(30)]
    rows = [(i, "\n".join(rng.choices(passages, k=2)) + f" end {i % 7}", i % 5 != 0)
            for i in range(200)] + [(200, None, True), (201, "", None)]
    return spark.createDataFrame(rows, "id bigint, text string, training boolean").repartition(6).cache()


@pytest.mark.parametrize("operator", [
    lambda docs: line_dedup.dedup_lines(docs, "id", "text"),
    lambda docs: jaccard.near_duplicates(docs, "id", "text"),
    lambda docs: interpolation.score_texts(docs, "id", "text", "training"),
], ids=["lines", "near duplicates", "scores"])
def test_relays_change_no_result(docs, monkeypatch, operator):
    def rows():
        return [[round(v, 6) if isinstance(v, float) else v for v in r]
                for r in operator(docs).orderBy("id").collect()]

    monkeypatch.setattr(packs, "SHARD_BYTES", 4000)
    direct = rows()
    monkeypatch.setattr(packs, "DIRECT_SHARDS", 1)
    assert rows() == direct


def test_rows_per_pack_grow_slower_than_shards(spark, monkeypatch):
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("n", pa.int64())])) as out:
        out.write_table(pa.table({"n": [1]}))
    some = sink.getvalue().to_pybytes()

    def questions(table):
        keys = np.arange(1, 2000, dtype=np.uint64) * np.uint64((1 << 64) // 2000)
        yield 0, keys, np.ones((len(keys), 1), np.int64)

    def count(space, keys, facts):
        total = sum(int(f.sum()) for f in facts)
        return [np.full(len(k), total) for k in keys], [total]

    def rows_per_pack(number, shards):
        stock = spark.createDataFrame([(i, 1, some) for i in range(number)], packs.PACKED)
        asked = packs.ask(stock, questions, shards)
        answers = packs.answer(asked, count, shards).cache()
        assert answers.selectExpr("sum(tally[0])").first()[0] == number * 1999
        return (asked.count() + answers.count()) / number

    monkeypatch.setattr(packs, "DIRECT_SHARDS", 1)
    few, many = rows_per_pack(12, 4), rows_per_pack(300, 100)
    assert many < 6 * few          # with 25 times as many packs and shards
