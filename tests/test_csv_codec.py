"""Strict CSV decoding and wire encoding of transactions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourwise.functions.keys import account_to_key, key_to_account
from hourwise.operators.export import csv_payloads, to_messages
from hourwise.operators.ingest import decode_messages
from tests.builders import messages, ts

ACCEPTED = [
    ("1,10,2000-01-01 01:00:00", (1, 10, ts("2000-01-01 01:00:00"))),
    ('"1","10","2000-01-01 01:00:00"', (1, 10, ts("2000-01-01 01:00:00"))),
    ("1,10,2000-01-01 13:00:00.123", (1, 10, ts("2000-01-01 13:00:00.123"))),
    ("1,10,2000-01-01 13:00:00.123456", (1, 10, ts("2000-01-01 13:00:00.123"))),
    ("1,10,2000-01-01 13:00:00.9", (1, 10, ts("2000-01-01 13:00:00.900"))),
    ("1,,2000-01-01 01:00:00", (1, None, ts("2000-01-01 01:00:00"))),
    ('1,"",2000-01-01 01:00:00', (1, None, ts("2000-01-01 01:00:00"))),
    ("-1,-5,1969-12-31 23:59:59", (-1, -5, ts("1969-12-31 23:59:59"))),
    ("9223372036854775807,-9223372036854775808,2024-02-29 00:00:00",
     (9223372036854775807, -9223372036854775808, ts("2024-02-29 00:00:00"))),
    ("007,0,2000-01-01 00:00:00", (7, 0, ts("2000-01-01 00:00:00"))),
]

REJECTED = [
    ",5,2000-01-01 01:00:00",                  # null account
    "1,10,",                                   # missing time
    "1, 10, 2000-01-01 01:00:00",              # spaces
    "1,1.5,2000-01-01 01:00:00",               # decimal amount
    "1,10",                                    # missing field
    "1,10,2000-01-01 01:00:00,x",              # extra field
    "1,10,2000-01-01",                         # date only
    "1,10,2000-01-01T01:00:00+02:00",          # ISO with offset
    "1,10,01/02/2000 01:00:00",                # day first
    "1;10;2000-01-01 01:00:00",                # semicolons
    "1,10,2000-01-01 01:00:00\r",              # trailing CR
    "﻿1,10,2000-01-01 01:00:00",          # byte-order mark
    "١,10,2000-01-01 01:00:00",           # non-ASCII digit
    "",                                        # empty
    "1,N/A,2000-01-01 01:00:00",               # not a number
    "9223372036854775808,1,2000-01-01 01:00:00",  # beyond 64 bits
    "1,10,2023-02-29 00:00:00",                # not a leap year
    "1,10,2000-01-01 24:00:00",                # hour 24
    "1,10,2000-01-01 00:00:60",                # second 60
    "1,10,2000-01-01 00:00:00.1234567",        # 7 fraction digits
    '"1,10,2000-01-01 00:00:00"',              # one quoted field
    '1,"10,2000-01-01 00:00:00',               # unbalanced quote
    "x" * 5000,                                # junk
]


def test_accepts_valid_payloads(spark):
    decoded = decode_messages(messages(spark, [p for p, _ in ACCEPTED]))
    got = {r["offset"]: (r["account_id"], r["amount"], r["transaction_time"])
           for r in decoded.collect() if r["valid"]}
    assert [got.get(100 + i) for i in range(len(ACCEPTED))] == [e for _, e in ACCEPTED]


def test_rejects_malformed_payloads_with_a_reason(spark):
    decoded = decode_messages(messages(spark, REJECTED)).collect()
    assert len(decoded) == len(REJECTED)
    for row in decoded:
        assert not row["valid"], REJECTED[row["offset"] - 100]
        assert row["reason"], REJECTED[row["offset"] - 100]
        assert row["account_id"] is None and row["transaction_time"] is None


def test_null_payload_is_neither_valid_nor_quarantined(spark):
    assert decode_messages(messages(spark, [None, "1,2,2000-01-01 00:00:00"])).count() == 1


def test_invalid_utf8_is_malformed(spark):
    decoded = decode_messages(messages(spark, [b"1,2,2000-01-01 00:00:0\xff"])).collect()
    assert not decoded[0]["valid"]


def test_keys_round_trip(spark):
    df = spark.createDataFrame([(1,), (258,), (-1,), (None,)], "a bigint")
    rows = df.select(F.hex(account_to_key("a")).alias("h"),
                     key_to_account(account_to_key("a")).alias("back")).collect()
    assert [r["h"] for r in rows] == ["0000000000000001", "0000000000000102",
                                      "FFFFFFFFFFFFFFFF", None]
    assert [r["back"] for r in rows] == [1, 258, -1, None]
    short = spark.createDataFrame([(bytearray(b"\x01\x02"),)], "k binary")
    assert short.select(key_to_account("k")).collect()[0][0] is None


def test_export_envelope(spark):
    rows = spark.createDataFrame(
        [(1, 10, ts("2000-01-01 01:00:00")), (258, None, ts("2000-01-01 13:00:00.987")),
         (-1, 0, ts("2000-01-01 01:00:00")), (None, 5, ts("2000-01-01 01:00:00"))],
        "account_id bigint, amount bigint, transaction_time timestamp_ntz")
    msgs = to_messages(rows).select(F.hex("key").alias("key"), F.col("value").cast("string"),
                                    F.unix_millis("timestamp").alias("ms")).collect()
    assert [tuple(r) for r in msgs] == [
        ("0000000000000001", "1,10,2000-01-01 01:00:00", 946688400000),
        ("0000000000000102", "258,,2000-01-01 13:00:00", 946731600987),
        ("FFFFFFFFFFFFFFFF", "-1,0,2000-01-01 01:00:00", 946688400000),
    ]
    payloads = [r["value"] for r in csv_payloads(rows).collect()]
    assert payloads[3] == ",5,2000-01-01 01:00:00"


def test_encode_then_decode_round_trips(spark):
    rows = spark.createDataFrame(
        [(i * 7919 - 50000, (i * 31) - 500 if i % 3 else None,
          dt.datetime(1999, 12, 31, 23, 0, 0) + dt.timedelta(seconds=i * 3607)) for i in range(200)],
        "account_id bigint, amount bigint, transaction_time timestamp_ntz")
    encoded = to_messages(rows).select(F.lit(None).cast("binary").alias("key"), "value",
                                       F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                       F.monotonically_increasing_id().alias("offset"),
                                       "timestamp", F.col("timestamp").alias("append_time"))
    back = decode_messages(encoded).where("valid").select("account_id", "amount",
                                                           "transaction_time")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


@pytest.mark.parametrize("payload", ["1,2,2000-01-01 00:00:00", '"-3","","2001-02-03 04:05:06.7"'])
def test_valid_rows_filter_keeps_plan_small(spark, payload):
    import contextlib
    import io

    decoded = decode_messages(messages(spark, [payload]))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        decoded.where("valid").select("account_id").explain("formatted")
    assert out.getvalue().count("RLIKE") <= 2
    assert decoded.where("valid").count() == 1
