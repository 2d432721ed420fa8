"""Small hand-built inputs for unit tests. Every payload here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourwise import schemas

BASE_APPEND = dt.datetime(2000, 1, 1, 0, 0, 0)


def messages(spark: SparkSession, payloads, keys=None, arrivals=None, timestamps=None) -> DataFrame:
    """A topic with one message per payload (str, bytes or None), partition 0, offsets from 100."""
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p.encode("utf-8") if isinstance(p, str) else bytes(p))
        key = None if keys is None else keys[i]
        arrival = arrivals[i] if arrivals is not None else BASE_APPEND + dt.timedelta(seconds=i)
        stamp = timestamps[i] if timestamps is not None else arrival
        rows.append((key, value, "transactions", 0, 100 + i, stamp, arrival))
    return spark.createDataFrame(rows, schemas.MESSAGES)


def ts(text: str) -> dt.datetime:
    """A naive datetime from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text)
