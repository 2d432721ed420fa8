"""Joins against derived tables that should be small, with the size checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest derived table broadcast to every task (rows). A per-hour table over a
# century of event time has under 900,000 rows.
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Write ``df`` out and mark it for broadcast when it has at most ``max_rows`` rows.

    The table is written once below the session's checkpoint folder (so the
    work that derived it is not repeated and survives the loss of an
    executor), counted, and broadcast only within the bound; beyond it the
    join falls back to a shuffle join.
    """
    fixed = stored(df, "small-side")
    return F.broadcast(fixed) if fixed.count() <= max_rows else fixed


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table below the checkpoint folder and read it back.

    For derived rows that a job reads several times: later reads scan the
    narrow written table (with column pruning and filter pushdown) instead of
    recomputing it from raw input, and the table survives executor loss.
    """
    from hourwise.session import scratch_dir

    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
