"""Time helpers. Event times are zone-less (TIMESTAMP_NTZ) and read as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_millis(ts: Column | str) -> Column:
    """Truncate a zone-less time to whole milliseconds (the event-time precision).

    ``date_trunc`` works on instants, so the value is read as UTC and cast back;
    the session zone is UTC (see :func:`hourwise.session.configure`).
    """
    return F.date_trunc("millisecond", col_of(ts)).cast("timestamp_ntz")


def as_utc_instant(ntz: Column | str) -> Column:
    """Read a zone-less time as a UTC instant (TIMESTAMP). Needs a UTC session."""
    return col_of(ntz).cast("timestamp")


def as_zoneless(instant: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ. Needs a UTC session."""
    return col_of(instant).cast("timestamp_ntz")


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP or (UTC-read) TIMESTAMP_NTZ value."""
    return F.unix_millis(col_of(ts).cast("timestamp"))


def hour_start(ts: Column | str) -> Column:
    """Start of the epoch-aligned UTC hour holding a zone-less time; before 1970 rounds down."""
    return F.date_trunc("hour", col_of(ts)).cast("timestamp_ntz")
