"""Message keys: an account id as 8 bytes, big-endian two's complement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_to_key(account: Column | str) -> Column:
    """8-byte big-endian key of a 64-bit account id (-1 gives FFFFFFFFFFFFFFFF).

    ``hex`` of a negative long is already its 16-digit two's complement; the
    left pad covers small positive ids.
    """
    return F.unhex(F.lpad(F.hex(F.col(account) if isinstance(account, str) else account), 16, "0"))


def key_to_account(key: Column | str) -> Column:
    """Signed 64-bit account id of an 8-byte key; null for a null key or any other length."""
    k = F.col(key) if isinstance(key, str) else key
    signed = F.conv(F.hex(k), 16, -10).cast("bigint")
    return F.when(F.length(k) == 8, signed)
