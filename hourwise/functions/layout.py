"""Payloads whose only fault is their layout, brought into the wire format.

Other producers write the same three fields with semicolons, with blanks or byte-order
marks around them, with the digits of another script, or with an ISO time and its UTC
offset. None of this leaves any doubt about what is meant.
"""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte-order mark, carriage return, space and tab.
PADDING = "\ufeff\r \t"
# Quote, date, time, UTC offset of at most 18 hours, quote.
_ISO_TIME = (r'\A("?)([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)'
             r'(Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?("?)\z')


@cache
def foreign_digits() -> tuple[str, str]:
    """All decimal digits outside ASCII, and the ASCII digit of each."""
    found = [c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isdecimal()]
    return "".join(found), "".join(str(int(c)) for c in found)


def plain_layout(text: Column) -> tuple[Column, Column]:
    """The payload in the wire format, and the minutes its time is ahead of UTC.

    Text that is more than badly laid out comes back as some other malformed payload,
    so the result needs the strict decode.
    """
    foreign, ascii_digits = foreign_digits()
    fields = F.transform(F.split(F.translate(text, ";" + foreign, "," + ascii_digits), ","),
                         lambda field: F.btrim(field, F.lit(PADDING)))
    time = F.get(fields, 2)
    offset = F.regexp_extract(time, _ISO_TIME, 4)
    minutes = (F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int"))
    plain = F.array_join(F.transform(fields, lambda field, at: F.when(
        at == 2, F.regexp_replace(field, _ISO_TIME, "$1$2 $3$5")).otherwise(field)), ",")
    return plain, F.coalesce(F.when(offset.startswith("-"), -minutes).otherwise(minutes), F.lit(0))
