"""The transaction wire format: ``account_id,amount,transaction_time``.

Three comma-separated fields with no header, spaces or line terminator. Each
field may be bare or wrapped in one pair of double quotes. The account is a
signed 64-bit integer, the amount is the same or empty (null), and the time is
``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1 to 6 digits, kept to the
millisecond. Decoding is strict: a payload either matches exactly or is
malformed; nothing is trimmed or repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.functions.timecols import col_of, to_millis

# Field shapes of the wire format (ASCII digits only).
_INT = r"-?[0-9]+"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
ACCOUNT_FIELD = rf'(?:{_INT}|"{_INT}")'
AMOUNT_FIELD = rf'(?:{_INT}|"{_INT}"|""|)'
TIME_FIELD = rf'(?:{_TIME}|"{_TIME}")'
# Whole-payload shape; \A and \z anchor at the very ends (no final line break allowed).
PAYLOAD_PATTERN = rf"\A{ACCOUNT_FIELD},{AMOUNT_FIELD},{TIME_FIELD}\z"

# Wire layout of the time field when encoding: 24-hour clock, whole seconds.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _unquote(field: Column) -> Column:
    return F.translate(field, '"', "")


def with_parsed_transaction(df: DataFrame, text: Column | str) -> DataFrame:
    """Strictly decode the CSV payload ``text`` of each row.

    Adds ``valid`` (boolean), ``account_id``, ``amount``, ``transaction_time``
    (zone-less, ms) and ``reason``: the typed fields when the payload is valid
    (``reason`` null), otherwise null fields and a short human-readable
    reason. A null payload is neither valid nor given a reason.

    ``valid`` is one pattern match plus ``try_`` casts of the split fields,
    none of which depends on the match. The reason is only worked out for
    rows that are not valid.
    """
    # Three one-row generator steps compute the text and its split, then the
    # unquoted fields, then the typed fields, each once per row. A filter on
    # ``valid`` (or on a typed field) stops above them instead of inlining
    # the whole decode into the pushed-down condition.
    def step(frame: DataFrame, **cols: Column) -> DataFrame:
        return frame.select("*", F.inline(F.array(F.struct(
            *[c.alias(name) for name, c in cols.items()]))))

    df = step(df, _csv_text=col_of(text), _csv_parts=F.split(col_of(text), ",", -1))
    t = F.col("_csv_text")
    parts = F.col("_csv_parts")
    df = step(df, _csv_shape=t.rlike(PAYLOAD_PATTERN),
              _csv_f1=_unquote(F.get(parts, 0)), _csv_f2=_unquote(F.get(parts, 1)),
              _csv_f3=_unquote(F.get(parts, 2)))
    f1, f2, f3 = F.col("_csv_f1"), F.col("_csv_f2"), F.col("_csv_f3")

    def digits(start: int, length: int) -> Column:
        return F.substring(f3, start, length).try_cast("int")

    seconds = F.concat(F.substring(f3, 18, 2), F.lit("."),
                       F.rpad(F.substring(f3, 21, 6), 6, "0")).try_cast("decimal(8,6)")
    df = step(df, _csv_account=f1.try_cast("bigint"),
              _csv_amount=F.when(f2 != "", f2.try_cast("bigint")),
              _csv_time=F.try_make_timestamp_ntz(digits(1, 4), digits(6, 2), digits(9, 2),
                                                 digits(12, 2), digits(15, 2), seconds))
    shape_ok = F.col("_csv_shape")
    account, amount, time = F.col("_csv_account"), F.col("_csv_amount"), F.col("_csv_time")
    valid = (shape_ok & account.isNotNull() & ((f2 == "") | amount.isNotNull())
             & time.isNotNull())
    n_fields = F.size(parts)
    reason = (
        F.when(t == "", F.lit("empty payload"))
        .when(n_fields != 3, F.concat(F.lit("expected 3 fields, found "), n_fields.cast("string")))
        .when(t.rlike(r"[\r\n\t]"), F.lit("line break or tab"))
        .when(t.rlike(r"(\A|,)\s|\s(,|\z)"), F.lit("space around a field"))
        .when(~shape_ok, F.lit("malformed field"))
        .when(account.isNull(), F.lit("account outside the 64-bit range"))
        .when((f2 != "") & amount.isNull(), F.lit("amount outside the 64-bit range"))
        .otherwise(F.lit("not a calendar time")))
    out = df.withColumn("valid", F.coalesce(valid, F.lit(False)))
    is_valid = F.col("valid")
    return out.select(
        "*",
        F.when(is_valid, account).alias("account_id"),
        F.when(is_valid, amount).alias("amount"),
        F.when(is_valid, to_millis(time)).alias("transaction_time"),
        F.when(~is_valid & t.isNotNull(), reason).alias("reason")).drop(
            "_csv_text", "_csv_parts", "_csv_shape", "_csv_f1", "_csv_f2", "_csv_f3",
            "_csv_account", "_csv_amount", "_csv_time")


def encode_transaction(account: Column | str, amount: Column | str, time: Column | str) -> Column:
    """Render the wire payload: fields joined by commas, nulls as empty fields.

    Integers print in plain decimal; the time prints on a 24-hour clock with a
    four-digit year and its fraction of a second dropped.
    """
    def field(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))
    return F.concat_ws(
        ",",
        field(col_of(account).cast("string")),
        field(col_of(amount).cast("string")),
        field(F.date_format(col_of(time), WIRE_TIME_FORMAT)),
    )
