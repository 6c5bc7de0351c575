"""Column expressions shared by the jobs.  All are Spark built-ins, so they
stay inside whole-stage code generation and never call back into Python."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..tables import MONEY_TYPE

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000
_NEGATIVE_HEX_LEADS = ["8", "9", "A", "B", "C", "D", "E", "F"]


def base64_decimal(col: Column | str, scale: int = 2) -> Column:
    """Base64 text of a big-endian two's-complement unscaled integer to a decimal.

    ``AeA=`` is 4.80 and ``/w==`` is -0.01 at scale 2.  Leading bytes that only
    repeat the sign don't count; what doesn't fit decimal(18,2) gives NULL.
    The sign is extended to 64 bits before ``conv`` reads it as signed.
    """
    col = F.col(col) if isinstance(col, str) else col
    hexed = F.regexp_replace(F.hex(F.try_to_binary(col, F.lit("base64"))), "^(?:(?:00)+(?=[0-7])|(?:FF)+(?=[89A-F]))", "")
    negative = F.substring(hexed, 1, 1).isin(_NEGATIVE_HEX_LEADS)
    padded = F.when(negative, F.lpad(hexed, 16, "F")).otherwise(F.lpad(hexed, 16, "0"))
    signed = F.conv(padded, 16, -10)
    fits = (F.length(hexed) <= 16) & (F.length(hexed) > 0)
    unscaled = F.when(fits, signed.cast("decimal(20,0)"))
    return (unscaled / F.lit(10 ** scale)).try_cast(f"decimal(18,{scale})")


def utc_text_to_ntz(col: Column | str) -> Column:
    """ISO text such as ``2025-01-01T13:59:46Z`` to timestamp_ntz holding UTC."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, "Z$", "").try_cast("timestamp_ntz")


def millis_to_utc_ntz(col: Column | str) -> Column:
    """Epoch milliseconds to timestamp_ntz holding UTC, whatever the session zone."""
    col = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", col, F.expr(_EPOCH_NTZ))


def instant_to_utc_ntz(col: Column | str) -> Column:
    """A timestamp (an instant) to timestamp_ntz holding its UTC wall time."""
    col = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_EPOCH_NTZ))


def instant_utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp (an instant), whatever the session zone."""
    col = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / _MICROS_PER_DAY).cast("int"))


def date_key(col: Column | str) -> Column:
    """The date of a UTC timestamp_ntz (or a date) as a yyyyMMdd integer."""
    col = F.col(col) if isinstance(col, str) else col
    d = col.cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def money(col: Column) -> Column:
    """Cast a money expression to the warehouse's decimal(18,2)."""
    return col.cast(MONEY_TYPE)
