"""Timestamp text to instants and UTC dates, independent of the session time zone.

Export timestamps come in three spellings of the same kind of value:
``2024-01-05 10:22:33.123000`` (UTC, no zone), ``2024-01-05T10:22:33.123Z`` and
``2024-01-05T13:22:33+03:00``. Text without a zone gets an explicit ``Z`` before the
cast, so the instant never depends on ``spark.sql.session.timeZone``; the UTC calendar
date is then taken from microseconds since the epoch. Unreadable text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
_ZONE_SUFFIX = r":\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$"
_DATE_ONLY = r"^\d{4}-\d{1,2}-\d{1,2}$"
_NO_SECONDS = r"^([^ T]+[ T]\d{1,2}:\d\d)(?=$|Z|[+-])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_from_text(text: Column | str) -> Column:
    """TIMESTAMP of the instant written in ``text``; no zone means UTC."""
    c = F.trim(_col(text))
    c = F.when(c.rlike(_DATE_ONLY), F.concat(c, F.lit("T00:00:00"))).otherwise(
        F.regexp_replace(c, _NO_SECONDS, "$1:00"))
    zoned = F.when(c.rlike(_ZONE_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return zoned.try_cast("timestamp")


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    micros = F.unix_micros(_col(instant))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_from_text(text: Column | str) -> Column:
    """UTC date of the instant written in ``text`` (offsets honoured)."""
    return utc_date(instant_from_text(text))


def month_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "month")


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", _col(day)).cast("date")


def days_before(as_of: str, days: int) -> Column:
    """``as_of - days`` as a DATE literal, so filters on it reach the Parquet scan."""
    return F.date_sub(F.lit(as_of).cast("date"), days)


def datetime_from_parts(parts_text: Column | str) -> Column:
    """Zone-less minute timestamp from ``"y, m, d, h, mi[, s[, us]]"`` text.

    Seconds and microseconds are dropped. NULL when fewer than five parts exist, a part
    is not a whole number, or the parts form no valid date-time (such as month 13).
    """
    parts = F.split(_col(parts_text), ", ")
    ints = [F.get(parts, i).try_cast("int") for i in range(5)]
    return F.try_make_timestamp_ntz(*ints, F.lit(0))
