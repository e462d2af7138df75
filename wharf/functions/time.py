"""Zone-free time expressions.

Timestamps in this library are wall-clock values without a zone
(``timestamp_ntz``). These helpers never pass through the session time zone,
so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]{1,9})?)?)(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def wall_clock(value: dt.datetime | str) -> Column:
    """A timestamp_ntz literal that reads the same in every session zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def hour_bucket(ts: Column) -> Column:
    """Floor a timestamp_ntz to its whole hour on the wall clock."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def truncate(ts: Column, unit: str) -> Column:
    """Floor a timestamp_ntz to a 'day', 'hour' or 'minute' on the wall clock."""
    unit = unit.lower()
    zero = F.lit(0)
    if unit == "day":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), zero, zero, zero)
    if unit == "hour":
        return hour_bucket(ts)
    if unit == "minute":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), zero)
    raise ValueError(f"unsupported bucket unit: {unit}")


def to_local(ts: Column, source_zone: str = "UTC", target_zone: str = "America/New_York") -> Column:
    """Move a zone-free wall-clock time from one zone's clock to another's."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), ts)


def epoch_seconds_to_utc(seconds: Column) -> Column:
    """UTC wall-clock timestamp_ntz of a number of seconds since 1970-01-01 UTC.

    Fractions of a second are kept to the microsecond; numbers beyond the
    range of timestamps give NULL.
    """
    micros = F.try_multiply(seconds.try_cast("decimal(38,6)"), F.lit(1000000)).try_cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def iso_text_to_utc(text: Column) -> Column:
    """UTC wall-clock timestamp_ntz of ISO-8601 text such as '2024-11-03T05:00:00Z'.

    Text without an offset is taken as UTC; an explicit offset is applied.
    """
    day = F.regexp_extract(text, _ISO, 1)
    clock = F.regexp_extract(text, _ISO, 2)
    offset = F.regexp_extract(text, _ISO, 3)
    local = F.concat(day, F.lit(" "), clock).try_cast("timestamp_ntz")
    digits = F.regexp_replace(offset, "[^0-9]", "")
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        F.length(digits) == 4,
        sign * (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")),
    ).otherwise(F.lit(0))
    return F.when(
        text.rlike(_ISO), F.timestamp_add("MINUTE", -offset_minutes, local)
    )
