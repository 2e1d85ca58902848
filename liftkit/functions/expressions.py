"""Column expressions shared by the jobs.

All of them are built-in Spark SQL functions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CUTOFF = "2019-02-18 00:00:00"
EPOCH = "1970-01-01 00:00:00"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal without time zone, so comparisons ignore the session zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast(T.TimestampNTZType())


def in_window(ts: str | Column, cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> Column:
    """True for times at or after the cutoff; a missing time is in no window."""
    return F.coalesce(col_of(ts) >= ntz_literal(cutoff), F.lit(False))


def clean_double(c: str | Column) -> Column:
    """Read NaN as missing, as the feature definitions treat both alike."""
    return F.nanvl(col_of(c).cast(T.DoubleType()), F.lit(None).cast(T.DoubleType()))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds.

    Written as count(CASE WHEN ...) rather than count_if, whose rewrite adds
    uniquely named helper aliases and so keeps otherwise identical
    aggregations from sharing one shuffle.
    """
    return F.count(F.when(cond, F.lit(1)))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less timestamp, as a double."""
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), col_of(ts))
    return micros.cast(T.DoubleType()) / F.lit(1_000_000.0)


def indicator(c: str | Column, value: str) -> Column:
    """1 when the column equals the value exactly, else 0 (missing gives 0)."""
    return F.when(col_of(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast(T.IntegerType())


def safe_log(x: str | Column) -> Column:
    """Natural log of positive values and 0 otherwise (missing stays missing)."""
    x = col_of(x)
    return F.when(x > 0, F.ln(x)).when(x.isNotNull(), F.lit(0.0))


def finish_stat(stat: str | Column, log_scale: bool, has_group: Column, digits: int = 6) -> Column:
    """Turn a per-client statistic into its integer feature.

    The statistic is rounded to ``digits`` decimals (so float noise such as
    9.999999999999998 does not truncate to 9), optionally log-scaled, a missing
    result becomes 0, and the value is truncated toward zero.  Clients without
    any group get NULL.
    """
    value = F.round(col_of(stat), digits)
    if log_scale:
        value = safe_log(value)
    value = F.coalesce(value, F.lit(0.0)).cast(T.LongType())
    return F.when(has_group, value)


def hash_rank_key(key: str | Column, salt: str) -> Column:
    """First 8 hex digits of MD5('<salt>:' + key), read as an unsigned integer.

    A portable, seed-like ordering key: any engine with MD5 computes the same
    value, so a split built on it does not depend on partitioning or run.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), col_of(key).cast(T.StringType())))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast(T.LongType())


def run_stamp(ts: str | Column) -> Column:
    """The ``yyyy-MM-dd-HH`` label that output names carry."""
    return F.date_format(col_of(ts), "yyyy-MM-dd-HH")


def run_stamp_now(now: dt.datetime | None = None) -> str:
    """The same label for a driver-side clock reading."""
    now = now or dt.datetime.now()
    return now.strftime("%Y-%m-%d-%H")
