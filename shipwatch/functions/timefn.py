"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value, divisor: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    v = _col(value)
    return ((v - F.pmod(v, F.lit(int(divisor)))) / F.lit(int(divisor))).cast("long")


def ceil_div(value, divisor: int) -> Column:
    """Exact integer ceiling division of a long column by a positive constant."""
    return -floor_div(-_col(value), divisor)


def window_floor(ts, size_seconds: int) -> Column:
    """Start of the epoch-aligned window of ``size_seconds`` holding ``ts``.

    Works on microseconds since the epoch, so the result is the same in any
    session time zone; null stays null.
    """
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_seconds * MICROS)))


def shift_seconds(ts, seconds) -> Column:
    """``ts`` moved by a number of seconds (a literal or a column)."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + secs.cast("long") * MICROS)


def utc_day(ts) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), 86400 * MICROS).cast("int"))


def hop_starts(ts, size_seconds: int, slide_seconds: int) -> Column:
    """Array of the starts of every sliding window holding ``ts``.

    Windows are epoch-aligned, ``slide_seconds`` apart and ``size_seconds``
    long, with ``start <= ts < start + size``.
    """
    last = window_floor(ts, slide_seconds)
    count = size_seconds // slide_seconds
    return F.array(*[shift_seconds(last, -k * slide_seconds) for k in range(count)])


def iso_seconds(ts) -> Column:
    """Whole-second ISO-8601 text in UTC ending in ``Z``; fractions are dropped."""
    secs = floor_div(F.unix_micros(_col(ts)), MICROS)
    day = floor_div(secs, 86400)
    sod = secs - day * 86400

    def two(x):
        return F.lpad(x.cast("long").cast("string"), 2, "0")

    return F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
                    two(floor_div(sod, 3600)), F.lit(":"), two(floor_div(F.pmod(sod, 3600), 60)),
                    F.lit(":"), two(F.pmod(sod, 60)), F.lit("Z"))


_ZONE_SUFFIX = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)?$"


def parse_iso_utc(text) -> Column:
    """ISO-8601 text to a timestamp; no offset means UTC; unreadable gives null."""
    t = F.trim(_col(text))
    with_zone = F.when(t.rlike(_ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(_ISO_SHAPE), with_zone.try_cast("timestamp"))


def normalize_timestamps(df, cols: list[str], strict: bool = True):
    """Convert text or timestamp columns to UTC timestamps (no offset means UTC).

    With ``strict`` a non-null value that cannot be read fails the job
    (``raise_error``); otherwise it becomes null.
    """
    out = {}
    for c in cols:
        if df.schema[c].dataType.typeName() == "string":
            parsed = parse_iso_utc(c)
            if strict:
                parsed = F.when(F.col(c).isNotNull() & parsed.isNull(),
                                F.raise_error(F.concat(F.lit(f"unreadable timestamp in {c}: "), F.col(c)))
                                .cast("timestamp")).otherwise(parsed)
            out[c] = parsed
        elif df.schema[c].dataType.typeName() in ("timestamp", "timestamp_ntz"):
            out[c] = F.col(c).cast("timestamp")
        else:
            raise TypeError(f"column {c} is neither text nor a timestamp")
    return df.withColumns(out)


def tumble(df, time_col: str, size_seconds: int):
    """Add ``window_start``/``window_end`` of the tumbling window holding ``time_col`` (null times dropped)."""
    start = window_floor(time_col, size_seconds)
    return (df.where(F.col(time_col).isNotNull())
            .withColumns({"window_start": start, "window_end": shift_seconds(start, size_seconds)}))


def hop(df, time_col: str, size_seconds: int, slide_seconds: int):
    """One row per sliding window holding ``time_col``, with ``window_start``/``window_end``."""
    start = F.explode(hop_starts(time_col, size_seconds, slide_seconds))
    out = df.where(F.col(time_col).isNotNull()).withColumn("window_start", start)
    return out.withColumn("window_end", shift_seconds("window_start", size_seconds))
