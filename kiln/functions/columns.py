"""Scalar column expressions: durations, keys, calendar terms, bands and hashes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values, nulls included, pass through."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def duration_minutes(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end``, exact to the microsecond.

    ``timestampdiff`` works on naive timestamps, which ``unix_micros`` rejects.
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def cross_key(*cols, sep: str = "_") -> Column:
    """Text key such as ``161_236``; null when any part is null.

    ``concat`` is used on purpose: ``concat_ws`` would skip a null part and
    give a key that names a different route.
    """
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def seeded_uniform(seed, *keys) -> Column:
    """Uniform number in [0, 1) from a seed and a key, independent of layout.

    ``u(s, k)`` is the first 8 hex digits of ``md5(s + ':' + k)`` read as an
    integer and divided by 2^32. Unlike ``rand`` or ``randomSplit`` it gives
    the same value for a row however the data is partitioned or retried.
    Several keys are joined with ``':'``.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append(_col(k).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def round_half_up(c, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(_col(c), digits)


def clip(c, lo=None, hi=None) -> Column:
    """Bound a value to [lo, hi], keeping nulls (``greatest`` would skip them)."""
    c = _col(c)
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def clipped_rate(num, den, unit: float = 1.0) -> Column:
    """``num / max(den / unit, 1)``: a rate whose denominator is at least one."""
    denom = _col(den).cast("double") / F.lit(float(unit))
    return _col(num).cast("double") / F.when(denom < 1.0, F.lit(1.0)).otherwise(denom)


# Duration bands of the prediction log, lower edges in minutes and labels.
DURATION_BANDS = [(10.0, "0-10 min"), (20.0, "10-20 min"), (30.0, "20-30 min")]
DURATION_TOP_BAND = "30+ min"


def band(c, edges=DURATION_BANDS, top: str = DURATION_TOP_BAND) -> Column:
    """Left-closed fixed bands: the first label below the first edge, and so on.

    Negative values fall in the first band; null stays null.
    """
    c = _col(c)
    expr = None
    for edge, label in edges:
        expr = (F.when(c < F.lit(edge), F.lit(label)) if expr is None
                else expr.when(c < F.lit(edge), F.lit(label)))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(top)))


def threshold_class(score, t, strict: bool = False) -> Column:
    """Class 1 when the score reaches the threshold (``>``, with ``strict``)."""
    s = _col(score)
    return ((s > F.lit(t)) if strict else (s >= F.lit(t))).cast("int")


# Special-event periods of the demand calendar, (month, first day, last day), ends included.
SPECIAL_EVENTS = [(5, 8, 14), (11, 20, 27), (12, 15, 25)]


def event_flag(date, periods=SPECIAL_EVENTS) -> Column:
    """1 when the date falls in any (month, first day, last day) period of any year."""
    d = _col(date)
    key = F.month(d) * 100 + F.dayofmonth(d)
    cond = None
    for month, first, last in periods:
        term = key.between(month * 100 + first, month * 100 + last)
        cond = term if cond is None else (cond | term)
    return cond.cast("int")


def calendar_columns(date, origin: str = "2023-01-01") -> dict:
    """Weekday (Monday 0), month, day of year, weekend flag, days since origin, event flag."""
    d = _col(date)
    weekday = F.weekday(d)
    return {
        "day_of_week": weekday,
        "month": F.month(d),
        "day_of_year": F.dayofyear(d),
        "is_weekend": (weekday >= 5).cast("int"),
        "days_since_start": F.datediff(d, F.to_date(F.lit(origin))),
        "is_special_event": event_flag(d),
    }


# Demand effects by weekday, Monday to Sunday.
WEEKLY_EFFECT = [-20, -10, 0, 10, 30, 40, 15]
# Demand effects by month, January to December.
MONTHLY_EFFECT = [-30, -15, 0, 5, 15, -10, -15, -5, 10, 15, 30, 50]
# Day of year at which the yearly cosine peaks.
YEARLY_PHASE = 15


def seasonal_columns(date, weekly=WEEKLY_EFFECT, monthly=MONTHLY_EFFECT,
                     phase: int = YEARLY_PHASE) -> dict:
    """Weekday and month effect lookups and ``cos(2 pi (doy - phase) / 365)``."""
    d = _col(date)
    week = F.array(*[F.lit(v) for v in weekly])
    months = F.array(*[F.lit(v) for v in monthly])
    return {
        "weekly_effect": F.element_at(week, F.weekday(d) + 1),
        "monthly_effect": F.element_at(months, F.month(d)),
        "yearly_cos": F.cos(F.lit(2.0 * math.pi) * (F.dayofyear(d) - F.lit(phase)) / F.lit(365.0)),
    }


def batch_key(ts) -> Column:
    """Batch identifier ``yyyyMMdd_HHmmss`` of a timestamp."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmmss")


def entity_key(prefix: str, n, width: int = 6) -> Column:
    """Identifier such as ``USER-000001``."""
    return F.format_string(f"{prefix}%0{width}d", _col(n))


def json_number(text) -> Column:
    """A JSON value's text as double when it is a finite decimal number; else null (so is ``5d``, which a cast accepts)."""
    t = F.trim(_col(text))
    v = F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))
    return F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None)).otherwise(v)


def int_valued(number, text=None) -> Column:
    """An integer-valued number as int, else null.

    ``number`` is the value when the JSON token was a number; ``text`` is the
    token's text when it was a string, which counts only when it holds a
    decimal integer.
    """
    n = _col(number)
    from_number = F.when((n == F.floor(n)) & n.between(-2147483648, 2147483647), n.cast("int"))
    if text is None:
        return from_number
    t = F.trim(_col(text))
    from_text = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
    return F.coalesce(from_number, from_text)


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) timestamps of a calendar month."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def month_label(year: int, month: int) -> str:
    """Zero-padded ``YYYY-MM``."""
    return f"{year:04d}-{month:02d}"


def next_month(year: int, month: int) -> tuple[int, int]:
    """The following calendar month; December rolls over to January."""
    return (year + 1, 1) if month == 12 else (year, month + 1)
