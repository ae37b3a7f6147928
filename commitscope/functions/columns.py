"""Column -> Column helpers used by every metric.

All helpers build native Spark expressions, so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Label printed for a missing author name in the tenure report.
UNKNOWN_AUTHOR = "Inconnu"
# Text printed for a NULL value in chart labels.
MISSING_LABEL = "n/a"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- predicates -------------------------------------------------------------


def message_contains(col: ColumnOrName, word: str) -> Column:
    """True when ``col`` contains ``word`` as a substring, case folded.

    A NULL message gives NULL, which filters and conditional counts treat as
    false.  An empty word matches every non-NULL message.
    """
    return F.lower(_col(col)).contains(F.lower(F.lit(word)))


def status_is(col: ColumnOrName, status: str) -> Column:
    """Case-insensitive equality; white space stays significant."""
    return F.lower(_col(col)) == F.lower(F.lit(status))


def non_empty(col: ColumnOrName) -> Column:
    """Neither NULL nor the empty string."""
    c = _col(col)
    return c.isNotNull() & (c != F.lit(""))


def trim_space(col: ColumnOrName) -> Column:
    """Strip white space (blank, tab, line breaks) from both ends."""
    return F.regexp_replace(_col(col), r"^\s+|\s+$", "")


def normalised_key(col: ColumnOrName) -> Column:
    """Trimmed, lower-cased text; NULL when nothing is left."""
    t = F.lower(trim_space(col))
    return F.when(t != F.lit(""), t)


def in_half_open_range(col: ColumnOrName, start: str | _dt.date, end: str | _dt.date) -> Column:
    """``start <= col < end`` with both bounds at midnight; NULL is outside.

    The bounds are typed TIMESTAMP_NTZ literals, so the comparison is pushed
    into the Parquet scan as a row-group filter.
    """
    c = _col(col)
    return (c >= _midnight(start)) & (c < _midnight(end))


def _midnight(value: str | _dt.date | _dt.datetime) -> Column:
    if isinstance(value, _dt.datetime):
        ts = value
    elif isinstance(value, _dt.date):
        ts = _dt.datetime(value.year, value.month, value.day)
    else:
        ts = _dt.datetime.fromisoformat(str(value))
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# --- arithmetic -------------------------------------------------------------


def lines_changed(*cols: ColumnOrName) -> Column:
    """Sum of the given totals; NULL as soon as any of them is NULL."""
    out = _col(cols[0])
    for c in cols[1:]:
        out = out + _col(c)
    return out


def ratio_half_up(num: ColumnOrName, den: ColumnOrName, scale: int = 4, zero: float | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as a double.

    NULL when either side is NULL.  A zero divisor gives ``zero`` (NULL when
    ``zero`` is None).  The quotient is computed in exact decimal integer
    arithmetic, so no intermediate rounding step can move the result.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    p = 10**scale
    q = F.call_function("div", F.abs(n) * F.lit(2 * p) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    value = signed.cast("double") / F.lit(float(p))
    zero_value = F.lit(None).cast("double") if zero is None else F.lit(float(zero))
    return F.when(n.isNull() | d.isNull(), F.lit(None).cast("double")).when(d == 0, zero_value).otherwise(value)


def ratio(num: ColumnOrName, den: ColumnOrName, scale: int = 4) -> Column:
    """Division rounded half up to ``scale`` decimals; NULL for a zero or NULL divisor."""
    return ratio_half_up(num, den, scale)


def ratio_or_zero(num: ColumnOrName, den: ColumnOrName, scale: int = 4) -> Column:
    """As :func:`ratio`, but 0 when the divisor is 0 (NULL stays NULL)."""
    return ratio_half_up(num, den, scale, zero=0.0)


def mean_half_up(col: ColumnOrName, scale: int = 4) -> Column:
    """Aggregate: mean of the non-NULL values rounded half up; NULL if none."""
    c = _col(col)
    return ratio_half_up(F.sum(c), F.count(c), scale)


def with_default(col: ColumnOrName, value: object) -> Column:
    """``col``, or ``value`` where it is NULL."""
    return F.coalesce(_col(col), F.lit(value))


# --- dates ------------------------------------------------------------------


def commit_day(col: ColumnOrName) -> Column:
    """Calendar day of a timestamp (time of day dropped)."""
    return F.to_date(_col(col))


def commit_month(col: ColumnOrName) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_col(col)), "month")


def days_between(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Calendar days from the day of ``first`` to the day of ``last``."""
    return F.datediff(F.to_date(_col(last)), F.to_date(_col(first)))


def seconds_between(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Seconds from ``first`` to ``last``, two times without a zone, to the microsecond; negative if ``last`` is earlier."""
    gap = _col(last) - _col(first)
    hours = F.extract(F.lit("DAY"), gap).cast("bigint") * 24 + F.extract(F.lit("HOUR"), gap)
    minutes = hours * 60 + F.extract(F.lit("MINUTE"), gap)
    return (minutes * 60).cast("decimal(20,6)") + F.extract(F.lit("SECOND"), gap)


def parse_commit_date(col: ColumnOrName) -> Column:
    """``YYYY-MM-DD`` text to a date; impossible dates (2023-02-30) give NULL."""
    return F.try_to_date(_col(col), "yyyy-MM-dd")


def iso_weekday(col: ColumnOrName) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_col(col)) + F.lit(1)


def extract_matches(col: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """All non-overlapping matches of a Java regular expression (or one group of each), as an array."""
    return F.regexp_extract_all(_col(col), F.lit(pattern), group)


# --- labels -----------------------------------------------------------------


def as_label(col: ColumnOrName) -> Column:
    """Any value as text; NULL prints as ``n/a``.  Integers print without separators."""
    return F.coalesce(_col(col).cast("string"), F.lit(MISSING_LABEL))


def two_decimals(col: ColumnOrName) -> Column:
    """A number as text rounded half up to exactly two decimals (``2.33``, ``0.50``)."""
    return F.coalesce(_col(col).cast("decimal(38,2)").cast("string"), F.lit(MISSING_LABEL))


def row_label(fields: Sequence[tuple[str, Column]], sep: str = "<br>", trailing: bool = False) -> Column:
    """Join ``caption: value`` parts with ``sep``; values must already be text."""
    parts = [F.concat(F.lit(f"{caption}: "), value) for caption, value in fields]
    label = F.concat_ws(sep, *parts)
    return F.concat(label, F.lit(sep)) if trailing else label


def all_columns_equal(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """True when every pair is equal, NULLs comparing equal to each other."""
    out = F.lit(True)
    for a, b in pairs:
        out = out & a.eqNullSafe(b)
    return out
