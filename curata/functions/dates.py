"""Date and time expressions: strict multi-format parsing and zone-free arithmetic.

Parsing never throws (even with ANSI mode on): each accepted format is turned
into an anchored regular expression whose groups are rearranged into ISO text
and then ``try_cast`` to ``TIMESTAMP_NTZ``.  Impossible calendar values such as
``2023-02-30`` or ``24:00:00`` cast to null instead of rolling over, and no
year range is imposed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curata.functions._col import as_col
from curata.functions.text import strip_ws

ISO_DATE = "YYYY-MM-DD"
ISO_DATETIME = "YYYY-MM-DD HH:MM:SS"
US_DATE = "MM/DD/YYYY"

# Formats the feeds are declared with.
FEED_DATE_FORMATS: tuple[str, ...] = (ISO_DATE, ISO_DATETIME)

_FIELD_WIDTH = {"year": 4, "month": 2, "day": 2, "hour": 2, "minute": 2, "second": 2}


def _compile(fmt: str) -> tuple[str, str]:
    """Turn a format such as ``MM/DD/YYYY`` into (regex, ISO replacement).

    Tokens are YYYY, MM, DD, HH, MM (minutes once HH has been seen) and SS;
    any other character must match literally.
    """
    pattern = []
    groups: dict[str, int] = {}
    i, in_time = 0, False
    while i < len(fmt):
        if fmt.startswith("YYYY", i):
            field, i = "year", i + 4
        elif fmt.startswith("HH", i):
            field, i, in_time = "hour", i + 2, True
        elif fmt.startswith("MM", i):
            field, i = ("minute" if in_time else "month"), i + 2
        elif fmt.startswith("DD", i):
            field, i = "day", i + 2
        elif fmt.startswith("SS", i):
            field, i = "second", i + 2
        else:
            pattern.append(re.escape(fmt[i]))
            i += 1
            continue
        if field in groups:
            raise ValueError(f"format {fmt!r} repeats {field}")
        groups[field] = len(groups) + 1
        pattern.append(f"([0-9]{{{_FIELD_WIDTH[field]}}})")
    for needed in ("year", "month", "day"):
        if needed not in groups:
            raise ValueError(f"format {fmt!r} lacks {needed}")

    def ref(field: str) -> str:
        return f"${groups[field]}" if field in groups else "00"

    iso = f"{ref('year')}-{ref('month')}-{ref('day')} {ref('hour')}:{ref('minute')}:{ref('second')}"
    return "^" + "".join(pattern) + "$", iso


def _attempts(c: Column, formats: Sequence[str]) -> list[Column]:
    text = strip_ws(c)
    out = []
    for fmt in formats:
        regex, iso = _compile(fmt)
        out.append(F.when(text.rlike(regex), F.regexp_replace(text, regex, iso).try_cast("timestamp_ntz")))
    return out


def parse_timestamp(c: Column | str, formats: Sequence[str] = FEED_DATE_FORMATS) -> Column:
    """Parse text with the first of ``formats`` that matches it whole and
    names a real calendar time; anything else becomes null."""
    return F.coalesce(*_attempts(as_col(c), formats))


def parse_format_index(c: Column | str, formats: Sequence[str] = FEED_DATE_FORMATS) -> Column:
    """1-based position of the format :func:`parse_timestamp` used, else null."""
    expr = None
    for pos, attempt in reversed(list(enumerate(_attempts(as_col(c), formats), start=1))):
        expr = F.when(attempt.isNotNull(), F.lit(pos)) if expr is None else F.when(attempt.isNotNull(), F.lit(pos)).otherwise(expr)
    return expr.cast("int")


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, as_col(c))


def ltz_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP instant."""
    return F.unix_micros(as_col(c))


def age_years(birth: Column | str, on: Column | str) -> Column:
    """Completed years between two dates; a birthday counts on its day and
    29 February birthdays fall on 1 March in other years."""
    b, d = F.to_date(as_col(birth)), F.to_date(as_col(on))
    years = F.year(d) - F.year(b)
    # Birthday not yet reached this year: compare (month, day) pairs.  A 29
    # February birthday in a non-leap year is reached on 1 March, which the
    # plain (month, day) comparison already gives since Feb 29 > Feb 28.
    before = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (years - F.when(before, 1).otherwise(0)).cast("int")
