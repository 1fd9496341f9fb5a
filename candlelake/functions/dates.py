"""Typing mixed date and timestamp text by the project's rules.

Dates (``parse_date``): surrounding white space is stripped, then the first
form that reads wins: ``yyyy-MM-dd``; ``d-MMM-yyyy``; ``d-MMM-yy``;
``yyyy-MM-dd HH:mm:ss`` (date part kept); an ISO 8601 calendar date or
date-time, extended or basic, with an optional ``Z`` or offset. Month
abbreviations are English in any case. Two-digit years 69-99 are 19xx and
00-68 are 20xx. Impossible dates and ISO week dates do not read.

Timestamps (``parse_timestamp``): ``yyyy-MM-dd HH:mm:ss``, then ISO 8601
date-time or date (a date alone is midnight). A zone or offset is dropped,
never converted, and fractions are kept to the microsecond. Everything is
built from regular expressions and ``try_cast`` so a value never depends on the
host or session time zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

_YMD = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_DMY4 = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$"
_DMY2 = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"
_YMD_HMS = r"^(\d{4})-(\d{1,2})-(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$"
_ISO = (
    r"^(?=\d{4}-\d{2}-\d{2}|\d{8})(\d{4})-?(\d{2})-?(\d{2})"  # both dashes or none
    r"(?:[Tt ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?)?"
    r"(?:[Zz]|[+-]\d{2}(?::?\d{2}(?::?\d{2}(?:[.,]\d+)?)?)?)?$"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _int(text: Column) -> Column:
    return F.when(text != "", text.try_cast("int"))


def _date_of(y: Column, m: Column, d: Column) -> Column:
    return F.format_string("%04d-%02d-%02d", y, m, d).try_cast("date")


def _timestamp_of(y, m, d, hh, mi, ss, frac: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d %02d:%02d:%02d.%s", y, m, d, hh, mi, ss, frac)
    return text.try_cast("timestamp_ntz")


def _month(abbrev: Column) -> Column:
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(abbrev))
    return F.when(pos > 0, pos.cast("int"))


def _ymd_hms(text: Column) -> Column:
    p = _YMD_HMS
    g = [_int(_group(text, p, i)) for i in range(1, 7)]
    return F.when(text.rlike(p), _timestamp_of(*g, F.lit("000000")))


def _iso(text: Column) -> Column:
    p = _ISO
    y, m, d = (_int(_group(text, p, i)) for i in (1, 2, 3))
    hh, mi, ss = (F.coalesce(_int(_group(text, p, i)), F.lit(0)) for i in (4, 5, 6))
    frac = F.rpad(F.substring(_group(text, p, 7), 1, 6), 6, "0")
    return F.when(text.rlike(p), _timestamp_of(y, m, d, hh, mi, ss, frac))


def _stripped_once(text: Column, parse: Callable[[Column], Column]) -> Column:
    """``parse`` of the stripped text, bound to a name so that the rules don't each strip it again."""
    return F.transform(F.array(strip(text)), parse)[0]


def _timestamp(s: Column) -> Column:
    return F.coalesce(_ymd_hms(s), _iso(s))


def parse_timestamp(text: Column, stripped: bool = False) -> Column:
    """Wall-clock TIMESTAMP_NTZ from text; null when empty or unreadable.

    Pass ``stripped=True`` when the text has already been through ``strip``.
    """
    return _timestamp(text) if stripped else _stripped_once(text, _timestamp)


def _date(s: Column) -> Column:
    ymd = F.when(s.rlike(_YMD), _date_of(*(_int(_group(s, _YMD, i)) for i in (1, 2, 3))))
    dmy4 = F.when(
        s.rlike(_DMY4),
        _date_of(_int(_group(s, _DMY4, 3)), _month(_group(s, _DMY4, 2)), _int(_group(s, _DMY4, 1))),
    )
    yy = _int(_group(s, _DMY2, 3))
    dmy2 = F.when(
        s.rlike(_DMY2),
        _date_of(
            F.when(yy >= 69, yy + 1900).otherwise(yy + 2000),
            _month(_group(s, _DMY2, 2)),
            _int(_group(s, _DMY2, 1)),
        ),
    )
    return F.coalesce(ymd, dmy4, dmy2, F.to_date(_ymd_hms(s)), F.to_date(_iso(s)))


def parse_date(text: Column) -> Column:
    """DATE from text; null when empty or unreadable."""
    return _stripped_once(text, _date)


def is_blank(text: Column) -> Column:
    """Null, or nothing left after stripping."""
    return text.isNull() | (strip(text) == "")


def date_ok(text: Column) -> Column:
    """True when the text is blank or reads as a date."""
    return is_blank(text) | parse_date(text).isNotNull()


def timestamp_ok(text: Column) -> Column:
    """True when the text is blank or reads as a timestamp."""
    return is_blank(text) | parse_timestamp(text).isNotNull()
