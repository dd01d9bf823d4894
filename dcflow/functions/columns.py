"""Column-level helpers shared by the cleaners and the analyses.

Everything here returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that the source extracts use for "no value" in text columns.
NULL_TOKENS = ("", "nan", "None")

# Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Whole numbers written as text: "2", " 2", "+2", "1.0", "3.000".
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def normalize_name(name: str) -> str:
    """Lower-case a column name, turn each run outside [a-z0-9] into one '_'."""
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


def without_outer_space(col: Column) -> Column:
    """Text without leading and trailing Unicode white space; far cheaper than a regular expression."""
    return F.btrim(col.cast("string"), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trim Unicode white space; the exact tokens '', 'nan' and 'None' become null."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = without_outer_space(col)
    return F.when(~trimmed.isin(*NULL_TOKENS), trimmed)


def whole_number(c: Column | str) -> Column:
    """Text naming a whole number ('2', ' 2', '1.0') as bigint; anything else null."""
    col = F.col(c) if isinstance(c, str) else c
    text = without_outer_space(col)
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("double").try_cast("long"))


def safe_double(c: Column | str) -> Column:
    """Number as double; unparseable text and NaN become null."""
    col = F.col(c) if isinstance(c, str) else c
    value = col.try_cast("double")
    return F.when(~F.isnan(value), value)


def day_from_text(c: Column | str) -> Column:
    """'YYYY-MM-DD' or 'YYYY/MM/DD', optionally followed by a time, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    text = without_outer_space(col)
    pattern = r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
    iso = F.concat_ws(
        "-",
        F.regexp_extract(text, pattern, 1),
        F.regexp_extract(text, pattern, 3),
        F.regexp_extract(text, pattern, 4),
    )
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


def month_from_text(c: Column | str) -> Column:
    """'YYYY-MM' as the first day of that month; anything else null."""
    col = F.col(c) if isinstance(c, str) else c
    text = without_outer_space(col)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}$"),
        F.try_to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd"),
    )


def to_timestamp_ntz(c: Column | str) -> Column:
    """A timestamp or timestamp text as a zone-less timestamp; bad values null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("timestamp_ntz")


def hours_between(end: Column | str, start: Column | str) -> Column:
    """Signed fractional hours from start to end (microsecond precision)."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return micros.cast("double") / F.lit(3.6e9)


def flag(condition: Column) -> Column:
    """Boolean as a 0/1 bigint flag, null staying null."""
    return condition.cast("long")


def clip_nullable(c: Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi] while keeping nulls null."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def round_half_even(c: Column, digits: int) -> Column:
    """Scale by 10^digits, round half to even, scale back (as NumPy rounds)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
