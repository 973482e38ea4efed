"""Column expressions that clean the raw card feed.

Bad input gives NULL rather than an error, so one malformed row cannot fail a
job over billions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats accepted for the feed's transaction time, in the order they are tried.
TXN_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm", "MM/dd/yyyy", "dd-MMM-yyyy"]

# Whole-value spelling fixes applied to merchant categories after normalisation.
CATEGORY_FIXES = {"resturant": "restaurant"}

# Text values read as true or false once stripped and lower-cased.
TRUE_WORDS = ["true", "yes", "1"]
FALSE_WORDS = ["false", "no", "0"]

_EDGE_SPACE = r"^\s+|\s+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col) -> Column:
    """Remove white space (spaces, tabs, newlines) from both ends; ``trim`` removes only spaces."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def normalize_category(col) -> Column:
    """Lower-case and strip surrounding white space; NULL stays NULL."""
    return strip_space(F.lower(_c(col)))


def replace_values(col, mapping: dict[str, str]) -> Column:
    """Replace whole values by a small fixed mapping (a typo table)."""
    expr = _c(col)
    out = expr
    for old, new in mapping.items():
        out = F.when(expr == F.lit(old), F.lit(new)).otherwise(out)
    return out


def clean_category(col) -> Column:
    """Merchant category: normalised and with known misspellings fixed."""
    return replace_values(normalize_category(col), CATEGORY_FIXES)


def empty_to_null(col) -> Column:
    """The empty string becomes NULL; a blank value like ``'  '`` is kept."""
    return F.nullif(_c(col), F.lit(""))


def parse_number(col) -> Column:
    """Parse text as a double; unparseable text, NaN and infinities give NULL."""
    num = _try_double(_c(col))
    return F.when(F.isnan(num) | (F.abs(num) == F.lit(float("inf"))), F.lit(None).cast("double")) \
        .otherwise(num)


def _try_double(col: Column) -> Column:
    return col.try_cast("double")


def clean_amount(col) -> Column:
    """Money text to a positive double: drop every ``$``, strip, parse, absolute value."""
    stripped = strip_space(F.regexp_replace(_c(col), r"\$", ""))
    return F.abs(parse_number(stripped))


def parse_flag(col) -> Column:
    """Yes/no text to a boolean: true/yes/1 and false/no/0 after strip and lower-case."""
    norm = normalize_category(col)
    return (F.when(norm.isin(*TRUE_WORDS), F.lit(True))
            .when(norm.isin(*FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def flag_is_valid(col) -> Column:
    """True when a non-null flag text is one of the accepted words."""
    return normalize_category(col).isin(*(TRUE_WORDS + FALSE_WORDS))


def range_to_null(col, lo, hi) -> Column:
    """Keep values within ``lo..hi`` inclusive; others become NULL and the row stays."""
    c = _c(col)
    return F.when(c.between(lo, hi), c)


def parse_timestamp_ntz(col, formats: list[str] = TXN_TIME_FORMATS) -> Column:
    """Parse text against several formats, first match wins, as a zone-free timestamp.

    ``try_to_timestamp`` screens each format without raising; the wall-clock
    value is then built with ``to_timestamp_ntz`` so the session time zone
    cannot shift it.
    """
    c = _c(col)
    branches = None
    for fmt in formats:
        ok = F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
        value = F.to_timestamp_ntz(c, F.lit(fmt))
        branches = F.when(ok, value) if branches is None else branches.when(ok, value)
    return branches


def hour_of_day(ts) -> Column:
    return F.hour(_c(ts))


def day_of_week(ts) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(_c(ts))


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def is_night(hour) -> Column:
    """1 for hours before 6 or after 22; hour 22 and a missing hour give 0."""
    h = _c(hour)
    return flag((h < 6) | (h > 22))
