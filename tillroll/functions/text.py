"""Text rules for delivered order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import NA_TOKENS

# A number: optional white space, an optional sign, digits with an optional
# point and digits (or a point and digits), an optional exponent, optional
# white space. Anything else ('inf', 'NaN', '12d', '$45.00', '1,000') is not.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# An ISO calendar date, optionally followed by a space or 'T' and a time of day.
ORDER_DATE_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?$"
)

ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# The day a delivered file belongs to: the date after 'sales_' in its name.
FILE_DAY_PATTERN = r"sales_(\d{4}-\d{2}-\d{2})"


# No NA token is longer than this many bytes; longer text skips the lookup.
_TOKEN_BYTES = max(len(t.encode("utf-8")) for t in NA_TOKENS)


def is_missing(c: Column) -> Column:
    """True when a text value is null, empty or an NA token (exact match).
    The byte-length guard (constant time) keeps long values such as names
    out of the token lookup, which would otherwise hash the whole text."""
    short = F.octet_length(c) <= F.lit(_TOKEN_BYTES)
    return c.isNull() | (short & ((c == F.lit("")) | c.isin(NA_TOKENS)))


def missing_to_null(c: Column) -> Column:
    return F.when(~is_missing(c), c)


def parse_number(c: Column) -> Column:
    """The decimal value of number text as a double, else null. Spark's cast
    trims the surrounding white space that the pattern allows."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_iso_day(c: Column) -> Column:
    """A strict ISO yyyy-MM-dd text as a date; anything else is null."""
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_order_date(c: Column) -> Column:
    """Order date text to a date, dropping a time of day; null if not accepted."""
    day = F.regexp_extract(c, ORDER_DATE_PATTERN, 1)
    return F.when(c.rlike(ORDER_DATE_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))


def file_day(source_file: Column) -> Column:
    """The date a delivered file is named for, or null."""
    return parse_iso_day(F.regexp_extract(source_file, FILE_DAY_PATTERN, 1))


def midnight_utc(day: Column) -> Column:
    """The moment at which a date begins in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)
