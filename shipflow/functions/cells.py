"""Cleaning of spreadsheet cells that arrive as text.

All expressions are built-in Spark functions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date spellings, as one anchored pattern per sheet. After the separators are turned into
# dashes, every accepted spelling reads as an ISO date (one- or two-digit month and day).
# Shipment sheet: yyyy-MM-dd, yyyy.MM.dd, yyyy/M/d.
SHIPMENT_DATE_FORMATS = r"^\d{4}(-\d{2}-\d{2}|\.\d{2}\.\d{2}|/\d{1,2}/\d{1,2})$"
# Inventory sheet: yyyy-MM-dd, yyyy.MM.dd.
INVENTORY_DATE_FORMATS = r"^\d{4}(-\d{2}-\d{2}|\.\d{2}\.\d{2})$"
# Hourly counter sheet: yyyy-MM-dd, yyyy/M/d, yyyy.M.d.
HOURLY_DATE_FORMATS = r"^\d{4}(-\d{2}-\d{2}|/\d{1,2}/\d{1,2}|\.\d{1,2}\.\d{1,2})$"
WHITESPACE = " \t\n\r\f\u000b"

NUMBER_PATTERN = r"^-?\d+(\.\d+)?$"
DIGITS_PATTERN = r"^\d+$"
AMOUNT_TYPE = "decimal(18,2)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove white space at both ends."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """A cell that is empty or only white space becomes null; other text is kept exactly."""
    c = col_(c)
    return F.when(strip(c) == "", F.lit(None).cast("string")).otherwise(c)


def is_blank(c) -> Column:
    c = col_(c)
    return c.isNull() | (strip(c) == "")


def parse_date(c, pattern: str = SHIPMENT_DATE_FORMATS) -> Column:
    """Trimmed text in one of the accepted spellings as a date; impossible dates and other text give null."""
    t = strip(c)
    return F.when(t.rlike(pattern), F.translate(t, "./", "--").try_cast("date"))


def number_text(c) -> Column:
    """Trimmed text without thousands commas when it is a plain signed decimal, else null."""
    t = F.regexp_replace(strip(c), ",", "")
    return F.when(t.rlike(NUMBER_PATTERN), t)


def parse_number(c, to_type: str = "double") -> Column:
    return number_text(c).try_cast(to_type)


def parse_amount(c) -> Column:
    return parse_number(c, AMOUNT_TYPE)


def parse_digits(c) -> Column:
    """Digits only (after trimming) as a long, else null."""
    t = strip(c)
    return F.when(t.rlike(DIGITS_PATTERN), t).try_cast("bigint")


def sum0(c, to_type: str | None = None) -> Column:
    """Sum with nulls skipped and 0 when every value is null."""
    s = F.sum(col_(c))
    if to_type:
        s = s.cast(to_type)
    zero = F.lit(0).cast(to_type) if to_type else F.lit(0)
    return F.coalesce(s, zero)


def shortest_text(c) -> Column:
    """A number as its shortest decimal text: 1200 rather than 1200.0, 12.5 as is, never in scientific notation."""
    c = col_(c)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(c.isNull(), None).when(whole, F.floor(c).cast("bigint").cast("string")).otherwise(
        F.coalesce(F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"\.?0+$", ""), c.cast("string")))
