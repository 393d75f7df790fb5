"""Small text helpers: barcodes, natural sort keys, prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cells import col_


def clean_barcode(c) -> Column:
    """Drop a trailing '.' followed only by zeros (8801.00 -> 8801); null becomes ''."""
    return F.coalesce(F.regexp_replace(col_(c), r"\.0+$", ""), F.lit(""))


def natural_key(c, width: int = 20) -> Column:
    """Sort key comparing digit runs by value: every run of digits is left-padded to ``width``."""
    c = F.coalesce(col_(c), F.lit(""))
    return F.regexp_replace(F.regexp_replace(c, r"(\d+)", "00000000000000000000$1"),
                            r"0*(\d{" + str(width) + r"})", "$1")


def parse_price_text(c) -> Column:
    """Price text without white space (no-break spaces too), commas and the won sign, as a long when it is all digits."""
    t = F.regexp_replace(col_(c), r"(?U)[\s,원]", "")
    return F.when(t.rlike(r"^\d+$"), t).try_cast("bigint")
