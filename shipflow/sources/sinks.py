"""Exports: JSON records and CSV files for spreadsheet and report consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_records(daily: DataFrame) -> DataFrame:
    """Each daily total as a JSON object with an ISO date; non-ASCII text is written as is."""
    rec = F.to_json(F.struct(F.date_format("ship_date", "yyyy-MM-dd").alias("date"), "boxes", "units", "amount"))
    return daily.select("ship_date", rec.alias("record"))


def write_json_lines(records: DataFrame, path: str, column: str = "record") -> None:
    """One JSON document per line in a new folder; part files are range-ordered by date."""
    records.repartitionByRange("ship_date").sortWithinPartitions("ship_date").select(column).write.text(path)


def write_lines(lines: DataFrame, path: str, order: str = "line_no", num_files: int | None = None) -> None:
    """Write pre-rendered lines in order to a new folder; part files concatenated by name give the file.

    With ``num_files=1`` a single UTF-8 file is produced (its first line keeps the byte-order mark).
    """
    n = num_files or max(1, lines.rdd.getNumPartitions())
    lines.repartitionByRange(n, order).sortWithinPartitions(order).select("line") \
         .write.option("lineSep", "\n").text(path)
