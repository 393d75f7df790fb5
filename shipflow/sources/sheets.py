"""Landed sheet files: all-text CSV reads, header promotion, mixed encodings and typing by header.

Only header rows reach the Spark driver; cell data stays in the executors.
"""

from __future__ import annotations

import csv
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.cells import SHIPMENT_DATE_FORMATS, blank_to_null, parse_date, parse_number
from ..session import cut_lineage

GENERIC_NAME = re.compile(r"^field\d+$")
# Header words that type a column: dates, then numbers (quantity, amount, tier, sequence).
DATE_WORDS = ["일자", "date"]
NUMBER_WORDS = ["수량", "금액", "단", "순번"]
LEGACY = "cp949"


@F.pandas_udf(StringType())
def legacy_text(cells: pd.Series) -> pd.Series:
    """CP949 text that was read with one character for each byte.

    Spark reads no CP949 itself, but none of its characters contains the byte of a quote, comma or line break.
    """
    return cells.map(lambda c: c.encode("latin-1").decode(LEGACY, errors="replace"), na_action="ignore")


def sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """src_file, ``utf8`` (whether all its bytes are UTF-8) and ``header``, the bytes of its first line in hex.

    Files are scanned line by line in parallel, so their size has no limit.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("src_file"), F.is_valid_utf8("value").alias("utf8"), F.col("value").cast("binary").alias("line"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id")).alias("at"))
    first = F.when(F.col("at.block") == 0, F.col("line"))
    return lines.groupBy("src_file").agg(F.bool_and("utf8").alias("utf8"), F.hex(F.min_by(first, "at")).alias("header"))


def header_names(header: str, utf8: bool, headers: dict[str, str] | None) -> list[str]:
    """Column names of a header line; ``headers`` maps sheet headers to names."""
    text = bytes.fromhex(header).decode("utf-8-sig" if utf8 else LEGACY, errors="replace")
    names = [h.strip() for h in next(csv.reader([text]), [])]
    return [(headers or {}).get(h, h) for h in names]


def read_sheet(spark: SparkSession, path: str, headers: dict[str, str] | None = None) -> DataFrame:
    """CSV files with a header line, in UTF-8 or CP949, with every cell as text.

    Each file is decoded as its own bytes require. A quoted cell may hold line breaks and commas. Files with different
    headers are combined by column name; only these different headers reach the Spark driver. ``row_id`` ascends with a
    file's lines. A file is read by one task, which holds a row at a time.
    """
    files = cut_lineage(sheet_files(spark, path))
    layouts = [(r.utf8, r.header, header_names(r.header, r.utf8, headers)) for r in files.select("utf8", "header").distinct().collect()]
    names = list(dict.fromkeys(n for _, _, found in layouts for n in found))
    out = None
    for utf8 in sorted({u for u, _, _ in layouts}, reverse=True):
        mine = [(header, found) for u, header, found in layouts if u == utf8]
        cells = ", ".join(f"_c{i} string" for i in range(max(len(found) for _, found in mine)))
        rows = (spark.read.schema(cells).option("header", True).option("multiLine", True).option("escape", '"')
                     .option("encoding", "UTF-8" if utf8 else "ISO-8859-1").csv(path)
                     .select("*", F.col("_metadata.file_path").alias("src_file"), F.monotonically_increasing_id().alias("row_id")))
        # a row for each file is sent to all tasks; dealing the cells by file would give all rows of a file to one task
        rows = rows.join(F.broadcast(files.where(F.col("utf8") == utf8).select("src_file", "header")), "src_file")

        def cell(name: str) -> Column:
            at = [F.when(F.col("header") == header, F.col(f"_c{found.index(name)}")) for header, found in mine if name in found]
            found_cell = F.coalesce(*at, F.lit(None).cast("string"))
            return (found_cell if utf8 else legacy_text(found_cell)).alias(name)

        part = rows.select("src_file", "row_id", *map(cell, names))
        out = part if out is None else out.union(part)
    return out


def promote_header(df: DataFrame, file_col: str = "src_file", order_col: str = "row_no") -> DataFrame:
    """When every data column is generic (field1, field2, ...), each file's first row becomes its header.

    Files sharing a header are renamed together; groups with different headers are combined by name. Only the
    different headers reach the Spark driver, however many files there are.
    """
    data_cols = [c for c in df.columns if c not in (file_col, order_col, "pulled_at")]
    if not data_cols or not all(GENERIC_NAME.match(c) for c in data_cols):
        return df
    row = F.struct(F.col(order_col).alias("at"), F.array(*[F.coalesce(F.col(c), F.lit("")) for c in data_cols]).alias("header"))
    firsts = df.groupBy(file_col).agg(F.min(F.when(F.col(order_col).isNotNull(), row)).alias("_first"))
    headers = firsts.where("_first IS NOT NULL").select("_first.header").distinct().collect()
    body = df.join(firsts, file_col).where(F.col(order_col) != F.col("_first.at"))
    out = None
    for (header,) in headers:
        names = [n.strip() or c for n, c in zip(header, data_cols)]
        part = body.where(F.col("_first.header") == F.array(*map(F.lit, header))).drop("_first")
        part = part.select(*[c for c in part.columns if c not in data_cols],
                           *[F.col(c).alias(n) for c, n in zip(data_cols, names)])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def cast_by_name(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type every column from its header: date words give dates, quantity and money words numbers."""
    keep = keep or []
    cols = []
    for c in df.columns:
        cell = F.col("`" + c.replace("`", "``") + "`")  # a header may hold a dot
        if c in keep:
            cols.append(cell)
        elif any(w in c for w in DATE_WORDS):
            cols.append(parse_date(cell, SHIPMENT_DATE_FORMATS).alias(c))
        elif any(w in c for w in NUMBER_WORDS):
            cols.append(parse_number(cell).alias(c))
        else:
            cols.append(blank_to_null(cell).alias(c))
    return df.select(*cols)
