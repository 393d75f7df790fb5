"""Request log lines: ``ts<TAB>ip<TAB>method<TAB>path``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import strip

ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Split non-empty lines on tabs; ts is an ISO local date-time (up to six fraction digits) or null."""
    kept = lines.where(strip("line") != "")
    text = F.regexp_replace("line", "\r$", "")
    parts = F.split(text, "\t")
    ts_text = F.try_element_at(parts, F.lit(1))
    ts = F.when(ts_text.rlike(ISO_LOCAL), ts_text.try_cast("timestamp_ntz"))
    return kept.select("src_file", "line_no", ts.alias("ts"),
                       *[F.try_element_at(parts, F.lit(i)).alias(n) for i, n in ((2, "ip"), (3, "method"), (4, "path"))])


def read_access_log_files(spark, path: str) -> DataFrame:
    """Read raw log files as (src_file, line_no, line); line numbers come from each file's line order."""
    raw = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("src_file"), "value")
    lines = raw.select("src_file", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    return lines.select("src_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
