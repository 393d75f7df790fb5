"""Cell and header cases: plain decimals, no-break spaces in prices, headers with a dot."""

from pyspark.sql import functions as F

from shipflow.functions.cells import shortest_text
from shipflow.functions.text import parse_price_text
from shipflow.sources.sheets import cast_by_name


def test_numbers_are_never_in_scientific_notation(spark):
    values = [12345678.5, 0.0005, 1200.0, 12.5, -0.25, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(shortest_text("v")).collect()] == ["12345678.5", "0.0005", "1200", "12.5", "-0.25", "0", None]


def test_price_with_no_break_space(spark):
    df = spark.createDataFrame([("12,900\u00a0원",), ("품절",)], "p string")
    assert [r[0] for r in df.select(parse_price_text("p")).collect()] == [12900, None]


def test_header_with_a_dot(spark):
    df = spark.createDataFrame([("1,200", "x")], "`No.수량` string, `a.b` string")
    got = cast_by_name(df)
    assert got.columns == ["No.수량", "a.b"] and got.select(F.col("`No.수량`").cast("int")).first()[0] == 1200
