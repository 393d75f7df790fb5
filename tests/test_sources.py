"""Readers of landed files: headers, encodings, typing by header, access log lines, pages."""

import os

from pyspark.sql import functions as F

from shipflow.operators import pages
from shipflow.operators.sync import SHIPMENT_HEADERS
from shipflow.sources import access_log, sheets


def test_read_sheet_maps_headers_and_keeps_text(spark, run_dir):
    path = os.path.join(run_dir, "a.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('﻿일자,품목,분류,수량(박스)\n2025-05-01,"A, big",X,"1,200"\n')
    df = sheets.read_sheet(spark, run_dir, SHIPMENT_HEADERS)
    r = df.collect()[0]
    assert (r.ship_date, r.item, r.category, r.boxes) == ("2025-05-01", "A, big", "X", "1,200")


def test_mixed_encodings_decode_per_file(spark, run_dir):
    text = "일자,품목\n2025-05-01,에어캡 롤\n"
    with open(os.path.join(run_dir, "u.csv"), "wb") as fh:
        fh.write(("﻿" + text).encode("utf-8"))
    with open(os.path.join(run_dir, "c.csv"), "wb") as fh:
        fh.write(text.encode("cp949"))
    got = sheets.read_sheet(spark, run_dir, SHIPMENT_HEADERS).collect()
    assert sorted((r.ship_date, r.item) for r in got) == [("2025-05-01", "에어캡 롤")] * 2


def test_cells_are_not_dealt_by_file(spark, run_dir):
    """All rows of a large file would meet in one task."""
    with open(os.path.join(run_dir, "u.csv"), "w", encoding="utf-8") as fh:
        fh.write("일자,품목\n2025-05-01,A\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sheets.read_sheet(spark, run_dir, SHIPMENT_HEADERS)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_promote_header_only_for_generic_names(spark):
    df = spark.createDataFrame([("f", 1, "날짜", "0"), ("f", 2, "2025-06-29", "5")],
                               "src_file string, row_no bigint, field1 string, field2 string")
    out = sheets.promote_header(df)
    assert out.columns[-2:] == ["날짜", "0"] and out.count() == 1
    named = df.withColumnRenamed("field1", "day")
    assert sheets.promote_header(named).count() == 2


def test_cast_by_name(spark):
    df = spark.createDataFrame([(" 2025/5/1 ", "1,200", "x")], "`일자` string, `수량(박스)` string, `품목` string")
    r = sheets.cast_by_name(df).collect()[0]
    assert str(r[0]) == "2025-05-01" and r[1] == 1200.0 and r[2] == "x"


def test_access_log_lines(spark):
    # made-up request log lines for the test
    lines = spark.createDataFrame(
        [("l", 1, "2025-05-01T10:00:00.5\t10.0.0.1\tGET\t/\r"), ("l", 2, "   "),
         ("l", 3, "2025-05-01T11:00:00\t10.0.0.2\tPOST"), ("l", 4, "oops")],
        "src_file string, line_no bigint, line string")
    got = {r.line_no: r for r in access_log.parse_access_log(lines).collect()}
    assert set(got) == {1, 3, 4}
    assert got[1].path == "/" and got[1].ts.microsecond == 500000
    assert got[3].path is None and got[4].ts is None and got[4].ip is None


def test_product_page_fields(spark):
    # made-up product pages for the test
    html = ('<h1 class="prod-title"> Tape &amp; Roll </h1><span class="total-price">품절</span>'
            '<span class="sale-price"><b>12,900</b>원</span><img class="prod-image" src="//img/x.jpg">'
            '<div class="review-content"> good <i>value</i> </div><div class="qna-body">when?</div>')
    df = spark.createDataFrame([(1, "u1", html), (2, "u2", None), (3, "u3", "<p>nothing</p>")],
                               "page_id bigint, url string, html string")
    got = {r.page_id: r for r in pages.product_page_extract(df).collect()}
    assert (got[1].product_name, got[1].price, got[1].price_text, got[1].image_url, got[1].error) == \
        ("Tape & Roll", 12900, None, "https://img/x.jpg", None)
    assert got[2].error == "not_found" and got[3].error == "not_found"
    reviews = pages.extract_reviews(df).orderBy("page_id", "kind", "position").collect()
    assert [(r.kind, r.position, r.text) for r in reviews] == [("qna", 1, "when?"), ("review", 1, "good value")]
    assert pages.extract_reviews(df, {"review": ""}).where(F.col("kind") == "review").count() == 0


def test_unpivot_sheet_finds_columns_by_header(spark):
    from shipflow.operators.intraday import unpivot_sheet

    df = spark.createDataFrame([("s", "2025-06-29", "월", "9", "1", "")],
                               "site string, `날짜` string, `요일` string, `합계` string, `0` string, `1` string")
    rows = {r.hour: r.cell for r in unpivot_sheet(df).collect()}
    assert rows == {0: "1", 1: ""}


def test_publish_keeps_table_on_empty_pull(spark, run_dir, small_dir):
    from shipflow.plans import shipments

    root = os.path.join(run_dir, "shipments")
    first = shipments.publish_shipments(spark, small_dir, root)
    raw = spark.read.parquet(os.path.join(small_dir, "ship_rows.parquet"))
    same = shipments.publish_table(spark, first.limit(0), raw.limit(0), root)
    assert same.count() == first.count()
    again = shipments.publish_shipments(spark, small_dir, root)
    assert again.exceptAll(first).count() == 0


def test_raw_log_files_keep_line_numbers(spark, run_dir):
    path = os.path.join(run_dir, "access.log")
    # made-up request log for the test
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("2025-05-01T10:00:00\t10.0.0.1\tGET\t/\n\n2025-05-01T11:00:00\t10.0.0.2\tPOST\t/api\n")
    lines = access_log.read_access_log_files(spark, path)
    parsed = {r.line_no: r.ip for r in access_log.parse_access_log(lines).collect()}
    assert parsed == {1: "10.0.0.1", 3: "10.0.0.2"}


def test_backfill_with_a_custom_summariser(spark):
    import datetime as dt

    import pandas as pd

    from shipflow.operators import reports

    ship = (spark.createDataFrame([(dt.date(2025, 5, 1), "A", 2.0), (dt.date(2025, 5, 2), "B", 3.0)],
                                  "ship_date date, item string, boxes double")
                 .withColumn("amount", F.lit(10).cast("decimal(18,2)")))
    notes = spark.createDataFrame([(dt.date(2025, 5, 1), None, dt.datetime(2025, 5, 2))],
                                  "note_date date, summary string, created_at timestamp_ntz")

    def short(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"note_date": pdf["note_date"], "summary": pdf["context"].str.len().astype(str)})
    got = reports.insight_backfill(ship, notes, short).collect()
    assert [r.note_date for r in got] == [dt.date(2025, 5, 2)] and got[0].summary.isdigit()


def test_read_sheet_combines_files_with_different_headers(spark, run_dir):
    with open(os.path.join(run_dir, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("일자,품목\n2025-05-01,A\n")
    with open(os.path.join(run_dir, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("품목, 일자 ,분류\nB,2025-05-02,X\n")
    rows = sorted((r.item, r.ship_date, r.category) for r in sheets.read_sheet(spark, run_dir, SHIPMENT_HEADERS).collect())
    assert rows == [("A", "2025-05-01", None), ("B", "2025-05-02", "X")]


def test_quoted_line_breaks_in_both_encodings(spark, run_dir):
    text = '일자,품목,"수량(박스)"\r\n2025-05-01,"에어캡\r\n""롤"", 50cm","1,200"\r\n\r\n2025-05-02,테이프\r\n2025-05-03,\r\n'
    for name, data in (("u", ("\ufeff" + text).encode("utf-8")), ("plain", text.encode("utf-8")), ("c", text.encode("cp949")),
                       ("other", "분류,품목\nX,끈\n".encode("cp949")), ("empty", b"")):
        with open(os.path.join(run_dir, f"{name}.csv"), "wb") as fh:
            fh.write(data)
    got = {}
    for r in sorted(sheets.read_sheet(spark, run_dir, SHIPMENT_HEADERS).collect(), key=lambda r: r.row_id):
        got.setdefault(os.path.basename(r.src_file), []).append((r.ship_date, (r.item or "").replace("\r\n", "\n") or None, r.boxes, r.category))
    whole = [("2025-05-01", '에어캡\n"롤", 50cm', "1,200", None), ("2025-05-02", "테이프", None, None), ("2025-05-03", None, None, None)]
    assert got == {"u.csv": whole, "plain.csv": whole, "c.csv": whole, "other.csv": [(None, "끈", None, "X")]}


def test_promote_header_names_no_files_in_its_plan(spark):
    rows = [(f"poll-{i}", n, *cells) for i in range(300) for n, cells in ((1, ("day", "a" if i % 2 else "b")), (2, (str(i), "x")))]
    got = sheets.promote_header(spark.createDataFrame(rows, "src_file string, row_no bigint, field1 string, field2 string").repartition(3))
    assert "poll-" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.src_file, r.day, r.a, r.b) for r in got.collect()) == sorted(
        (f"poll-{i}", str(i), "x" if i % 2 else None, None if i % 2 else "x") for i in range(300))
