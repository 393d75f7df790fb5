WITH i AS (SELECT * FROM {{inventory_ordered}} x),
r AS (
  SELECT row_number() OVER (ORDER BY pulled_at, src_file, row_no) + 1 AS line_no,
         '"' || coalesce(strftime(snap_date, '%Y-%m-%d'), '') || '","' || coalesce(snap_time, '') || '","'
         || coalesce(location, '') || '","' || coalesce(category, '') || '","' || coalesce(item, '') || '","'
         || coalesce(barcode, '') || '","'
         || coalesce(CASE WHEN stock = floor(stock) THEN CAST(CAST(stock AS BIGINT) AS VARCHAR) ELSE CAST(stock AS VARCHAR) END, '') || '","'
         || coalesce(CASE WHEN avg_daily_out = floor(avg_daily_out) THEN CAST(CAST(avg_daily_out AS BIGINT) AS VARCHAR) ELSE CAST(avg_daily_out AS VARCHAR) END, '') || '","'
         || coalesce(CAST(tiers AS VARCHAR), '') || '"' AS line
  FROM i
)
SELECT CAST(1 AS BIGINT) AS line_no, chr(65279) || '일자,시간,로케이션,분류,품명,바코드,전산 재고 수량,일 평균 출고 수량,단수' AS line
UNION ALL SELECT CAST(line_no AS BIGINT), line FROM r
