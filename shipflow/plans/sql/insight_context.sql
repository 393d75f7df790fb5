WITH p AS (
  SELECT ship_date, item, coalesce(sum(boxes), 0) AS boxes, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
  FROM {{shipments}} s WHERE ship_date IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT ship_date, item,
         item || ': ' || CASE WHEN boxes = floor(boxes) THEN CAST(CAST(boxes AS BIGINT) AS VARCHAR) ELSE CAST(boxes AS VARCHAR) END AS box_text,
         item || ': ' || CAST(amount AS VARCHAR) AS amt_text
  FROM p
)
SELECT ship_date,
       '조회 기간 ' || strftime(ship_date, '%Y-%m-%d') || '의 품목별 출고량 합계: ' || string_agg(box_text, ', ' ORDER BY item)
       || '. 판매금액 합계: ' || string_agg(amt_text, ', ' ORDER BY item) || '.' AS context
FROM t GROUP BY ship_date
