WITH d AS (
  SELECT category, ship_date, coalesce(sum(boxes), 0) AS boxes, coalesce(sum(amount), 0) AS amount
  FROM {{shipments}} s WHERE ship_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
)
SELECT category, sum(boxes) AS boxes, CAST(sum(amount) AS DECIMAL(18,2)) AS amount, CAST(count(*) AS INT) AS days,
       CAST(round_even(CAST(sum(boxes) AS DECIMAL(30,6)) / count(*), 2) AS DOUBLE) AS mean_boxes,
       CAST(round_even(CAST(sum(amount) AS DECIMAL(30,6)) / count(*), 2) AS DOUBLE) AS mean_amount,
       arg_min(ship_date, (-boxes, ship_date)) AS peak_boxes_day,
       arg_min(ship_date, (-amount, ship_date)) AS peak_amount_day
FROM d GROUP BY category
