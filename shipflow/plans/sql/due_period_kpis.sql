WITH d AS (
  SELECT ship_date, coalesce(sum(boxes), 0) AS boxes, coalesce(sum(amount), 0) AS amount
  FROM {{shipments}} s WHERE ship_date IS NOT NULL GROUP BY 1
), span AS (SELECT min(ship_date) AS f, max(ship_date) AS l FROM d),
runs AS (SELECT CAST(r AS DATE) AS run FROM span, range(f + 1, l + 2, INTERVAL 1 DAY) t(r)),
periods AS (
  SELECT DISTINCT * FROM (
    SELECT 'day' AS kind, run - 1 AS start_date, run - 1 AS end_date FROM runs
    UNION ALL SELECT 'week', run - 7, run - 1 FROM runs WHERE isodow(run) = 1
    UNION ALL SELECT 'month', CAST(date_trunc('month', run - 1) AS DATE), run - 1 FROM runs WHERE day(run) = 1
  ) u
)
SELECT kind, start_date, end_date, sum(boxes) AS boxes, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       CAST(count(*) AS INT) AS days,
       CAST(round_even(CAST(sum(boxes) AS DECIMAL(30,6)) / count(*), 2) AS DOUBLE) AS mean_boxes,
       CAST(round_even(CAST(sum(amount) AS DECIMAL(30,6)) / count(*), 2) AS DOUBLE) AS mean_amount,
       arg_min(ship_date, (-boxes, ship_date)) AS peak_boxes_day,
       arg_min(ship_date, (-amount, ship_date)) AS peak_amount_day
FROM periods p JOIN d ON d.ship_date BETWEEN p.start_date AND p.end_date
GROUP BY kind, start_date, end_date
