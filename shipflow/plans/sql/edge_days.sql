WITH d AS (SELECT *, row_number() OVER (ORDER BY ship_date) AS a, row_number() OVER (ORDER BY ship_date DESC) AS z,
                  count(*) OVER () AS n FROM {{daily_totals}} x)
SELECT ship_date, boxes, amount, CASE WHEN n <= 10 THEN 'all' WHEN a <= 5 THEN 'first' ELSE 'last' END AS edge
FROM d WHERE n <= 10 OR a <= 5 OR z <= 5
