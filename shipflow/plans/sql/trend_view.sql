WITH d AS (SELECT * FROM {{daily_totals}} x),
span AS (SELECT min(ship_date) AS lo, max(ship_date) AS hi FROM d),
cal AS (SELECT CAST(t AS DATE) AS ship_date FROM span, range(lo, hi + 1, INTERVAL 1 DAY) r(t))
SELECT c.ship_date, d.boxes, d.amount, p.boxes AS prev_boxes, p.amount AS prev_amount
FROM cal c LEFT JOIN d ON d.ship_date = c.ship_date
LEFT JOIN d p ON p.ship_date = CAST(c.ship_date - INTERVAL 1 YEAR AS DATE)
