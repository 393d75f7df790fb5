WITH d AS (SELECT * FROM {{daily_totals}} x), e AS (SELECT max(ship_date) AS e FROM d),
r AS (
  SELECT * FROM (
    SELECT 'trend' AS scope, 'day' AS preset, e AS from_date, e AS to_date FROM e
    UNION ALL SELECT 'trend', 'week', e - 6, e FROM e
    UNION ALL SELECT 'trend', 'month', CAST(e - INTERVAL 1 MONTH AS DATE), e FROM e
    UNION ALL SELECT 'trend', 'quarter', CAST(date_trunc('quarter', e) AS DATE), e FROM e
    UNION ALL SELECT 'trend', 'year', CAST(e - INTERVAL 1 YEAR AS DATE), e FROM e
    UNION ALL SELECT 'report', 'day', e, e FROM e
    UNION ALL SELECT 'report', 'week', e - 6, e FROM e
    UNION ALL SELECT 'report', 'month', CAST(e - INTERVAL 1 MONTH AS DATE) + 1, e FROM e
    UNION ALL SELECT 'report', 'quarter', e - 6, e FROM e
    UNION ALL SELECT 'report', 'year', e - 6, e FROM e
  ) u
)
SELECT scope, preset, from_date, to_date, coalesce(sum(boxes), 0) AS boxes,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
FROM r LEFT JOIN d ON d.ship_date BETWEEN r.from_date AND r.to_date
GROUP BY 1, 2, 3, 4
