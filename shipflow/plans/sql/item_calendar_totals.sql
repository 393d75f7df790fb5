SELECT item, category, CAST(year(ship_date) AS INT) AS year, CAST(month(ship_date) AS INT) AS month,
       CAST(weekofyear(ship_date) AS INT) AS week,
       CASE WHEN day(ship_date) <= 10 THEN 'start' WHEN day(ship_date) <= 20 THEN 'mid' ELSE 'end' END AS period,
       CAST(isodow(ship_date) AS INT) AS weekday,
       coalesce(sum(boxes), 0) AS boxes, coalesce(sum(units), 0) AS units,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
FROM {{shipments}} s
WHERE ship_date IS NOT NULL AND item IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
