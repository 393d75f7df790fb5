SELECT ship_date, coalesce(sum(boxes), 0) AS boxes, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
FROM {{shipments}} s WHERE ship_date IS NOT NULL GROUP BY ship_date
