SELECT CAST(date_trunc('month', ship_date) AS DATE) AS month_start, strftime(date_trunc('month', ship_date), '%Y-%m') AS label,
       coalesce(sum(boxes), 0) AS value
FROM {{shipments}} s WHERE ship_date IS NOT NULL GROUP BY 1, 2
