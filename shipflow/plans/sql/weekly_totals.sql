SELECT CAST(date_trunc('week', ship_date) AS DATE) AS week_start,
       strftime(date_trunc('week', ship_date), '%Y-%m-%d') || '/' || strftime(CAST(date_trunc('week', ship_date) AS DATE) + 6, '%Y-%m-%d') AS label,
       coalesce(sum(boxes), 0) AS value
FROM {{shipments}} s WHERE ship_date IS NOT NULL GROUP BY 1, 2
