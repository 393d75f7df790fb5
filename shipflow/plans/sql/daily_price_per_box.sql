SELECT category, item, ship_date,
       coalesce(sum(CASE WHEN boxes <> 0 THEN CAST(amount AS DOUBLE) / boxes END), 0) AS price_per_box
FROM {{shipments}} s
WHERE ship_date IS NOT NULL AND item IS NOT NULL AND category IS NOT NULL
GROUP BY category, item, ship_date
