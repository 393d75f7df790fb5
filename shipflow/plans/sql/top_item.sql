WITH p AS (SELECT ship_date, item, coalesce(sum(boxes), 0) AS boxes FROM {{shipments}} s
           WHERE ship_date IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2)
SELECT ship_date, item, CAST(trunc(boxes) AS BIGINT) AS boxes FROM p
QUALIFY row_number() OVER (PARTITION BY ship_date ORDER BY boxes DESC, item) = 1
