WITH p AS (SELECT item, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount, coalesce(sum(boxes), 0) AS boxes
           FROM {{shipments}} s WHERE item IS NOT NULL GROUP BY item)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, item) AS INT) AS rank, item, amount, boxes FROM p
QUALIFY row_number() OVER (ORDER BY amount DESC, item) <= 10
