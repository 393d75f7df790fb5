WITH p AS (SELECT * FROM {{parsed_rows}} x),
newest AS (SELECT max(pulled_at) AS t FROM ship_rows),
prev_t AS (SELECT max(pulled_at) AS t FROM ship_rows WHERE pulled_at < (SELECT t FROM newest)),
prev AS (SELECT DISTINCT ship_date, item, category FROM p WHERE pulled_at = (SELECT t FROM prev_t)),
cur AS (SELECT DISTINCT ship_date, item, category FROM p WHERE pulled_at = (SELECT t FROM newest))
SELECT * FROM prev
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.ship_date IS NOT DISTINCT FROM prev.ship_date
                  AND cur.item IS NOT DISTINCT FROM prev.item AND cur.category IS NOT DISTINCT FROM prev.category)
