WITH v AS (SELECT * FROM {{inventory_view}} x)
SELECT position, location, item, barcode, stock, avg_daily_out FROM v
WHERE avg_daily_out IS NOT NULL AND coalesce(stock, 0) < 4 * avg_daily_out
