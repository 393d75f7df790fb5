WITH i AS (SELECT * FROM {{inventory_ordered}} x),
l AS (SELECT * FROM i WHERE snap_date = (SELECT max(snap_date) FROM i))
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN regexp_matches(trim(location), '^-?\d+(\.\d+)?$')
                                        THEN CAST(trim(location) AS DOUBLE) END ASC NULLS LAST,
                               pulled_at, src_file, row_no) AS INT) AS position,
       snap_time, location, category, item, coalesce(regexp_replace(barcode, '\.0+$', ''), '') AS barcode,
       stock, avg_daily_out, tiers
FROM l
