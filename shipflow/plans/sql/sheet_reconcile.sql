WITH p AS (SELECT * FROM {{parsed_rows}} x),
newest AS (SELECT max(pulled_at) AS t FROM ship_rows),
prev_t AS (SELECT max(pulled_at) AS t FROM ship_rows WHERE pulled_at < (SELECT t FROM newest)),
sheet_rows AS (SELECT DISTINCT ON (src_file, row_no) * FROM p WHERE pulled_at = (SELECT t FROM newest)),
sheet AS (SELECT ship_date, sum(coalesce(boxes, 0)) AS sheet_boxes FROM sheet_rows WHERE ship_date IS NOT NULL GROUP BY 1),
store_rows AS (SELECT * FROM p WHERE pulled_at = (SELECT t FROM prev_t)
               QUALIFY row_number() OVER (PARTITION BY ship_date, item, category
                                          ORDER BY pulled_at DESC, src_file DESC, row_no DESC) = 1),
store AS (SELECT ship_date, sum(coalesce(boxes, 0)) AS db_boxes FROM store_rows WHERE ship_date IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(s.ship_date, d.ship_date) AS ship_date, coalesce(sheet_boxes, 0) AS sheet_boxes,
             coalesce(db_boxes, 0) AS db_boxes
      FROM sheet s FULL OUTER JOIN store d ON s.ship_date = d.ship_date)
SELECT ship_date, sheet_boxes, db_boxes, db_boxes - sheet_boxes AS diff FROM j WHERE db_boxes - sheet_boxes <> 0
