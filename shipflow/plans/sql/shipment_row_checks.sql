WITH r AS (
  SELECT DISTINCT ON (src_file, row_no) * FROM {{parsed_rows}} x
  WHERE pulled_at = (SELECT max(pulled_at) FROM ship_rows)
), raw AS (
  SELECT DISTINCT ON (src_file, row_no) src_file, row_no, boxes AS b, units AS u, amount AS a, item AS i
  FROM ship_rows WHERE pulled_at = (SELECT max(pulled_at) FROM ship_rows)
), c AS (
  SELECT r.src_file, r.row_no, r.ship_date_text,
    list_filter([
      CASE WHEN r.ship_date_text IS NULL OR regexp_matches(r.ship_date_text, '^\s*$') THEN 'no_date' END,
      CASE WHEN NOT (r.ship_date_text IS NULL OR regexp_matches(r.ship_date_text, '^\s*$')) AND r.ship_date IS NULL THEN 'bad_date' END,
      CASE WHEN NOT (raw.b IS NULL OR regexp_matches(raw.b, '^\s*$')) AND r.boxes IS NULL THEN 'bad_boxes' END,
      CASE WHEN NOT (raw.u IS NULL OR regexp_matches(raw.u, '^\s*$')) AND r.units IS NULL THEN 'bad_units' END,
      CASE WHEN NOT (raw.a IS NULL OR regexp_matches(raw.a, '^\s*$')) AND r.amount IS NULL THEN 'bad_amount' END,
      CASE WHEN raw.i IS NULL OR regexp_matches(raw.i, '^\s*$') THEN 'no_item' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM r JOIN raw ON r.src_file = raw.src_file AND r.row_no = raw.row_no
)
SELECT * FROM c WHERE len(problems) > 0
