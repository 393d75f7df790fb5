SELECT pulled_at, src_file, row_no,
  CASE
    WHEN regexp_matches(trim(ship_date), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(ship_date), '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(trim(ship_date), '^\d{4}\.\d{2}\.\d{2}$') THEN CAST(try_strptime(trim(ship_date), '%Y.%m.%d') AS DATE)
    WHEN regexp_matches(trim(ship_date), '^\d{4}/\d{1,2}/\d{1,2}$') THEN CAST(try_strptime(trim(ship_date), '%Y/%-m/%-d') AS DATE)
  END AS ship_date,
  CASE WHEN regexp_matches(item, '^\s*$') THEN NULL ELSE item END AS item,
  CASE WHEN regexp_matches(category, '^\s*$') THEN NULL ELSE category END AS category,
  CASE WHEN regexp_matches(replace(trim(boxes), ',', ''), '^-?\d+(\.\d+)?$') THEN CAST(replace(trim(boxes), ',', '') AS DOUBLE) END AS boxes,
  CASE WHEN regexp_matches(replace(trim(units), ',', ''), '^-?\d+(\.\d+)?$') THEN CAST(replace(trim(units), ',', '') AS DOUBLE) END AS units,
  CASE WHEN regexp_matches(replace(trim(amount), ',', ''), '^-?\d+(\.\d+)?$') THEN CAST(replace(trim(amount), ',', '') AS DECIMAL(18,2)) END AS amount,
  CASE WHEN regexp_matches(trim(seq_no), '^\d+$') THEN CAST(trim(seq_no) AS BIGINT) END AS seq_no,
  CASE WHEN regexp_matches(trim(tiers), '^\d+$') THEN CAST(trim(tiers) AS BIGINT) END AS tiers,
  ship_date AS ship_date_text
FROM ship_rows
