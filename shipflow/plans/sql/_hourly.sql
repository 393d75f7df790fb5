SELECT site, day, hour, cum, pulled_at AS updated_at FROM (
  SELECT pulled_at, src_file, row_no, site,
    CASE
      WHEN regexp_matches(trim(day_text), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(day_text), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(trim(day_text), '^\d{4}/\d{1,2}/\d{1,2}$') THEN CAST(try_strptime(trim(day_text), '%Y/%-m/%-d') AS DATE)
      WHEN regexp_matches(trim(day_text), '^\d{4}\.\d{1,2}\.\d{1,2}$') THEN CAST(try_strptime(trim(day_text), '%Y.%-m.%-d') AS DATE)
    END AS day,
    CAST(substr(hcol, 2, 2) AS INT) AS hour,
    CASE WHEN regexp_matches(replace(trim(cell), ',', ''), '^-?\d+(\.\d+)?$') THEN CAST(replace(trim(cell), ',', '') AS DOUBLE) END AS cum
  FROM hour_sheet UNPIVOT INCLUDE NULLS (cell FOR hcol IN (h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23))
) p
WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, day, hour ORDER BY pulled_at DESC, src_file DESC, row_no DESC) = 1
