SELECT * FROM (
  SELECT pulled_at, src_file, row_no,
    CASE
      WHEN regexp_matches(trim(snap_date), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(snap_date), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(trim(snap_date), '^\d{4}\.\d{2}\.\d{2}$') THEN CAST(try_strptime(trim(snap_date), '%Y.%m.%d') AS DATE)
    END AS snap_date,
    CASE WHEN regexp_matches(snap_time, '^\s*$') THEN NULL ELSE snap_time END AS snap_time,
    CASE WHEN regexp_matches(location, '^\s*$') THEN NULL ELSE location END AS location,
    CASE WHEN regexp_matches(category, '^\s*$') THEN NULL ELSE category END AS category,
    CASE WHEN regexp_matches(item, '^\s*$') THEN NULL ELSE item END AS item,
    CASE WHEN regexp_matches(barcode, '^\s*$') THEN NULL ELSE barcode END AS barcode,
    CASE WHEN regexp_matches(replace(trim(stock), ',', ''), '^-?\d+(\.\d+)?$') THEN CAST(replace(trim(stock), ',', '') AS DOUBLE) END AS stock,
    CASE WHEN regexp_matches(replace(trim(avg_daily_out), ',', ''), '^-?\d+(\.\d+)?$') THEN CAST(replace(trim(avg_daily_out), ',', '') AS DOUBLE) END AS avg_daily_out,
    CASE WHEN regexp_matches(trim(tiers), '^\d+$') THEN CAST(trim(tiers) AS BIGINT) END AS tiers
  FROM stock_rows WHERE pulled_at = (SELECT max(pulled_at) FROM stock_rows)
) p
QUALIFY row_number() OVER (PARTITION BY snap_date, snap_time, location, barcode
                           ORDER BY pulled_at DESC, src_file DESC, row_no DESC) = 1
