WITH s AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY ds) AS DOUBLE) AS rn FROM {{category_series}} x),
sums AS (SELECT category, ship_date AS ds, coalesce(sum(units), 0) AS units_sum,
                coalesce(sum(CAST(amount AS DOUBLE)), 0) AS amount_sum
         FROM {{shipments}} y WHERE ship_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
h AS (SELECT DISTINCT holiday_date AS ds FROM holiday_days WHERE holiday_date IS NOT NULL),
b AS (
  SELECT s.category, s.ds, s.y, coalesce(units_sum, 0) AS units_sum, coalesce(amount_sum, 0) AS amount_sum,
         CASE WHEN h.ds IS NOT NULL THEN 1 ELSE 0 END AS holiday,
         isodow(s.ds) - 1 AS wd, day(s.ds) AS dd, month(s.ds) AS mm,
         coalesce(lag(s.y, 1) OVER w, 0) AS lag1, coalesce(lag(s.y, 7) OVER w, 0) AS lag7,
         count(*) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
         regr_slope(s.y, s.rn) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7
  FROM s LEFT JOIN sums USING (category, ds) LEFT JOIN h ON h.ds = s.ds
  WINDOW w AS (PARTITION BY s.category ORDER BY s.ds)
)
SELECT category, ds, y,
  CAST(wd = 0 AS INT) AS dow_0, CAST(wd = 1 AS INT) AS dow_1, CAST(wd = 2 AS INT) AS dow_2, CAST(wd = 3 AS INT) AS dow_3,
  CAST(wd = 4 AS INT) AS dow_4, CAST(wd = 5 AS INT) AS dow_5, CAST(wd = 6 AS INT) AS dow_6,
  CAST(dd <= 10 AS INT) AS period_1, CAST(dd > 10 AND dd <= 20 AS INT) AS period_2, CAST(dd > 20 AS INT) AS period_3,
  CAST(mm BETWEEN 3 AND 5 AS INT) AS season_spring, CAST(mm BETWEEN 6 AND 8 AS INT) AS season_summer,
  CAST(mm BETWEEN 9 AND 11 AS INT) AS season_autumn, CAST(mm IN (12, 1, 2) AS INT) AS season_winter,
  CAST(mm IN (3, 4, 5, 8, 9, 10) AS INT) AS move_season, CAST(mm IN (3, 9) AS INT) AS new_term,
  CAST(ds BETWEEN DATE '2020-02-20' AND DATE '2020-05-31' AS INT) AS covid_lockdown,
  CAST(NOT (mm IN (3, 4, 5, 8, 9, 10) OR mm IN (3, 9) OR ds BETWEEN DATE '2020-02-20' AND DATE '2020-05-31') AS INT) AS no_event,
  holiday, units_sum, amount_sum, lag1, lag7, y - lag1 AS diff1, y - lag7 AS diff7,
  CASE WHEN n7 >= 7 THEN coalesce(s7, 0) ELSE 0 END AS slope7
FROM b
