WITH tables AS (
  SELECT pulled_at, ship_date, item, category,
         {'boxes': boxes, 'units': units, 'amount': amount, 'seq_no': seq_no, 'tiers': tiers} AS held
  FROM {{parsed_rows}} p
  QUALIFY row_number() OVER (PARTITION BY pulled_at, ship_date, item, category ORDER BY src_file DESC, row_no DESC) = 1
), pulls AS (SELECT pulled_at, lead(pulled_at) OVER (ORDER BY pulled_at) AS following FROM (SELECT DISTINCT pulled_at FROM ship_rows)),
older AS (SELECT following AS pulled_at, t.* EXCLUDE (pulled_at) FROM tables t JOIN pulls USING (pulled_at) WHERE following IS NOT NULL),
newer AS (SELECT * FROM tables WHERE pulled_at > (SELECT min(pulled_at) FROM pulls))
SELECT coalesce(n.pulled_at, o.pulled_at) AS pulled_at, coalesce(n.ship_date, o.ship_date) AS ship_date,
       coalesce(n.item, o.item) AS item, coalesce(n.category, o.category) AS category,
       CASE WHEN o.pulled_at IS NULL THEN 'added' WHEN n.pulled_at IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.held AS before, n.held AS after
FROM newer n FULL JOIN older o
  ON n.pulled_at = o.pulled_at AND n.ship_date IS NOT DISTINCT FROM o.ship_date
 AND n.item IS NOT DISTINCT FROM o.item AND n.category IS NOT DISTINCT FROM o.category
WHERE n.pulled_at IS NULL OR o.pulled_at IS NULL OR n.held IS DISTINCT FROM o.held
