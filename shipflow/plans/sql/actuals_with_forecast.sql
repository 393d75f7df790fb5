SELECT category, ds, y AS value, false AS is_future FROM {{category_series}} s
UNION ALL
SELECT category, ds, greatest(yhat, 0) AS value, true AS is_future FROM {{forecast_recent_mean}} f
