WITH f AS (SELECT * FROM {{forecast_recent_mean}} x),
last AS (SELECT category, arg_max(y, ds) AS y FROM {{category_series}} s GROUP BY 1),
c AS (SELECT f.*, CAST(ceil(1.1::DOUBLE * last.y) AS DOUBLE) AS cap FROM f JOIN last USING (category))
SELECT category, ds,
       least(greatest(round_even(yhat, 0), 0), cap) AS yhat,
       least(greatest(round_even(yhat_lower, 0), 0), cap) AS yhat_lower,
       least(greatest(round_even(yhat_upper, 0), 0), cap) AS yhat_upper
FROM c
