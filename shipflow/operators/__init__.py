"""DataFrame-to-DataFrame operators, grouped by subject.

sync       keyed tables from landed pulls: mirror sync, cumulative upsert, stale keys, row checks
sales      trends, calendar rollups, headline figures, rankings, growth, presets, due periods
series     daily series, regressor sums, forecast features, seasonal decomposition
baseline   recent-mean forecaster, clamping, future days, actuals followed by forecasts
forecast   per-series fitted models (additive, custom, ARIMA, SARIMAX, Holt-Winters, harmonic), routing, ensemble
residual   boosted-tree residual model over all series and forecast correction
tuning     cross-validated grid search and in-sample backtests
evaluate   error metrics, holdout, rolling-origin cross-validation, drift
intraday   hourly counters: keyed table, vectors, increments, weekday profile, projection
inventory  latest snapshot view, low stock, facets, CSV lines
logs       request counts and visitors by hour, unnamed visitors
profile    statistics, column health, correlations, outliers
reports    insight context and backfill, detailed and Markdown reports, growth sentence, report cache
pages      product fields, reviews and questions from stored pages
"""
