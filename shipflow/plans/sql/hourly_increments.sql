WITH h AS (SELECT * FROM {{hourly}} x)
SELECT site, day, hour, cum,
       cum - last_value(cum IGNORE NULLS) OVER (PARTITION BY site, day ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS inc_prev_nonnull,
       CASE WHEN lag(hour) OVER (PARTITION BY site, day ORDER BY hour) = hour - 1
            THEN cum - lag(cum) OVER (PARTITION BY site, day ORDER BY hour) END AS inc_adjacent
FROM h
