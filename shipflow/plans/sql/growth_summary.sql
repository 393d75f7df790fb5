WITH g AS (SELECT * FROM {{top_growth}} x),
c AS (SELECT string_agg(category || '(' || printf('%+.1f', cat_pct) || '%↑)', ', ' ORDER BY cat_rank) AS ct, count(*) AS n
      FROM (SELECT DISTINCT cat_rank, category, cat_pct FROM g) u),
i AS (SELECT string_agg(category || ': ' || items, '; ' ORDER BY cat_rank) AS it FROM (
        SELECT cat_rank, category, string_agg(item, ', ' ORDER BY item_rank) AS items FROM g WHERE item IS NOT NULL
        GROUP BY 1, 2) u)
SELECT CASE WHEN n > 0 THEN '이번 기간 수량이 가장 크게 증가한 상위 5개 분류는 ' || ct || '입니다. 세부 품목별 상위 5개는 '
            || coalesce(it, '') || '입니다.' ELSE '이번 기간 급격한 증가를 보인 분류가 없습니다.' END AS summary
FROM c, i
