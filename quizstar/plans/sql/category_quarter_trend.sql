-- Reads the history warehouse CTEs of history_warehouse.sql.
, g AS (SELECT dc.category, dd.year, dd.quarter, count(*) AS n, sum(f.pass_flag) AS p
        FROM fact_quiz_attempt f JOIN dim_course dc ON dc.course_key = f.course_key
        JOIN dim_date dd ON dd.date_key = f.date_key GROUP BY 1, 2, 3)
SELECT g.category, CAST(g.year AS INTEGER) AS year, CAST(g.quarter AS INTEGER) AS quarter, CAST(g.n AS BIGINT) AS attempts,
       (CASE WHEN CAST(g.n AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(g.p AS HUGEINT) * 1000) < 0) <> (CAST(g.n AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(g.p AS HUGEINT) * 1000)) + abs(CAST(g.n AS HUGEINT))) // (2 * abs(CAST(g.n AS HUGEINT)))) AS DOUBLE) / 10 END) AS pass_rate_pct,
       CASE WHEN pr.n IS NULL THEN NULL ELSE (CASE WHEN CAST((CAST(g.n AS HUGEINT) * pr.n) AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST((CAST(g.p AS HUGEINT) * pr.n - CAST(pr.p AS HUGEINT) * g.n) AS HUGEINT) * 1000) < 0) <> (CAST((CAST(g.n AS HUGEINT) * pr.n) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST((CAST(g.p AS HUGEINT) * pr.n - CAST(pr.p AS HUGEINT) * g.n) AS HUGEINT) * 1000)) + abs(CAST((CAST(g.n AS HUGEINT) * pr.n) AS HUGEINT))) // (2 * abs(CAST((CAST(g.n AS HUGEINT) * pr.n) AS HUGEINT)))) AS DOUBLE) / 10 END) END AS change_pts
FROM g LEFT JOIN g pr ON pr.category IS NOT DISTINCT FROM g.category
     AND pr.year * 4 + pr.quarter = g.year * 4 + g.quarter - 1
ORDER BY 1, 2, 3
