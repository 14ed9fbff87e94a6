-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, instructor_key, name AS instructor_name,
       CAST(n AS BIGINT) AS attempts, (CASE WHEN CAST(n AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(s AS HUGEINT) * 10) < 0) <> (CAST(n AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(s AS HUGEINT) * 10)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) AS DOUBLE) / 10 END) AS avg_score,
       CAST(rank() OVER (PARTITION BY year, quarter ORDER BY CAST(s AS DOUBLE) / n DESC) AS INTEGER) AS score_rank
FROM (SELECT dd.year, dd.quarter, f.instructor_key, di.name, count(*) AS n, sum(f.score) AS s
      FROM fact_quiz_attempt f JOIN dim_date dd ON dd.date_key = f.date_key
      JOIN dim_instructor di ON di.instructor_key = f.instructor_key GROUP BY 1, 2, 3, 4)
ORDER BY year, quarter, score_rank, instructor_key
