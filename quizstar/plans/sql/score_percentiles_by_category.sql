-- Reads the history warehouse CTEs of history_warehouse.sql.
, h AS (SELECT dc.category, f.score, count(*) AS n FROM fact_quiz_attempt f JOIN dim_course dc ON dc.course_key = f.course_key GROUP BY 1, 2),
c AS (SELECT category, score, sum(n) OVER (PARTITION BY category ORDER BY score) AS cum, sum(n) OVER (PARTITION BY category) AS total FROM h)
SELECT category, CAST(max(total) AS BIGINT) AS attempts,
       CAST(min(score) FILTER (WHERE cum * 100 >= total * 25) AS INTEGER) AS p25,
       CAST(min(score) FILTER (WHERE cum * 100 >= total * 50) AS INTEGER) AS p50,
       CAST(min(score) FILTER (WHERE cum * 100 >= total * 75) AS INTEGER) AS p75,
       CAST(min(score) FILTER (WHERE cum * 100 >= total * 90) AS INTEGER) AS p90
FROM c GROUP BY category ORDER BY category
