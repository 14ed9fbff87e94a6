-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT q.quiz_id, q.quiz_title, q.max_score, CAST(count(*) AS BIGINT) AS attempts,
       (CASE WHEN CAST(count(*) AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(sum(f.pass_flag) AS HUGEINT) * 1000) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(sum(f.pass_flag) AS HUGEINT) * 1000)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 10 END) AS pass_rate_pct, (CASE WHEN CAST(count(*) AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(sum(f.score) AS HUGEINT) * 10) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(sum(f.score) AS HUGEINT) * 10)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 10 END) AS avg_score,
       (CASE WHEN CAST(coalesce(sum(f.max_score), 0) AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(sum(f.score) AS HUGEINT) * 1000) < 0) <> (CAST(coalesce(sum(f.max_score), 0) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(sum(f.score) AS HUGEINT) * 1000)) + abs(CAST(coalesce(sum(f.max_score), 0) AS HUGEINT))) // (2 * abs(CAST(coalesce(sum(f.max_score), 0) AS HUGEINT)))) AS DOUBLE) / 10 END) AS avg_pct_of_max
FROM fact_quiz_attempt f JOIN dim_quiz q ON q.quiz_key = f.quiz_key
GROUP BY 1, 2, 3 ORDER BY 1
