-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT CAST(attempt_number AS INTEGER) AS attempt_number, CAST(n AS BIGINT) AS attempts_at_this_number,
       (CASE WHEN CAST(first_value(n) OVER (ORDER BY attempt_number) AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(n AS HUGEINT) * 1000) < 0) <> (CAST(first_value(n) OVER (ORDER BY attempt_number) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(n AS HUGEINT) * 1000)) + abs(CAST(first_value(n) OVER (ORDER BY attempt_number) AS HUGEINT))) // (2 * abs(CAST(first_value(n) OVER (ORDER BY attempt_number) AS HUGEINT)))) AS DOUBLE) / 10 END) AS pct_of_first_attempts
FROM (SELECT attempt_number, count(*) AS n FROM fact_quiz_attempt GROUP BY attempt_number)
ORDER BY attempt_number
