SELECT CAST(date_trunc('day', attempt_date) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('day', attempt_date) + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count(*) FILTER (WHERE score >= 60) AS BIGINT) AS passed
FROM quiz_attempt WHERE attempt_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1
