-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT d.date_key, d.full_date, CAST(count(f.date_key) AS BIGINT) AS attempts, CAST(coalesce(sum(f.pass_flag), 0) AS BIGINT) AS passed
FROM dim_date d LEFT JOIN fact_quiz_attempt f ON f.date_key = d.date_key
GROUP BY d.date_key, d.full_date ORDER BY d.date_key
