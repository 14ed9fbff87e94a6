-- Reads the history warehouse CTEs of history_warehouse.sql.
, live AS (SELECT * FROM dim_course WHERE end_date IS NULL OR end_date >= effective_date),
g AS (SELECT effective_date, lag(end_date) OVER (PARTITION BY course_id ORDER BY effective_date, course_key) AS prev_end FROM live)
SELECT * FROM (VALUES
 ('current_not_one', (SELECT CAST(count(*) AS BIGINT) FROM (SELECT course_id FROM dim_course GROUP BY 1 HAVING count(*) FILTER (WHERE is_current) <> 1))),
 ('empty_interval', (SELECT CAST(count(*) AS BIGINT) FROM dim_course WHERE end_date < effective_date)),
 ('overlap', (SELECT CAST(count(*) AS BIGINT) FROM live a JOIN live b ON a.course_id = b.course_id AND a.course_key < b.course_key
              AND a.effective_date <= coalesce(b.end_date, DATE '9999-12-31') AND b.effective_date <= coalesce(a.end_date, DATE '9999-12-31'))),
 ('gap', (SELECT CAST(count(*) AS BIGINT) FROM g WHERE effective_date > prev_end + 1))
) v(check_name, violations)
