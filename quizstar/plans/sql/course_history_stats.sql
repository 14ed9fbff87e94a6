-- Reads the history warehouse CTEs of history_warehouse.sql.
, v AS (SELECT *, lag(price) OVER (PARTITION BY course_id ORDER BY effective_date, course_key) AS prev_price,
               lag(course_key) OVER (PARTITION BY course_id ORDER BY effective_date, course_key) AS prev_key
        FROM dim_course),
c AS (SELECT course_id,
             max(category) FILTER (WHERE is_current) AS category,
             count(*) AS versions,
             max(CASE WHEN prev_key IS NOT NULL AND price <> prev_price THEN 1 ELSE 0 END) AS repriced,
             sum(date_diff('day', effective_date, end_date) + 1) FILTER (WHERE end_date >= effective_date) AS days,
             count(*) FILTER (WHERE end_date >= effective_date) AS closed
      FROM v GROUP BY course_id)
SELECT category, CAST(count(*) AS BIGINT) AS courses, CAST(sum(versions) AS BIGINT) AS versions,
       CAST(sum(repriced) AS BIGINT) AS repriced_courses,
       (CASE WHEN count(*) = 0 THEN NULL ELSE CAST((2 * abs(CAST(sum(repriced) AS HUGEINT) * 1000) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 END) AS repriced_pct,
       (CASE WHEN coalesce(sum(closed), 0) = 0 THEN NULL ELSE CAST((2 * abs(CAST(sum(days) AS HUGEINT) * 10) + sum(closed)) // (2 * sum(closed)) AS DOUBLE) / 10 END) AS avg_closed_version_days
FROM c GROUP BY category ORDER BY category
