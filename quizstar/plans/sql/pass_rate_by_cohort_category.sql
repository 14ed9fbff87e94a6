-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT CASE grouping(ds.signup_cohort, dc.category) WHEN 0 THEN 'cell' WHEN 1 THEN 'cohort' ELSE 'total' END AS level,
       ds.signup_cohort, dc.category, CAST(count(*) AS BIGINT) AS attempts, CAST(sum(f.pass_flag) AS BIGINT) AS passed,
       (CASE WHEN CAST(count(*) AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(sum(f.pass_flag) AS HUGEINT) * 1000) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(sum(f.pass_flag) AS HUGEINT) * 1000)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 10 END) AS pass_rate_pct
FROM fact_quiz_attempt f JOIN dim_student ds ON ds.student_key = f.student_key
JOIN dim_course dc ON dc.course_key = f.course_key
GROUP BY ROLLUP (ds.signup_cohort, dc.category) ORDER BY 1, 2, 3
