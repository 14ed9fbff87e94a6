-- Reads the history warehouse CTEs of history_warehouse.sql.
, r AS (SELECT f.student_key, dc.course_id, f.quiz_key, f.pass_flag, f.score, f.max_score
        FROM fact_quiz_attempt f JOIN dim_course dc ON dc.course_key = f.course_key)
SELECT student_key, course_id, CAST(count(DISTINCT quiz_key) AS BIGINT) AS quizzes_attempted,
       CAST(count(DISTINCT quiz_key) FILTER (WHERE pass_flag = 1) AS BIGINT) AS quizzes_passed,
       CAST(count(*) AS BIGINT) AS attempts,
       round(max(CAST(score AS DECIMAL(20,0)) * 100 / max_score) FILTER (WHERE max_score > 0), 1) AS best_pct_of_max
FROM r GROUP BY 1, 2 ORDER BY 1, 2
