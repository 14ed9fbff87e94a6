-- Reads the history warehouse CTEs of history_warehouse.sql.
, r AS (SELECT qa.attempt_id, q.quiz_id AS q, m.module_id AS m, c.course_id AS c,
               (SELECT count(*) FROM dim_course dc WHERE dc.course_id = c.course_id AND CAST(qa.attempt_date AS DATE) >= dc.effective_date
                AND (dc.end_date IS NULL OR CAST(qa.attempt_date AS DATE) <= dc.end_date)) AS nv
        FROM quiz_attempt qa LEFT JOIN quiz q ON q.quiz_id = qa.quiz_id
        LEFT JOIN course_module m ON m.module_id = q.module_id LEFT JOIN course c ON c.course_id = m.course_id),
o AS (SELECT CASE WHEN q IS NULL THEN 'dropped_no_quiz' WHEN m IS NULL THEN 'dropped_no_module'
                  WHEN c IS NULL THEN 'dropped_no_course' WHEN nv = 0 THEN 'dropped_no_version'
                  WHEN nv > 1 THEN 'duplicated' ELSE 'loaded' END AS outcome FROM r)
SELECT l.outcome, CAST(count(o.outcome) AS BIGINT) AS attempts
FROM (VALUES ('dropped_no_quiz', 1), ('dropped_no_module', 2), ('dropped_no_course', 3), ('dropped_no_version', 4), ('duplicated', 5), ('loaded', 6)) l(outcome, pos)
LEFT JOIN o ON o.outcome = l.outcome GROUP BY l.outcome, l.pos ORDER BY l.pos
