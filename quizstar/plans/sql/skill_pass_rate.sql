-- Reads the history warehouse CTEs of history_warehouse.sql.
, tags AS (SELECT DISTINCT course_id, skill_id FROM course_skill_tag),
per_skill AS (SELECT t.skill_id, count(*) AS n, sum(f.pass_flag) AS p
              FROM fact_quiz_attempt f JOIN dim_course dc ON dc.course_key = f.course_key
              JOIN tags t ON t.course_id = dc.course_id GROUP BY t.skill_id),
courses AS (SELECT t.skill_id, count(*) AS c FROM tags t WHERE t.course_id IN (SELECT course_id FROM course) GROUP BY 1)
SELECT s.skill_id, s.skill_name, CAST(coalesce(c.c, 0) AS BIGINT) AS courses, CAST(coalesce(p.n, 0) AS BIGINT) AS attempts,
       (CASE WHEN CAST(coalesce(p.n, 0) AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(p.p AS HUGEINT) * 1000) < 0) <> (CAST(coalesce(p.n, 0) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(p.p AS HUGEINT) * 1000)) + abs(CAST(coalesce(p.n, 0) AS HUGEINT))) // (2 * abs(CAST(coalesce(p.n, 0) AS HUGEINT)))) AS DOUBLE) / 10 END) AS pass_rate_pct
FROM skill s LEFT JOIN courses c ON c.skill_id = s.skill_id LEFT JOIN per_skill p ON p.skill_id = s.skill_id
ORDER BY s.skill_id
