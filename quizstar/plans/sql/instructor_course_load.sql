WITH pub AS (SELECT DISTINCT course_id FROM course_module),
per AS (SELECT c.instructor_id, count(*) AS n, count(pub.course_id) AS p, sum(c.price) AS s FROM course c LEFT JOIN pub ON pub.course_id = c.course_id GROUP BY 1)
SELECT i.instructor_id, i.name, CAST(coalesce(per.n, 0) AS BIGINT) AS courses, CAST(coalesce(per.p, 0) AS BIGINT) AS published_courses,
       CAST(round(per.s / CAST(per.n AS DECIMAL(38,0)), 2) AS DECIMAL(8,2)) AS avg_price
FROM instructor i LEFT JOIN per ON per.instructor_id = i.instructor_id ORDER BY 1
