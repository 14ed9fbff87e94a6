SELECT * FROM (
SELECT 'course.category_id' AS child, 'category.category_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM course
UNION ALL
SELECT 'course.instructor_id' AS child, 'instructor.instructor_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE instructor_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE instructor_id IS NOT NULL AND instructor_id NOT IN (SELECT instructor_id FROM instructor WHERE instructor_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM course
UNION ALL
SELECT 'course_snapshot.category_id' AS child, 'category.category_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM course_snapshot
UNION ALL
SELECT 'course_snapshot.instructor_id' AS child, 'instructor.instructor_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE instructor_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE instructor_id IS NOT NULL AND instructor_id NOT IN (SELECT instructor_id FROM instructor WHERE instructor_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM course_snapshot
UNION ALL
SELECT 'course_module.course_id' AS child, 'course.course_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM course WHERE course_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM course_module
UNION ALL
SELECT 'quiz.module_id' AS child, 'course_module.module_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE module_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE module_id IS NOT NULL AND module_id NOT IN (SELECT module_id FROM course_module WHERE module_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM quiz
UNION ALL
SELECT 'course_skill_tag.course_id' AS child, 'course.course_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM course WHERE course_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM course_skill_tag
UNION ALL
SELECT 'course_skill_tag.skill_id' AS child, 'skill.skill_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE skill_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE skill_id IS NOT NULL AND skill_id NOT IN (SELECT skill_id FROM skill WHERE skill_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM course_skill_tag
UNION ALL
SELECT 'enrollment.student_id' AS child, 'student.student_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student WHERE student_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM enrollment
UNION ALL
SELECT 'enrollment.course_id' AS child, 'course.course_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM course WHERE course_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM enrollment
UNION ALL
SELECT 'quiz_attempt.student_id' AS child, 'student.student_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student WHERE student_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM quiz_attempt
UNION ALL
SELECT 'quiz_attempt.quiz_id' AS child, 'quiz.quiz_id' AS parent, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE quiz_id IS NULL) AS BIGINT) AS null_refs, CAST(count(*) FILTER (WHERE quiz_id IS NOT NULL AND quiz_id NOT IN (SELECT quiz_id FROM quiz WHERE quiz_id IS NOT NULL)) AS BIGINT) AS orphan_rows FROM quiz_attempt
)
