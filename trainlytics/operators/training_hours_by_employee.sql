WITH done AS (
    SELECT DISTINCT employee_id, course_id FROM clean_completions
    WHERE status = 'completed' AND employee_id IS NOT NULL
)
SELECT d.employee_id, p.department,
       CAST(count(d.course_id) AS BIGINT) AS courses_completed,
       CAST(coalesce(sum(c.estimated_hours), 0) AS BIGINT) AS hours
FROM done d
LEFT JOIN clean_courses c ON d.course_id = c.course_id
LEFT JOIN clean_employees p ON d.employee_id = p.employee_id
GROUP BY d.employee_id, p.department
