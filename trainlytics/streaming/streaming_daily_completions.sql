SELECT s.completed_date AS day, c.target_skill AS skill,
       CAST(count(*) AS BIGINT) AS completions,
       CAST(count(DISTINCT s.employee_id) AS BIGINT) AS learners
FROM stage_completions s
LEFT JOIN clean_courses c ON s.course_id = c.course_id
WHERE s.status = 'completed' AND s.completed_date IS NOT NULL
GROUP BY 1, 2
