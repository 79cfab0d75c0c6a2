SELECT event_id, employee_id, course_id, enrolled_date, CAST(count(*) AS BIGINT) AS rows
FROM stage_completions
GROUP BY event_id, employee_id, course_id, enrolled_date
HAVING count(*) > 1
