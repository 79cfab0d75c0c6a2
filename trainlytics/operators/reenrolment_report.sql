SELECT employee_id, course_id,
       CAST(count(DISTINCT event_id) AS BIGINT) AS enrolments,
       min(enrolled_date) AS first_enrolled,
       max(enrolled_date) AS last_enrolled,
       bool_or(status IS NOT DISTINCT FROM 'completed') AS ever_completed
FROM clean_completions
WHERE employee_id IS NOT NULL AND event_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY employee_id, course_id
HAVING count(DISTINCT event_id) >= 2
