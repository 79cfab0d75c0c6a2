SELECT event_id,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT (employee_id, course_id, enrolled_date, completed_date, quiz_score, status, event_ts)) AS BIGINT) AS payloads,
       CAST(count(*) - count(DISTINCT (employee_id, course_id, enrolled_date, completed_date, quiz_score, status, event_ts)) AS BIGINT) AS exact_copies,
       count(DISTINCT (employee_id, course_id, enrolled_date, completed_date, quiz_score, status, event_ts)) > 1 AS conflicting
FROM lms_completions
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) >= 2
