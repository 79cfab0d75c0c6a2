SELECT department, skill,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS learners,
       CAST(count(DISTINCT employee_id) FILTER (WHERE skill_completed = 1) AS BIGINT) AS completed,
       count(DISTINCT employee_id) FILTER (WHERE skill_completed = 1) / count(DISTINCT employee_id) AS completed_share
FROM coverage
WHERE employee_id IS NOT NULL
GROUP BY department, skill
