WITH needed AS (
    SELECT DISTINCT role_title, skill FROM role_skills WHERE priority = 'required'
),
progress AS (
    SELECT employee_id, skill, max(skill_completed) AS done, sum(attempts) AS attempts
    FROM coverage WHERE employee_id IS NOT NULL AND skill IS NOT NULL GROUP BY employee_id, skill
)
SELECT e.employee_id, e.department, e.role_title, n.skill,
       CASE WHEN p.done IS NULL THEN 'never_started' ELSE 'started_not_finished' END AS gap,
       CAST(coalesce(p.attempts, 0) AS BIGINT) AS attempts
FROM clean_employees e
JOIN needed n ON e.role_title = n.role_title
LEFT JOIN progress p ON p.employee_id = e.employee_id AND p.skill = n.skill
WHERE e.employee_id IS NOT NULL AND coalesce(p.done, 0) <> 1
