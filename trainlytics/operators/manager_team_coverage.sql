WITH reports AS (
    SELECT employee_id, manager_id FROM clean_employees
    WHERE employee_id IS NOT NULL AND manager_id IS NOT NULL AND manager_id <> employee_id
),
progress AS (
    SELECT employee_id, max(skill_completed) AS best, sum(skill_completed) AS done
    FROM coverage WHERE employee_id IS NOT NULL GROUP BY employee_id
)
SELECT r.manager_id,
       CAST(count(*) AS BIGINT) AS direct_reports,
       CAST(count(p.employee_id) AS BIGINT) AS active_reports,
       CAST(count(*) FILTER (WHERE p.best = 1) AS BIGINT) AS completing_reports,
       CAST(coalesce(sum(p.done), 0) AS BIGINT) AS team_skills_completed
FROM reports r LEFT JOIN progress p ON r.employee_id = p.employee_id
GROUP BY r.manager_id
