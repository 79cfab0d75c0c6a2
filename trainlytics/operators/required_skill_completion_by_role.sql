WITH needed AS (
    SELECT DISTINCT role_title, skill FROM role_skills WHERE priority = 'required'
),
progress AS (
    SELECT employee_id, skill, max(skill_completed) AS done
    FROM coverage WHERE employee_id IS NOT NULL AND skill IS NOT NULL GROUP BY employee_id, skill
),
counts AS (
    SELECT n.role_title, n.skill,
           count(*) AS holders,
           count(*) FILTER (WHERE p.done IS NOT NULL) AS started,
           count(*) FILTER (WHERE p.done = 1) AS completed
    FROM clean_employees e
    JOIN needed n ON e.role_title = n.role_title
    LEFT JOIN progress p ON p.employee_id = e.employee_id AND p.skill = n.skill
    WHERE e.employee_id IS NOT NULL
    GROUP BY n.role_title, n.skill
)
SELECT n.role_title, n.skill,
       CAST(coalesce(c.holders, 0) AS BIGINT) AS holders,
       CAST(coalesce(c.started, 0) AS BIGINT) AS started,
       CAST(coalesce(c.completed, 0) AS BIGINT) AS completed,
       CASE WHEN coalesce(c.holders, 0) = 0 THEN NULL ELSE c.completed / c.holders END AS completed_share
FROM needed n LEFT JOIN counts c ON n.role_title = c.role_title AND n.skill = c.skill
