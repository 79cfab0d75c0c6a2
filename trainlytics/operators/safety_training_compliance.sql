SELECT e.department,
       CAST(count(*) AS BIGINT) AS employees,
       CAST(count(*) FILTER (WHERE e.employee_id IN (
           SELECT employee_id FROM coverage WHERE skill = 'workplace_safety' AND skill_completed = 1
             AND employee_id IS NOT NULL)) AS BIGINT) AS compliant,
       count(*) FILTER (WHERE e.employee_id IN (
           SELECT employee_id FROM coverage WHERE skill = 'workplace_safety' AND skill_completed = 1
             AND employee_id IS NOT NULL)) / count(*) AS compliant_share
FROM clean_employees e
WHERE e.employee_id IS NOT NULL
GROUP BY e.department
