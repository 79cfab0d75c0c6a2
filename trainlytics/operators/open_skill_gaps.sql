SELECT employee_id, department, role_title, skill, attempts
FROM coverage
WHERE skill_completed = 0 AND employee_id IS NOT NULL AND skill IS NOT NULL
