SELECT 'employees' AS "table", CAST(count(*) AS BIGINT) AS rows FROM clean_employees
UNION ALL SELECT 'courses', CAST(count(*) AS BIGINT) FROM clean_courses
UNION ALL SELECT 'completions', CAST(count(*) AS BIGINT) FROM clean_completions
UNION ALL SELECT 'employee_skill_coverage', CAST(count(*) AS BIGINT) FROM coverage
UNION ALL SELECT 'department_training_summary', CAST(count(DISTINCT department) + max(CASE WHEN department IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM enriched
