SELECT 'stg_employees' AS relation, 'view' AS kind, CAST(count(*) AS BIGINT) AS rows FROM stage_employees
UNION ALL SELECT 'stg_courses', 'view', CAST(count(*) AS BIGINT) FROM stage_courses
UNION ALL SELECT 'stg_completions', 'view', CAST(count(*) AS BIGINT) FROM stage_completions
UNION ALL SELECT 'fct_employee_skill_coverage', 'table', CAST(count(*) AS BIGINT) FROM coverage_mart
UNION ALL SELECT 'rpt_department_training_summary', 'table', CAST(count(*) AS BIGINT) FROM dept_mart
