SELECT 'employees' AS "table", CAST(count(*) AS BIGINT) AS rows FROM clean_employees
UNION ALL SELECT 'courses', CAST(count(*) AS BIGINT) FROM clean_courses
UNION ALL SELECT 'completions', CAST(count(*) AS BIGINT) FROM clean_completions
UNION ALL SELECT 'employee_skill_coverage', CAST(count(*) AS BIGINT) FROM coverage
UNION ALL SELECT 'department_training_summary', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT department FROM enriched)
UNION ALL SELECT 'stg_employees', CAST(count(*) AS BIGINT) FROM stage_employees
UNION ALL SELECT 'stg_courses', CAST(count(*) AS BIGINT) FROM stage_courses
UNION ALL SELECT 'stg_completions', CAST(count(*) AS BIGINT) FROM stage_completions
UNION ALL SELECT 'fct_employee_skill_coverage', CAST(count(*) AS BIGINT) FROM coverage_mart
UNION ALL SELECT 'rpt_department_training_summary', CAST(count(*) AS BIGINT) FROM dept_mart
