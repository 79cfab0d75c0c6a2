SELECT 'employees' AS "table", CAST(count(*) AS BIGINT) AS rows FROM clean_employees
UNION ALL SELECT 'courses', CAST(count(*) AS BIGINT) FROM clean_courses
UNION ALL SELECT 'completions', CAST(count(*) AS BIGINT) FROM clean_completions
