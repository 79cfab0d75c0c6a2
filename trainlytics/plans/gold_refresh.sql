SELECT 'employee_skill_coverage' AS "table", CAST(count(*) AS BIGINT) AS rows FROM coverage
UNION ALL SELECT 'department_training_summary', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT department FROM enriched)
