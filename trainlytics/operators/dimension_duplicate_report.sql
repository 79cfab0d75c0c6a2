SELECT 'hris_employees' AS table_name, employee_id AS record_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (department, role_title, hire_date, manager_id)) AS BIGINT) AS payloads,
       CAST(count(*) - count(DISTINCT (department, role_title, hire_date, manager_id)) AS BIGINT) AS exact_copies,
       count(DISTINCT (department, role_title, hire_date, manager_id)) > 1 AS conflicting
FROM hris_employees WHERE employee_id IS NOT NULL
GROUP BY employee_id HAVING count(*) >= 2
UNION ALL
SELECT 'course_catalog', course_id,
       CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (course_title, target_skill, estimated_hours)) AS BIGINT),
       CAST(count(*) - count(DISTINCT (course_title, target_skill, estimated_hours)) AS BIGINT),
       count(DISTINCT (course_title, target_skill, estimated_hours)) > 1
FROM course_catalog WHERE course_id IS NOT NULL
GROUP BY course_id HAVING count(*) >= 2
