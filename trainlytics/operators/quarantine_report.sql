SELECT 'hris_employees' AS table_name, employee_id AS record_id, 'bad_hire_date' AS reason, hire_date AS raw_value
FROM hris_employees
WHERE NULLIF(hire_date, '') IS NOT NULL
  AND (NOT regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(hire_date, '%Y-%m-%d') IS NULL)
UNION ALL
SELECT 'course_catalog', course_id, 'bad_hours', estimated_hours
FROM course_catalog
WHERE NULLIF(estimated_hours, '') IS NOT NULL AND NOT regexp_full_match(trim(estimated_hours, ' '), '[0-9]+')
UNION ALL
SELECT 'lms_completions', event_id, 'bad_enrolled_date', enrolled_date
FROM lms_completions
WHERE NULLIF(enrolled_date, '') IS NOT NULL
  AND (NOT regexp_full_match(enrolled_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(enrolled_date, '%Y-%m-%d') IS NULL)
UNION ALL
SELECT 'lms_completions', event_id, 'bad_completed_date', completed_date
FROM lms_completions
WHERE NULLIF(completed_date, '') IS NOT NULL
  AND (NOT regexp_full_match(completed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(completed_date, '%Y-%m-%d') IS NULL)
