SELECT 'hris_employees' AS table_name, 'hire_date' AS column_name, hire_date AS raw_value, CAST(count(*) AS BIGINT) AS rows
FROM hris_employees
WHERE NULLIF(hire_date, '') IS NOT NULL
  AND (NOT regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(hire_date, '%Y-%m-%d') IS NULL)
GROUP BY hire_date
UNION ALL
SELECT 'course_catalog', 'estimated_hours', estimated_hours, CAST(count(*) AS BIGINT)
FROM course_catalog
WHERE NULLIF(estimated_hours, '') IS NOT NULL AND NOT regexp_full_match(trim(estimated_hours, ' '), '[0-9]+')
GROUP BY estimated_hours
UNION ALL
SELECT 'lms_completions', 'enrolled_date', enrolled_date, CAST(count(*) AS BIGINT)
FROM lms_completions
WHERE NULLIF(enrolled_date, '') IS NOT NULL
  AND (NOT regexp_full_match(enrolled_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(enrolled_date, '%Y-%m-%d') IS NULL)
GROUP BY enrolled_date
UNION ALL
SELECT 'lms_completions', 'completed_date', completed_date, CAST(count(*) AS BIGINT)
FROM lms_completions
WHERE NULLIF(completed_date, '') IS NOT NULL
  AND (NOT regexp_full_match(completed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(completed_date, '%Y-%m-%d') IS NULL)
GROUP BY completed_date
UNION ALL
SELECT 'lms_completions', 'quiz_score', quiz_score, CAST(count(*) AS BIGINT)
FROM lms_completions
WHERE NULLIF(quiz_score, '') IS NOT NULL
  AND NOT regexp_full_match(trim(quiz_score, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY quiz_score
