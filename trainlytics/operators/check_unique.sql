SELECT employee_id AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM hris_employees WHERE employee_id IS NOT NULL
GROUP BY employee_id HAVING count(*) > 1
