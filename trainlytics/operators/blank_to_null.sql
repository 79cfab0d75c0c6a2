SELECT event_id, employee_id AS employee_text, NULLIF(employee_id, '') AS employee_id,
       status AS status_text, NULLIF(status, '') AS status
FROM lms_completions
