SELECT e.event_id, e.employee_id, e.course_id, e.enrolled_date,
       p.employee_id IS NULL AS missing_employee,
       c.course_id IS NULL AS missing_course
FROM clean_completions e
LEFT JOIN clean_employees p ON e.employee_id = p.employee_id
LEFT JOIN clean_courses c ON e.course_id = c.course_id
WHERE p.employee_id IS NULL OR c.course_id IS NULL
