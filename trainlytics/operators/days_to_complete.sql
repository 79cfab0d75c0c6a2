SELECT event_id, employee_id, course_id, enrolled_date, completed_date, days_to_complete FROM clean_completions
